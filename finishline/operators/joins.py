"""Skew-resistant joins that attach per-group values to rows.

A window or a plain join on the group key would send all rows of a hot key to a single task.
The broadcast and salted joins used here avoid that, and both are null-safe.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from finishline.runtime import cached, materialise
from finishline.sources.tables import write_table

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 2**20
# Per-row overhead in a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 48


def salt(spark: SparkSession, spread_by: str) -> Column:
    """Return a deterministic salt with enough values to spread a key over all shuffle partitions."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(spread_by), lit(4 * n_partitions))


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's join key columns."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def with_group_aggregates(
    rows: DataFrame,
    group_keys: Sequence[str],
    spread_by: str,
    aggregates: Sequence[Column] = (),
    refine: Callable[[DataFrame], DataFrame] = lambda groups_df: groups_df,
    how: str = "inner",
) -> DataFrame:
    """Attach each group's ``aggregates`` to its rows with a salted join.

    ``refine`` may add columns to the aggregated DataFrame (one row per group) or filter it. Each
    group is replicated only for the salts its rows use, which limits fan-out for small groups.
    ``spread_by`` names the column to derive the salt from; its values should vary within a group.
    """
    salted_df = rows.withColumn("_salt", salt(rows.sparkSession, spread_by))
    # Sort the salts so the array is deterministic across task retries and ``refine`` can group by it.
    salts = sort_array(collect_set("_salt")).alias("_salt")
    groups_df = salted_df.groupBy(*group_keys).agg(salts, *aggregates)
    replicated_df = refine(groups_df).withColumn("_salt", explode("_salt"))
    return join_null_safe(salted_df, replicated_df, [*group_keys, "_salt"], how).drop(
        "_salt"
    )


def estimate_table_size(table: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated broadcast size in bytes."""
    row_bytes = _estimate_value_bytes(struct("*"), table.schema) + _ROW_OVERHEAD_BYTES
    n_rows, n_bytes = table.agg(count("*"), F.sum(row_bytes)).first()
    return n_rows, n_bytes or 0


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StructType():
            payload_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            )
        case ArrayType():
            payload_bytes = aggregate(
                value,
                lit(0).cast("long"),
                lambda acc, element: acc
                + _estimate_value_bytes(element, kind.elementType),
            )
        case MapType():
            key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(kind.keyType))
            payload_bytes = key_bytes + _estimate_value_bytes(
                map_values(value), ArrayType(kind.valueType)
            )
        case StringType() | BinaryType():
            payload_bytes = octet_length(value)
        case _:
            payload_bytes = lit(0)
    return coalesce(payload_bytes, lit(0)).cast("long") + 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table of per-group values, and whether it is small enough to broadcast."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Check ``table`` against the broadcast limits and materialise it to avoid recomputation.

        A table that exceeds the limits is written to the shared directory instead. The size is
        estimated on the executors, so an oversized table is never collected to the driver.
        """
        with cached(table.limit(BROADCAST_ROWS + 1)) as limited_df:
            n_rows, n_bytes = estimate_table_size(limited_df)
            if n_rows <= BROADCAST_ROWS and n_bytes <= BROADCAST_BYTES:
                return cls(materialise(limited_df), is_small=True)
        return cls(write_table(table, None, "lookup"), is_small=False)

    def join_to(
        self,
        rows: DataFrame,
        join_keys: Sequence[str],
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join to ``rows`` with a broadcast join if the table is small, or a salted join otherwise."""
        if self.is_small:
            return join_null_safe(rows, broadcast(self.table), join_keys, how)
        return with_group_aggregates(
            rows,
            join_keys,
            spread_by,
            refine=lambda groups_df: join_null_safe(groups_df, self.table, join_keys),
            how=how,
        )
