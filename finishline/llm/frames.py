"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    xxhash64,
)

from finishline.operators.joins import (
    join_null_safe,
    estimate_table_size,
    with_group_aggregates,
)
from finishline.operators.ordering import cumulative_frame
from finishline.sources.tables import write_table

BROADCAST_BYTES = 16 * 2**20

# IDs may be null or duplicated, so documents use a composite key of ID and text hash.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def text_column(name: str = "text") -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def id_column(name: str = "doc_id") -> Column:
    return col(name).cast("long").alias(name)


def document_key() -> list[Column]:
    return [id_column(), xxhash64("text").alias("text_hash")]


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name clashes with temporary columns."""
    return struct("*").alias("row")


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back so the result survives executor loss."""
    return write_table(rows, None, name)


def adaptive_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join a materialized ``table`` to ``rows`` using null-safe equality.

    Uses a broadcast join if the table's estimated size is at most ``BROADCAST_BYTES``, and a
    shuffle join otherwise. If the join keys may be skewed, set ``spread_by`` to a column that
    varies within each key to salt the shuffle.
    """
    _, n_bytes = estimate_table_size(table)
    if n_bytes <= BROADCAST_BYTES:
        return join_null_safe(rows, broadcast(table), keys, how)
    if spread_by is None:
        return join_null_safe(rows, table, keys, how)
    return salted_join(rows, table, keys, spread_by, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``table``, which has one row per key, to ``rows``, salting to handle skewed keys."""
    return with_group_aggregates(
        rows,
        keys,
        spread_by,
        refine=lambda group_keys: join_null_safe(group_keys, table, keys),
        how=how,
    )


def drop_duplicate_rows(
    rows: DataFrame, copies: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate ``rows`` and expand the ``row`` struct back into columns.

    ``copies`` has one row for every input row in a duplicate group. Rows absent from ``copies``
    are retained, along with one row for each key flagged ``is_keeper``.
    """
    keeper_flags = copies.groupBy(*keys, "is_keeper").count()
    keeper_flags = materialize(
        keeper_flags.filter(~col("is_keeper") | (col("count") > 1)).drop("count"),
        "marks",
    )
    rows = adaptive_join(rows, keeper_flags, keys, "left")
    deduplicated = rows.filter(col("is_keeper").isNull())
    if not keeper_flags.filter("is_keeper").isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.filter("is_keeper").dropDuplicates(list(keys))
        )
    return deduplicated.select("row.*")


def exclusive_running_sum(
    value: Column, *order_by: Column | str, within: Sequence[str] = ()
) -> Column:
    """Sum ``value`` over the preceding rows. Callers must ensure window partitions are bounded."""
    return (
        F.sum(value).over(
            cumulative_frame(Window.partitionBy(*within).orderBy(*order_by))
        )
        - value
    )


def with_row_index(rows: DataFrame, order_by: Column, name: str) -> DataFrame:
    """Add a zero-based row index in sort order, using range partitions to distribute the work."""
    partitioned = materialize(
        rows.repartitionByRange(order_by).withColumn("_range", spark_partition_id()),
        name,
    )
    offset = exclusive_running_sum(col("count"), "_range").alias("_earlier")
    # Small enough to broadcast: one row per shuffle partition.
    partition_offsets = broadcast(
        partitioned.groupBy("_range").count().select("_range", offset)
    )
    row_index = col("_earlier") + exclusive_running_sum(
        lit(1), order_by, within=["_range"]
    )
    return partitioned.join(partition_offsets, "_range").select(
        *rows.columns, row_index.alias(name)
    )
