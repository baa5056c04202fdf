"""Union CSV files with unknown, differing schemas into one table, matching columns by header."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    explode,
    get,
    ifnull,
    length,
    lit,
    min_by,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType

from finishline.errors import FinishlineError
from finishline.functions.numbers import finite_or_null
from finishline.operators.csv_audit import infer_types
from finishline.operators.joins import Lookup
from finishline.sources.csv_export import (
    is_blank,
    split_fields,
    cast_field,
    with_fields,
)

# Exceeding this many distinct column names means the files' first lines are not headers.
MAX_COLUMNS = 20_000


@dataclass(frozen=True)
class Headers:
    """Each file's ``header`` line and column ``names``, plus the union of names across all files.

    A name that is empty or duplicates an earlier one in its header is replaced with ``_c``
    followed by its zero-based index.
    """

    files: Lookup
    names: list[str]

    @classmethod
    def of(cls, lines_df: DataFrame) -> "Headers":
        raw_names = col("written")

        def resolve_name(name: Column, index: Column) -> Column:
            is_valid = (name != "") & (array_position(raw_names, name) > index)
            return when(is_valid, name).otherwise(concat(lit("_c"), index))

        headers_df = lines_df.groupBy("file_name").agg(
            min_by("line_text", "place").alias("header")
        )
        files = Lookup.of(
            headers_df.withColumn("written", split_fields(col("header"))).select(
                "file_name", "header", transform(raw_names, resolve_name).alias("names")
            )
        )
        names_df = (
            _extract_header_columns(files.table)
            .groupBy("column_name")
            .agg(F.min("column_no").alias("first"))
        )
        name_rows = names_df.orderBy("first", "column_name").take(MAX_COLUMNS + 1)
        if len(name_rows) > MAX_COLUMNS:
            raise FinishlineError(
                f"the files' first lines name over {MAX_COLUMNS} columns"
            )
        return cls(files, [row.column_name for row in name_rows])

    def typed_records(self, lines_df: DataFrame) -> DataFrame:
        """Parse records into a merged schema inferred from all files, with the source file name.

        Column names in Parquet tables are case-insensitive, so a name that collides with an
        earlier one gets underscores appended. So does ``file_name`` if a file has such a column.
        """
        line = col("line_text")
        indices = transform(
            self._all_names(), lambda name: array_position("names", name) - 1
        )
        layouts_df = self.files.table.select(
            "file_name", "header", indices.alias("places")
        )
        lines_df = Lookup.of(layouts_df).join_to(
            lines_df, ["file_name"], spread_by="place"
        )
        records_df = with_fields(
            lines_df.filter(~is_blank(line) & (line != col("header")))
        )
        aligned = transform(
            "places", lambda index: ifnull(get("fields", index.cast("int")), lit(""))
        )
        records_df = records_df.select(
            "file_name", explode(array(aligned)).alias("fields")
        )

        type_rows = infer_types(records_df, self.names).orderBy("column_no").collect()
        typed_cols = (
            cast_field(get("fields", index), DataType.fromDDL(row.inferred_type))
            for index, row in enumerate(type_rows)
        )
        *output_names, file_name_col = _deduplicate_ignore_case(
            [*self.names, "file_name"]
        )
        return records_df.select("file_name", *typed_cols).toDF(
            file_name_col, *output_names
        )

    def describe(self, records_df: DataFrame) -> DataFrame:
        """Compute counts, min and max of :meth:`typed_records`, per file and header column."""
        dtypes = [field.dataType for field in records_df.schema][1:]
        records_df = records_df.toDF(
            "file_name", *(f"c{index}" for index in range(len(dtypes)))
        )
        # Replace strings with their lengths so that all columns fit in one numeric array.
        values = [
            length(name) if isinstance(dtype, StringType) else col(name)
            for name, dtype in zip(records_df.columns[1:], dtypes)
        ]
        unpivoted = posexplode(array(*values).cast("array<double>")).alias(
            "place", "value"
        )
        data_type = lit([dtype.simpleString() for dtype in dtypes]).cast(
            "array<string>"
        )
        data_type = data_type[col("place")]
        numeric_value = when(data_type != "string", finite_or_null(col("value")))
        stats = records_df.select("file_name", unpivoted).groupBy("file_name", "place")
        stats = stats.agg(
            count("*").alias("n_rows"),
            count("value").alias("n_values"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.sum(when(data_type == "string", col("value").cast("long"))).alias(
                "n_chars"
            ),
        )
        column_index = (array_position(self._all_names(), col("column_name")) - 1).cast(
            "int"
        )
        columns_df = _extract_header_columns(self.files.table).withColumn(
            "place", column_index
        )
        return (
            columns_df.withColumn("data_type", data_type)
            .join(stats, ["file_name", "place"], "left")
            .drop("place")
            .fillna(0, ["n_rows", "n_values", "n_chars"])
        )

    def _all_names(self) -> Column:
        return lit(self.names).cast("array<string>")


def _extract_header_columns(files_df: DataFrame) -> DataFrame:
    columns_df = files_df.select(
        "file_name", posexplode("names").alias("place", "column_name")
    )
    return columns_df.groupBy("file_name", "column_name").agg(
        (F.min("place") + 1).alias("column_no")
    )


def _deduplicate_ignore_case(names: Sequence[str]) -> list[str]:
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())
