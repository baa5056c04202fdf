"""Permissive CSV readers for the learner export. Malformed lines or values never fail a read.

Exports are concatenated upstream, so headers and blank lines can appear mid-file. Files are
therefore read as text lines, which keeps them splittable and preserves the raw text. Lines are
split with built-in string functions because ``from_csv`` treats U+FFFF as the end of a line.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    split,
    struct,
    to_csv,
    transform,
    trim,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, DoubleType, IntegralType, StructType

from finishline.functions.numbers import parse_double, parse_integer
from finishline.operators.joins import Lookup
from finishline.operators.ordering import cumulative_frame
from finishline.sources.folders import exists
from finishline.sources.schemas import LEARNER_RECORDS
from finishline.sources.tables import read_table, table_path

# Matches a comma and the next field. Quoted commas are literal, and unclosed quotes are allowed.
_FIELD_PATTERN = r',((?:"[^"]*+"?)*+[^,]*+)'
# Matches a quoted field, even if truncated before the closing quote, and captures its content.
_QUOTED_FIELD_PATTERN = r'^"((?:[^"]*+"")*+[^"]*+)"?\z'


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    file_name: Column | None = None,
) -> DataFrame:
    """Read each line under ``path`` as ``file_name`` and ``line_text``, in batch or streaming mode.

    If an export arrives as a folder of part files, pass a partition column as ``file_name`` to
    identify the export rather than the individual part.
    """
    return reader.text(path, lineSep="\n").select(*_line_columns(file_name))


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from the ``export_lines`` table under ``path``, falling back to its CSV files.

    ``place`` is a line's sort key within its file. :func:`with_line_numbers` converts it to a
    line number.
    """
    if exists(spark, table_path(path, "export_lines")):
        lines = read_table(spark, path, "export_lines")
        return lines.select("file_name", "line_text", col("line_no").alias("place"))
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("ordinal"),
    )
    return spark.read.text(path, lineSep="\n").select(
        *_line_columns(), position.alias("place")
    )


def with_line_numbers(subset: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to a ``subset`` of ``lines``, using the line count of each file split."""
    if not isinstance(lines.schema["place"].dataType, StructType):
        return subset.withColumn("line_no", col("place"))
    split_key = ["file_path", "file_block_start"]
    aggregates = count("*").alias("n_lines"), F.max("ordinal").alias("last")
    split_stats = lines.select("place.*").groupBy(*split_key).agg(*aggregates)
    running_total = F.sum("n_lines").over(
        cumulative_frame(Window.partitionBy(split_key[0]).orderBy(split_key[1]))
    )
    offsets = Lookup.of(
        split_stats.select(*split_key, (running_total - col("last")).alias("shift"))
    )
    joined = offsets.join_to(
        subset.select("*", "place.*"), split_key, spread_by="ordinal"
    )
    return joined.select(
        *subset.columns, (col("ordinal") + col("shift")).alias("line_no")
    )


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def is_header(line: Column, schema: StructType = LEARNER_RECORDS) -> Column:
    return line.startswith(f"{schema.names[0]},")


def is_unexpected_header(line: Column, schema: StructType = LEARNER_RECORDS) -> Column:
    """Check whether a line names two or more schema columns but is not the expected header."""
    names = transform(split_fields(line), lambda name: lower(trim(name)))
    expected = lit(schema.names)
    is_mismatch = (size(array_intersect(names, expected)) > 1) & (names != expected)
    # Fast path: nearly all lines start with a digit and do not need to be split.
    return when(F.ascii(line).between(ord("0"), ord("9")), False).otherwise(is_mismatch)


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, removing enclosing quotes. Other quotes are literal."""

    def unquote(field: Column) -> Column:
        content = replace(
            regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
        )
        return when(
            field.startswith('"') & field.rlike(_QUOTED_FIELD_PATTERN), content
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def is_malformed(line: Column, schema: StructType = LEARNER_RECORDS) -> Column:
    """Check whether a line has the wrong field count. Only lines with quotes need the regex."""
    n_commas = octet_length(line) - octet_length(replace(line, lit(",")))
    n_fields = regexp_count(concat(lit(","), line), lit(_FIELD_PATTERN))
    return when(line.contains('"'), n_fields).otherwise(n_commas + 1) != len(schema)


def with_fields(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with a ``fields`` array."""
    # The generator blocks predicate pushdown, which would split the line again for each filter.
    fields = explode(array(split_fields(col("line_text"))))
    return lines.withColumn("fields", fields).drop("line_text")


def parse_record_fields(
    lines: DataFrame, schema: StructType = LEARNER_RECORDS
) -> DataFrame:
    """Drop blank and header lines, then apply :func:`with_fields`."""
    line = col("line_text")
    return with_fields(lines.filter(~is_blank(line) & ~is_header(line, schema)))


def typed_records(lines: DataFrame, schema: StructType = LEARNER_RECORDS) -> DataFrame:
    """Parse each record line into ``file_name``, the schema's columns and a ``malformed`` flag.

    Empty fields, missing fields and values that cannot be cast are null. Extra fields are ignored.
    """
    columns = (
        cast_field(get("fields", index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    )
    malformed = (size("fields") != len(schema)).alias("malformed")
    return parse_record_fields(lines, schema).select("file_name", *columns, malformed)


def read_by_header(
    spark: SparkSession, path: str, schema: StructType = LEARNER_RECORDS
) -> DataFrame:
    """Read CSV files with a different column layout, matching header names case-insensitively.

    All files must have the same header. Columns outside the schema are dropped. A missing
    ``row_id`` column is derived by hashing the named fields, so splits and samples are
    reproducible.
    """
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, quote='"', escape='"'
    )
    # Spark generates names for unnamed columns, which would then fail header validation.
    named_df = raw_df.drop(
        *(name for index, name in enumerate(raw_df.columns) if name == f"_c{index}")
    )
    df = named_df.toDF(*(name.strip().lower() for name in named_df.columns))
    if "row_id" not in df.columns:
        df = df.withColumn("row_id", xxhash64(to_csv(struct("*"))).cast("string"))
    present = [field for field in schema if field.name in df.columns]
    columns = (
        cast_field(col(field.name), field.dataType).alias(field.name)
        for field in present
    )
    return df.select(*columns)


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to an integer, double or string. Empty or invalid values become null."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type.simpleString())
    return (
        parse_double(text)
        if isinstance(data_type, DoubleType)
        else when(text != "", text)
    )


def _line_columns(file_name: Column | None = None) -> list[Column]:
    if file_name is None:
        # Spark URI-encodes the file name, so "+" is literal and must not be decoded as a space.
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    line = col("value")
    carriage_return = lit("\r")
    # Trimming a specific character is slow, so only trim lines that end with it.
    trimmed = when(
        line.endswith(carriage_return), rtrim(line, carriage_return)
    ).otherwise(line)
    return [file_name.alias("file_name"), trimmed.alias("line_text")]
