"""Data quality checks for CSV files, read as rows of ``file_name``, ``line_text`` and ``place``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    sha2,
    size,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from finishline.functions.numbers import parse_integer, is_decimal_string, is_nan_string
from finishline.runtime import create_small_dataframe
from finishline.sources.csv_export import (
    is_blank,
    is_header,
    is_malformed,
    is_unexpected_header,
    with_line_numbers,
)

_LINE_KINDS = ("blank", "header", "malformed", "wellformed")


def classify_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Classify each line by ``kind``, retaining only the data that downstream checks need.

    Well-formed lines get a SHA-256 ``digest``. The full text is kept only for lines that are
    malformed or an ``unexpected_header``.
    """
    line, kind = col("line_text"), col("kind")
    classification_cols = {
        "kind": when(is_blank(line), "blank")
        .when(is_header(line, schema), "header")
        .when(is_malformed(line, schema), "malformed")
        .otherwise("wellformed"),
        "unexpected_header": is_unexpected_header(line, schema),
    }
    content_cols = {
        "digest": when(kind == "wellformed", unhex(sha2(line, 256))),
        "line_text": when((kind == "malformed") | col("unexpected_header"), line),
    }
    return lines_df.withColumns(classification_cols).withColumns(content_cols)


def find_invalid_lines(classified_df: DataFrame) -> DataFrame:
    """Return malformed lines and unexpected headers, with their ``line_no``."""
    return with_line_numbers(
        classified_df.filter(col("line_text").isNotNull()), classified_df
    )


def audit_files(classified_df: DataFrame, malformed_df: DataFrame) -> DataFrame:
    """Report each file's line counts by kind, duplicate count and first malformed line number.

    A well-formed line is a duplicate if its text occurred earlier, with files ordered by name.
    Each distinct line has exactly one first occurrence, so duplicates are counted by subtraction
    and never have to be ranked or joined.
    """
    counts_df = classified_df.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *(count_if(col("kind") == kind).alias(f"n_{kind}") for kind in _LINE_KINDS),
    )
    first_occurrence_counts_df = (
        classified_df.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("file_name").alias("file_name"))
        .groupBy("file_name")
        .agg(count("*").alias("n_first"))
    )
    first_malformed_df = malformed_df.groupBy("file_name").agg(
        F.min("line_no").alias("first_malformed_line")
    )
    n_duplicates = col("n_wellformed") - coalesce("n_first", lit(0))
    return (
        counts_df.join(first_occurrence_counts_df, "file_name", "left")
        .join(first_malformed_df, "file_name", "left")
        .select(
            *counts_df.columns, n_duplicates.alias("n_repeated"), "first_malformed_line"
        )
    )


def infer_types(records_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Infer the narrowest type for each column in ``fields``, with value counts by type."""
    text, integer = col("text"), col("integer")
    padded = concat("fields", array_repeat(lit(""), len(names) - size("fields")))
    fields_df = records_df.select(
        posexplode(F.slice(padded, 1, len(names))).alias("place", "text")
    )
    is_decimal = integer.isNull() & (is_decimal_string(text) | is_nan_string(text))
    counts_df = (
        fields_df.withColumn("integer", parse_integer(text))
        .groupBy((col("place") + 1).alias("column_no"))
        .agg(
            count_if(text == "").alias("n_empty"),
            count(integer).alias("n_integer"),
            count_if(is_decimal).alias("n_decimal"),
            (count_if(text != "") - count(integer) - count_if(is_decimal)).alias(
                "n_text"
            ),
            count_if(~integer.between(-(2**31), 2**31 - 1)).alias("n_wide"),
        )
    )
    n_integer = col("n_integer")
    n_decimal = col("n_decimal")
    inferred_type = (
        when((col("n_text") > 0) | (n_integer + n_decimal == 0), "string")
        .when(n_decimal > 0, "double")
        .when(col("n_wide") > 0, "bigint")
        .otherwise("int")
    )
    columns_df = create_small_dataframe(
        records_df.sparkSession,
        enumerate(names, start=1),
        "column_no int, column_name string",
    )
    return (
        columns_df.join(counts_df, "column_no", "left")
        .fillna(0)
        .withColumn("inferred_type", inferred_type)
        .select(
            *columns_df.columns,
            "inferred_type",
            "n_empty",
            "n_integer",
            "n_decimal",
            "n_text",
        )
    )
