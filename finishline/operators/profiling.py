"""Column profiling and data quality checks for raw values that get dropped or distorted downstream."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    first,
    lead,
    lit,
    posexplode,
    row_number,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from finishline.functions.sql_text import quote_identifier
from finishline.operators.features import all_finite

# 2**14 buckets give the HyperLogLog sketch a standard error of about 0.8%.
SKETCH_PRECISION = 14


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile each column in one pass: type, missing values, finite range and approximate cardinality."""
    profiles_sql = ", ".join(map(_build_profile_sql, rows.schema))
    column_name, data_type = (
        lit(list(values))[col("place")] for values in zip(*rows.dtypes)
    )
    return (
        rows.selectExpr(f"array({profiles_sql}) AS profiles")
        .select(posexplode("profiles").alias("place", "profile"))
        .select(
            (col("place") + 1).alias("column_no"),
            column_name.alias("column_name"),
            data_type.alias("data_type"),
            "profile.*",
        )
    )


def _build_profile_sql(field: StructField) -> str:
    column = quote_identifier(field.name)
    dtype = field.dataType
    is_float = isinstance(dtype, (DoubleType, FloatType))
    finite_sql = (
        f"if(abs({column}) < double('inf'), {column}, NULL)" if is_float else column
    )
    is_numeric = isinstance(dtype, NumericType)
    is_string = isinstance(dtype, StringType)
    # Hash the values first, because hll_sketch_agg rejects doubles and skips empty strings.
    sketch_sql = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_PRECISION})"
    return f"""struct(
        count(*) AS n_rows,
        count(*) - count({column}) AS n_null,
        {f"count_if(isnan({column}))" if is_float else "0L"} AS n_nan,
        {f"count_if(trim({column}) = '')" if is_string else "0L"} AS n_blank,
        double({f"min({finite_sql})" if is_numeric else "NULL"}) AS min_value,
        double({f"max({finite_sql})" if is_numeric else "NULL"}) AS max_value,
        hll_sketch_estimate({sketch_sql}) AS n_distinct)"""


def find_largest_values(
    rows: DataFrame, columns: Sequence[str], group: str, top_n: int = 10
) -> DataFrame:
    """Return each column's ``top_n`` largest values with their row and distinct group counts.

    A value far above ``next_lower`` that occurs in many groups is likely a sentinel value.
    """
    unpivoted_df = rows.unpivot([group], list(columns), "column_name", "count_value")
    value = col("count_value")
    value_counts_df = (
        unpivoted_df.filter(value.isNotNull())
        .groupBy("column_name", "count_value")
        .agg(count("*").alias("n_rows"), count_distinct(group).alias("n_groups"))
    )
    # The subtotal row has a null value, so it sorts first and provides the denominator for share.
    with_totals_df = value_counts_df.groupingSets(
        [["column_name", "count_value"], ["column_name"]], "column_name", "count_value"
    ).agg(F.sum("n_rows").alias("n_rows"), F.sum("n_groups").alias("n_groups"))
    desc_window = Window.partitionBy("column_name").orderBy(value.desc_nulls_first())
    # Spark applies the row_number limit map-side, before the shuffle.
    top_values_df = with_totals_df.withColumn(
        "place", row_number().over(desc_window)
    ).filter(col("place") <= top_n + 2)
    return top_values_df.select(
        "column_name",
        (col("place") - 1).alias("value_rank"),
        "count_value",
        "n_rows",
        (col("n_rows") / first("n_rows").over(desc_window)).alias("share"),
        "n_groups",
        lead(value).over(desc_window).alias("next_lower"),
    ).filter(col("value_rank").between(1, top_n))


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], row_key: str, label: str
) -> DataFrame:
    """Return duplicate keys with their row counts and numbers of distinct row versions.

    Rows are compared on all columns except ``row_key``. Versions are counted with a two-stage
    aggregation, so the rows of a hot key are distributed across tasks by their values.
    """
    compare_cols = [name for name in rows.columns if name != row_key]
    versions_df = rows.groupBy(*compare_cols).agg(
        count("*").alias("_copies"),
        F.min(row_key).alias("_first"),
        F.max(row_key).alias("_last"),
    )
    return (
        versions_df.groupBy(*keys)
        .agg(
            F.sum("_copies").alias("n_rows"),
            count("*").alias("n_versions"),
            coalesce(F.min(label) < F.max(label), lit(False)).alias("label_conflict"),
            F.min("_first").alias(f"first_{row_key}"),
            F.max("_last").alias(f"last_{row_key}"),
        )
        .filter(col("n_rows") > 1)
    )


def count_date_issues(
    rows: DataFrame,
    by: Sequence[str],
    start: str,
    last: str,
    parse: Callable[[Column], Column],
) -> DataFrame:
    """Count the missing, unparseable and reversed dates that distort date spans, per group."""
    raw_dates = {"start": col(start), "last": col(last)}
    parsed_df = rows.withColumns(
        {f"_{bound}": parse(raw_date) for bound, raw_date in raw_dates.items()}
    )
    checks = {}
    for bound, raw_date in raw_dates.items():
        checks[f"{bound}_missing"] = raw_date.isNull() | (raw_date == "")
        checks[f"{bound}_unreadable"] = (raw_date != "") & col(f"_{bound}").isNull()
    checks["span_defaulted"] = col("_start").isNull() | col("_last").isNull()
    checks["span_negative"] = col("_last") < col("_start")
    return parsed_df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        *(count_if(condition).alias(f"n_{name}") for name, condition in checks.items()),
    )


def count_incomplete_rows(
    rows: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Count the rows per group that a model skips because a feature is null, NaN or infinite."""
    counts_df = rows.groupBy(*by).agg(
        count("*").alias("n_rows"),
        *(count_if(~all_finite([name])).alias(f"n_bad_{name}") for name in features),
        count_if(~all_finite(features)).alias("n_skipped"),
    )
    total = col("n_rows")
    skipped = col("n_skipped")
    return counts_df.withColumns(
        {"n_complete": total - skipped, "skipped_share": skipped / total}
    )
