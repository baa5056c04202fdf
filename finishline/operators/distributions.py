"""Histograms, summary statistics and quantiles for multiple columns, computed over all rows.

The exact operators scan their input once and aggregate it to counts per distinct value, so a
heavily skewed value is collapsed by map-side aggregation before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from finishline.functions.numbers import (
    finite_or_null,
    power_of_two_scale,
    weighted_mean,
)
from finishline.functions.scores import is_binary
from finishline.operators.joins import join_null_safe
from finishline.operators.ordering import double_levels, find_values_at_ranks
from finishline.runtime import cached, materialise

# Assigns a value to the upper bin when rounding error puts it just below an interior bin edge.
_EDGE_TOLERANCE = 1e-9


def unpivot_values(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into ``place`` (the column index) and ``value`` (null if not finite).

    Avoids the built-in ``unpivot``, which would cause a result used twice to be computed twice.
    """
    values = array(*columns).cast("array<double>")
    long_df = df.select(*id_columns, posexplode(values).alias("place", "value"))
    return long_df.withColumn("value", finite_or_null(col("value")))


def unpivoted_column_name(columns: Sequence[str]) -> Column:
    """Return the source column name for each row produced by :func:`unpivot_values`."""
    return lit(list(columns))[col("place")]


def compute_class_histograms(
    df: DataFrame, label: str, columns: Sequence[str], n_bins: int = 40
) -> DataFrame:
    """Compute density histograms for labels 0 and 1, each over its own range, including empty bins.

    A range containing a single value is padded by 0.5 on both sides.
    """
    counts_df = _count_values_by_class(df, label, columns).filter(
        col("value").isNotNull()
    )
    min_value = F.min("value")
    max_value = F.max("value")
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    ranges_df = counts_df.groupBy("place", label).agg(
        (min_value - padding).alias("start"),
        (((max_value + padding) - (min_value - padding)) / n_bins).alias("width"),
        F.sum("count").alias("total"),
    )
    start, width = col("start"), col("width")
    bin_index = floor(try_divide(col("value") - start, width) + _EDGE_TOLERANCE)
    binned_df = _join_class_stats(counts_df, ranges_df, label).withColumn(
        "bin_no", least(bin_index, lit(n_bins - 1)).cast("int")
    )
    all_bins_df = ranges_df.withColumn(
        "bin_no", explode(sequence(lit(0), lit(n_bins - 1)))
    )
    histogram_df = (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy(*ranges_df.columns, "bin_no")
        .agg(coalesce(F.sum("count"), lit(0)).alias("n_rows"))
    )
    bin_low = start + col("bin_no") * width
    return histogram_df.select(
        unpivoted_column_name(columns).alias("metric"),
        label,
        "bin_no",
        F.round(bin_low, 9).alias("bin_low"),
        F.round(bin_low + width, 9).alias("bin_high"),
        "n_rows",
        try_divide("n_rows", col("total") * width).alias("density"),
    )


def compute_class_summaries(
    df: DataFrame,
    label: str,
    columns: Sequence[str],
    percents: Sequence[int] = (25, 50, 75),
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact percentiles of finite values per class."""
    group_keys = ["place", label]
    value = col("value")
    count = when(value.isNotNull(), col("count")).otherwise(0)
    min_value, max_value = F.min(value), F.max(value)
    mean = weighted_mean(value, count)
    scale = col("unit")
    sum_squares = F.sum(count * F.pow(value / scale - col("mean_value") / scale, 2))
    std = when(F.sum(count) > 1, scale * sqrt(sum_squares / (F.sum(count) - 1)))

    with cached(_count_values_by_class(df, label, columns)) as counts_df:
        percentiles_df = compute_exact_percentiles(counts_df, group_keys, percents)
        stats_df = counts_df.groupBy(*group_keys).agg(
            F.sum(count).alias("n_rows"),
            when(min_value == max_value, min_value).otherwise(mean).alias("mean_value"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            power_of_two_scale(min_value, max_value).alias("unit"),
        )
        joined_df = _join_class_stats(counts_df, stats_df, label)
        moments_df = materialise(
            joined_df.groupBy(*stats_df.columns).agg(std.alias("std_value"))
        )
    return moments_df.join(percentiles_df, group_keys, "left").select(
        unpivoted_column_name(columns).alias("feature"),
        label,
        "n_rows",
        "mean_value",
        "std_value",
        "min_value",
        *(f"p{percent}" for percent in percents),
        "max_value",
    )


def compute_exact_percentiles(
    counts_df: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles of ``value`` per group, weighted by ``count``, as ``pN``.

    Spark's built-in exact percentile would hold all of a group's values in one task's memory.
    """

    def nearest_rank(group_size: Column, percent: int) -> Column:
        return ceil(group_size * percent / 100)

    values_at_ranks = find_values_at_ranks(
        counts_df.filter(col("value").isNotNull()),
        by,
        double_levels("value"),
        lambda group_size: array(
            *(nearest_rank(group_size, percent) for percent in percents)
        ),
        copies=col("count"),
    )
    conditions = {
        f"p{p}": col("rank") == nearest_rank(col("group_rows"), p) for p in percents
    }
    return values_at_ranks.table.groupBy(*by).agg(
        *(
            F.max(when(condition, col("value"))).alias(name)
            for name, condition in conditions.items()
        )
    )


def compute_approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    percents: Sequence[int] = (50, 90, 99),
    relative_error: float = 0.002,
) -> DataFrame:
    """Estimate percentiles per group and column, using sketches built before the shuffle."""
    probabilities = [percent / 100 for percent in percents]
    sketches = [
        struct(
            lit(name).alias("metric"),
            F.count(value).alias("n_rows"),
            percentile_approx(value, probabilities, round(1 / relative_error)).alias(
                "found"
            ),
        )
        for name, value in ((name, finite_or_null(col(name))) for name in columns)
    ]
    percentile_cols = [
        col("found")[i].alias(f"p{percent}") for i, percent in enumerate(percents)
    ]
    return (
        df.groupBy(*by)
        .agg(array(*sketches).alias("sketches"))
        .select(*by, inline("sketches"))
        .select(*by, "metric", "n_rows", *percentile_cols)
    )


def _count_values_by_class(
    df: DataFrame, label: str, columns: Sequence[str]
) -> DataFrame:
    long_df = unpivot_values(df.filter(is_binary(label)), [label], columns)
    return long_df.groupBy("place", label, "value").count()


def _join_class_stats(
    counts_df: DataFrame, stats_df: DataFrame, label: str
) -> DataFrame:
    """Join per-class stats, which have at most two rows per column and are safe to broadcast."""
    return join_null_safe(counts_df, broadcast(stats_df), ["place", label])
