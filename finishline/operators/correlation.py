"""Pearson correlations over all rows. Each pair uses the rows where both values are finite.

A correlation is null if either column is constant, a case where Spark's ``corr`` raises in ANSI
mode. Constants are detected by comparing min and max, since rounding can give them a tiny variance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    covar_pop,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from finishline.functions.numbers import HUGE, SHRINK, power_of_two_scale, weighted_mean
from finishline.functions.scores import is_binary
from finishline.operators import comoments
from finishline.operators.distributions import unpivot_values, unpivoted_column_name
from finishline.operators.evaluation import compute_roc_auc_from_counts
from finishline.operators.joins import join_null_safe
from finishline.operators.ordering import double_levels
from finishline.operators.outcomes import class_counts
from finishline.runtime import create_small_dataframe

_ROUNDING_TOLERANCE = 1e-9


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the full correlation matrix in long format, in a single pass.

    With built-in aggregates, thirteen columns would need several hundred buffers and exceed the
    limits of code generation. Instead, each partition is reduced with matrix products, and Spark
    merges the partial moments for each column pair.
    """
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    moments_df = numeric_df.mapInArrow(
        comoments.partition_moments, comoments.SCHEMA
    ).filter("n > 0")

    n = col("n")
    pair_window = Window.partitionBy("a", "b")
    factor_a, factor_b = (
        col(name) / F.max(name).over(pair_window) for name in ("unit_a", "unit_b")
    )
    scale_factors = {
        "mean_a": factor_a,
        "mean_b": factor_b,
        "squares_a": factor_a * factor_a,
        "squares_b": factor_b * factor_b,
        "products": factor_a * factor_b,
    }
    moments_df = moments_df.withColumns(
        {name: col(name) * factor for name, factor in scale_factors.items()}
    )
    mean_shifts = {
        f"shift_{side}": mean
        - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)
        for side, mean in (("a", col("mean_a")), ("b", col("mean_b")))
    }
    shift_a, shift_b = map(col, mean_shifts)
    has_variance = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    correlation = _pearson(
        F.sum(col("products") + n * shift_a * shift_b),
        F.sum(col("squares_a") + n * shift_a * shift_a),
        F.sum(col("squares_b") + n * shift_b * shift_b),
    )
    correlation = when(col("a") == col("b"), 1.0).otherwise(correlation)
    correlations_df = (
        moments_df.withColumns(mean_shifts)
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("n_pairs"),
            when(has_variance, correlation).alias("correlation"),
        )
    )

    pairs = [
        (column_a, column_b, min(a, b), max(a, b))
        for a, column_a in enumerate(columns)
        for b, column_b in enumerate(columns)
    ]
    pairs_df = create_small_dataframe(
        df.sparkSession, pairs, "column_a string, column_b string, a int, b int"
    )
    return (
        pairs_df.join(correlations_df, ["a", "b"], "left")
        .drop("a", "b")
        .fillna({"n_pairs": 0})
    )


def compute_label_correlations(
    df: DataFrame, label: str, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute class means and the correlation with the binary label, per group and column."""
    long_df = unpivot_values(df.filter(is_binary(label)), [*by, label], columns)
    value = col("value")
    dropout_value, completed_value = (
        when(col(label) == outcome, value) for outcome in (0, 1)
    )
    positive_rate = try_divide(F.count(completed_value), F.count(value))
    unscaled_corr, scaled_corr = (
        _pearson(covar_pop(x, label), var_pop(x), positive_rate * (1 - positive_rate))
        for x in (value, value * SHRINK)
    )
    correlation = when(F.max(F.abs(value)) < HUGE, unscaled_corr).otherwise(scaled_corr)
    return (
        long_df.groupBy(*by, "place")
        .agg(
            unpivoted_column_name(columns).alias("feature"),
            F.count(value).alias("n_rows"),
            avg(dropout_value).alias("mean_dropout"),
            avg(completed_value).alias("mean_completed"),
            when(F.min(value) < F.max(value), correlation).alias("correlation"),
        )
        .drop("place")
    )


def compute_univariate_metrics(
    df: DataFrame, label: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's correlation and exact ROC AUC against the binary label.

    Both come from one table of class counts per distinct value, so the input is read once.
    """
    value = col("value")
    completed = col("completed")
    count = completed + col("dropout")
    long_df = unpivot_values(df.filter(is_binary(label)), [label], columns)
    # Replace missing values with an unlabelled 0: they are not counted, but the column is reported.
    long_df = long_df.withColumn(label, when(value.isNotNull(), col(label))).fillna(
        0.0, "value"
    )
    counts_df = long_df.groupBy("place", "value").agg(*class_counts(label))
    column_stats_df = counts_df.groupBy("place").agg(
        weighted_mean(value, count).alias("mean"),
        power_of_two_scale(F.min(value), F.max(value)).alias("unit"),
        try_divide(F.sum(completed), F.sum(count)).alias("share"),
    )
    centred = value / col("unit") - col("mean") / col("unit")
    moments = {
        "products": centred * (completed - count * col("share")),
        "squares": centred * centred * count,
        "distinct_values": (count > 0).cast("int"),
    }
    counts_df = join_null_safe(counts_df, broadcast(column_stats_df), ["place"])
    totals_df = compute_roc_auc_from_counts(
        counts_df.withColumns(moments),
        ["place"],
        double_levels("value"),
        also_sum=list(moments),
    )
    label_sum_squares = try_divide(completed, count) * col("dropout")
    correlation = _pearson(col("products"), col("squares"), label_sum_squares)
    return totals_df.select(
        unpivoted_column_name(columns).alias("column_name"),
        count.alias("n_rows"),
        when(col("distinct_values") > 1, correlation).alias("correlation"),
        "roc_auc",
    )


def _pearson(
    cross_products: Column, sum_squares_a: Column, sum_squares_b: Column
) -> Column:
    """Compute Pearson's r from centred moments, zeroing rounding noise and clamping to [-1, 1]."""
    r = try_divide(cross_products, sqrt(sum_squares_a) * sqrt(sum_squares_b))
    abs_r = F.abs(r)
    return (
        when(abs_r < _ROUNDING_TOLERANCE, 0.0).when(abs_r > 1, signum(r)).otherwise(r)
    )
