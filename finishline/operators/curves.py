"""Classifier evaluation across thresholds: ROC, precision-recall, threshold sweeps and score bands.

Inputs have a binary label and a ``score`` in [0, 1]. Unpartitioned windows in this module only
run over aggregated tables whose size is bounded by an argument, regardless of the input size.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    concat,
    count,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    lit,
    percentile_approx,
    rint,
    row_number,
    try_divide,
    when,
)

from finishline.functions.scores import (
    CONFUSION_COLUMNS,
    class_metrics,
    predict_label,
    round_score,
)
from finishline.operators.joins import with_group_aggregates
from finishline.operators.ordering import (
    integer_levels,
    cumulative_frame,
    with_descending_totals,
    unit_interval_levels,
    find_values_at_ranks,
    unbounded_frame,
)
from finishline.operators.outcomes import class_counts
from finishline.runtime import create_small_dataframe

_BINNED_ROC_SCHEMA = "point_no int, threshold double, fpr double, tpr double, roc_auc double, n_scored long"


def roc_points(
    scored: DataFrame, label: str, drop_intermediate: bool = True
) -> DataFrame:
    """Compute the exact ROC curve: the origin (null threshold) plus one point per distinct score.

    ``drop_intermediate`` omits an interior point if the steps before and after it are identical,
    since it does not affect the shape of the curve.
    """
    counts_df = _count_classes_by_score(scored, label)
    curve_df = _with_cumulative_counts(counts_df)
    if drop_intermediate:
        completed = col("completed")
        dropout = col("dropout")
        is_first = col("tp") + col("fp") == completed + dropout
        is_redundant = completed.eqNullSafe(col("next_completed")) & dropout.eqNullSafe(
            col("next_dropout")
        )
        curve_df = curve_df.filter(is_first | ~is_redundant)
    origin_df = counts_df.agg(
        F.sum("completed").alias("total_completed"),
        F.sum("dropout").alias("total_dropout"),
    ).withColumns({"tp": lit(0), "fp": lit(0)})
    return (
        curve_df.unionByName(origin_df, allowMissingColumns=True)
        .select(
            "threshold",
            "fp",
            "tp",
            try_divide("fp", "total_dropout").alias("fpr"),
            try_divide("tp", "total_completed").alias("tpr"),
        )
        .withColumn("baseline_tpr", col("fpr"))
    )


def precision_recall_points(scored: DataFrame, label: str) -> DataFrame:
    """Compute precision and recall at each score with a completion, plus average precision."""
    points = (
        _with_cumulative_counts(_count_classes_by_score(scored, label))
        .filter(col("completed") > 0)
        .withColumn("precision_value", col("tp") / (col("tp") + col("fp")))
    )
    avg_precision_df = points.agg(
        F.sum(col("precision_value") * col("completed")) / F.sum("completed")
    )
    return points.select(
        "threshold",
        "tp",
        "fp",
        "precision_value",
        (col("tp") / col("total_completed")).alias("recall_value"),
        avg_precision_df.scalar().alias("average_precision"),
    )


def binned_roc_points(scored: DataFrame, label: str, points: int = 1000) -> DataFrame:
    """Compute a ROC curve with at most ``points`` exact points after the origin, and its AUC.

    Approximate quantiles of each class supply half the thresholds. Each bin holds at most about
    ``2 / points`` of either class, which keeps the AUC within about ``1 / points`` of the exact
    value regardless of score distribution or ties. Takes two scans and shuffles no input rows.
    The result is empty if a class is absent.
    """
    n_quantiles = points // 2
    probabilities = expr(
        f"array({', '.join(f'{step / n_quantiles}D' for step in range(n_quantiles))})"
    )
    quantiles_df = scored.groupBy(label).agg(
        percentile_approx("score", probabilities, 10 * points)
    )
    quantiles = [row[1] for row in quantiles_df.collect()]
    if len(quantiles) < 2:
        return create_small_dataframe(scored.sparkSession, [], _BINNED_ROC_SCHEMA)

    bin_edges = [-math.inf, *sorted({*quantiles[0], *quantiles[1]}), math.inf]
    bins_df = (
        Bucketizer(splits=bin_edges, inputCol="score", outputCol="_bin")
        .transform(scored)
        .groupBy("_bin")
        .agg(F.min("score").alias("threshold"), *class_counts(label))
    )
    origin_df = create_small_dataframe(
        scored.sparkSession, [(0, 0)], "dropout long, completed long"
    )
    window = Window.orderBy(desc_nulls_first("threshold"))
    total_completed, total_dropout = (
        F.sum(c).over(unbounded_frame(window)) for c in ("completed", "dropout")
    )
    curve_df = bins_df.unionByName(origin_df, allowMissingColumns=True).withColumns(
        {
            "point_no": row_number().over(window) - 1,
            "tp": F.sum("completed").over(cumulative_frame(window)),
            "fp": F.sum("dropout").over(cumulative_frame(window)),
            "total_completed": total_completed,
            "total_dropout": total_dropout,
        }
    )
    trapezoid_area = (col("tp") - col("completed") / 2) * col("dropout")
    auc = (
        F.sum(trapezoid_area).over(unbounded_frame(window))
        / col("total_completed")
        / col("total_dropout")
    )
    return curve_df.select(
        "point_no",
        "threshold",
        (col("fp") / col("total_dropout")).alias("fpr"),
        (col("tp") / col("total_completed")).alias("tpr"),
        auc.alias("roc_auc"),
        (col("total_completed") + col("total_dropout")).alias("n_scored"),
    )


def sweep_thresholds(scored: DataFrame, label: str) -> DataFrame:
    """Compute the confusion matrix and F1 at every whole-percent threshold.

    ``is_best`` flags the lowest threshold with the maximum F1. Each row is counted once, in the
    bucket of the lowest threshold that its score does not exceed.
    """
    score = col("score")
    nearest_pct = rint(score * 100).cast("int")
    bucket_pct = when(score > nearest_pct / 100, nearest_pct + 1).otherwise(nearest_pct)
    thresholds_df = scored.sparkSession.range(101, numPartitions=1).select(
        col("id").cast("int").alias("threshold_pct")
    )
    counts_df = (
        scored.select(bucket_pct.alias("threshold_pct"), label)
        .unionByName(thresholds_df, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(*class_counts(label))
    )
    threshold_window = Window.orderBy("threshold_pct")
    fn, tn = (
        F.sum(name).over(cumulative_frame(threshold_window))
        for name in ("completed", "dropout")
    )
    confusion_df = counts_df.select(
        "threshold_pct",
        (F.sum("completed").over(unbounded_frame(threshold_window)) - fn).alias("tp"),
        (F.sum("dropout").over(unbounded_frame(threshold_window)) - tn).alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
    )
    metrics = class_metrics(col("tp"), col("fp"), col("fn"))
    f1_window = Window.orderBy(desc("f1"), "threshold_pct")
    return confusion_df.select(
        "threshold_pct",
        *CONFUSION_COLUMNS,
        metrics["precision"].alias("precision_value"),
        metrics["recall"].alias("recall_value"),
        metrics["f1"].alias("f1"),
    ).withColumn("is_best", row_number().over(f1_window) == 1)


def compute_score_bands(
    scored: DataFrame, label: str, key: str, n_bands: int = 10
) -> DataFrame:
    """Split rows into equal-sized bands by descending score and compute each band's gain and lift.

    The unique ``bigint`` column ``key`` breaks ties. Only the first row of each band is looked
    up; all other rows are assigned by comparison with those boundaries, which avoids a sort.
    """
    summary_df = scored.groupBy(_assign_band(scored, key, n_bands)).agg(
        count("*").alias("n_rows"),
        count_if(col(label) == 1).alias("n_completed"),
        F.min("score").alias("min_score"),
        avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
    )
    window = Window.orderBy("band")
    total_rows, total_completed = (
        F.sum(c).over(unbounded_frame(window)) for c in ("n_rows", "n_completed")
    )
    cumulative_completed = F.sum("n_completed").over(cumulative_frame(window))
    completion_rate = col("n_completed") / col("n_rows")
    return summary_df.withColumns(
        {
            "completion_rate": completion_rate,
            "cumulative_gain": try_divide(cumulative_completed, total_completed),
            "lift": try_divide(completion_rate, total_completed / total_rows),
        }
    )


def with_evaluation_columns(
    scored: DataFrame, label: str, key: str, n_bands: int = 10
) -> DataFrame:
    """Add each row's confusion matrix ``cell``, ``tpr`` and ``fpr`` at its score, and ``band``.

    The rates are joined back with a salted join to handle skew, as many rows can share a score.
    """

    def with_roc_rates(counts_df: DataFrame) -> DataFrame:
        return _with_cumulative_counts(counts_df).select(
            *counts_df.columns,
            try_divide("tp", "total_completed").alias("tpr"),
            try_divide("fp", "total_dropout").alias("fpr"),
        )

    prediction = predict_label(col("score"))
    cell_prefix = when(col(label) == prediction, "t").otherwise("f")
    cell = concat(cell_prefix, when(prediction == 1, "p").otherwise("n")).alias("cell")
    df = scored.withColumn("threshold", round_score(col("score")))
    joined_df = with_group_aggregates(
        df, ["threshold"], key, class_counts(label), with_roc_rates
    )
    return joined_df.select(
        *scored.columns, cell, "tpr", "fpr", _assign_band(scored, key, n_bands)
    )


def _assign_band(scored: DataFrame, key: str, n_bands: int) -> Column:
    def get_boundary_ranks(n_rows: Column) -> Column:
        return array(*(ceil(n_rows * band / n_bands) + 1 for band in range(1, n_bands)))

    negated_score = -round_score(col("score"))
    df = scored.withColumn("_falling", negated_score)
    levels = {**unit_interval_levels("_falling"), **integer_levels(key)}
    boundaries = find_values_at_ranks(
        df, [], levels, get_boundary_ranks
    ).table.collect()

    band = lit(1)
    for boundary in sorted(boundaries, key=lambda row: row["rank"]):
        is_at_or_after = (negated_score > boundary["_falling"]) | (
            (negated_score == boundary["_falling"]) & (col(key) >= boundary[key])
        )
        band_number = 1 + n_bands * (boundary["rank"] - 1) // boundary["group_rows"]
        band = when(is_at_or_after, band_number).otherwise(band)
    return band.alias("band")


def _count_classes_by_score(scored: DataFrame, label: str) -> DataFrame:
    threshold = round_score(col("score")).alias("threshold")
    return scored.groupBy(threshold).agg(*class_counts(label))


def _with_cumulative_counts(counts_df: DataFrame) -> DataFrame:
    """Add ``tp`` and ``fp``: the per-class counts of rows scoring at or above the threshold."""
    cumulative_df = with_descending_totals(
        counts_df, "threshold", ["completed", "dropout"]
    )
    return cumulative_df.withColumnsRenamed(
        {"through_completed": "tp", "through_dropout": "fp"}
    )
