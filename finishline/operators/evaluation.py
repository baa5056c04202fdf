"""Distributed computation of unweighted binary classification metrics.

Inputs have a label of 0 or 1 and a ``score`` in [0, 1], rounded to nine decimals for ranking.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from finishline.functions.draws import DEFAULT_SEED
from finishline.functions.scores import (
    CONFUSION_COLUMNS,
    DECISION_THRESHOLD,
    confusion_metrics,
    confusion_counts,
    predict_label,
    round_score,
)
from finishline.operators import ranking
from finishline.operators.distributions import unpivoted_column_name
from finishline.operators.ordering import (
    BandLevels,
    cumulative_frame,
    unit_interval_levels,
)
from finishline.runtime import get_shuffle_partitions

ROWS_PER_BAND = 1_000_000
_SAMPLES_PER_BAND = 1000


def compute_roc_auc_from_counts(
    counts_df: DataFrame,
    by: Sequence[str],
    levels: BandLevels,
    also_sum: Sequence[str] = (),
    wins: str | None = None,
) -> DataFrame:
    """Compute exact ``roc_auc`` per group from ``completed`` and ``dropout`` counts per value.

    AUC is the Mann-Whitney U statistic divided by the number of completed-dropout pairs. U counts
    the pairs in which the completed row ranks higher, with ties counting half. Pairs are never
    materialised: a band's U is the sum of U over its sub-bands, plus each sub-band's completions
    times the dropouts in lower sub-bands. U is stored as a double because it overflows a 64-bit
    integer long before the row count does.

    If each input row covers a range of values, ``wins`` names the column holding U for that range.
    """
    completed = col("completed").cast("double")
    dropout = col("dropout")
    sums = [
        F.sum(name).alias(name) for name in ("_wins", "completed", "dropout", *also_sum)
    ]
    partial_u = col(wins) if wins else completed * dropout / 2
    df = counts_df.withColumns(dict(levels))
    level_cols = list(levels)
    while level_cols:
        order_col = level_cols.pop()
        # Put the band columns first so most sort comparisons can skip the string group keys.
        band_window = Window.partitionBy(*level_cols, *by).orderBy(order_col)
        dropouts_below = F.sum(dropout).over(cumulative_frame(band_window)) - dropout
        df = df.withColumn("_wins", partial_u + completed * dropouts_below)
        df = df.groupBy(*by, *level_cols).agg(*sums)
        partial_u = col("_wins")
    return df.withColumn("roc_auc", try_divide("_wins", completed * dropout)).drop(
        "_wins"
    )


def compute_roc_auc_from_scores(
    rows: DataFrame, label: str, scores: Sequence[Column], group: str, n_rows: int
) -> DataFrame:
    """Compute exact ``roc_auc`` of unrounded ``scores`` per score index (``place``) and group.

    ``group`` must be a low-cardinality integer column. Unrounded scores are mostly unique, so
    counting by value would shuffle one row per score several times. Instead, each task emits
    sorted runs, which are shuffled once into bands of about ``ROWS_PER_BAND`` rows. As in range
    partitioning, ``n_rows`` and a sample determine the band boundaries; neither affects the AUC.
    """
    scored_df = rows.select(
        col(group).alias("group"),
        col(label).alias("label"),
        array(*scores).cast("array<double>").alias("scores"),
    )
    n_bands = 1 + n_rows // ROWS_PER_BAND
    edges = [[]] * len(scores)
    if n_bands > 1:
        probabilities = [band / n_bands for band in range(1, n_bands)]
        quantiles = (
            percentile_approx(col("scores")[score_index], probabilities, 100 * n_bands)
            for score_index in range(len(scores))
        )
        sample_df = scored_df.sample(
            min(1.0, _SAMPLES_PER_BAND / ROWS_PER_BAND), DEFAULT_SEED
        )
        edges = [score_edges or [] for score_edges in sample_df.agg(*quantiles).first()]
    band_totals_df = (
        scored_df.mapInArrow(
            partial(ranking.cut_runs, edges=edges), ranking.RUNS_SCHEMA
        )
        .groupBy(*ranking.BAND_KEYS)
        .applyInArrow(ranking.band_totals, ranking.BAND_TOTALS_SCHEMA)
    )
    auc_df = compute_roc_auc_from_counts(
        band_totals_df, ["place", "group"], {"band": col("band")}, wins="wins"
    )
    return auc_df.withColumnRenamed("group", group)


def compute_classification_metrics(
    scored_df: DataFrame,
    label: str,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
    copies: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Compute ``n_rows``, confusion counts, derived metrics and ``roc_auc`` per group in one pass.

    For pre-aggregated input, ``copies`` names the row count column. Such input needs no separate
    shuffle for counting: with ``partitions``, it is repartitioned by group and band into that
    many tasks, which both aggregate and rank it. Either way, only distinct scores are retained.
    """
    score, levels = col("score"), unit_interval_levels("score")
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    group_keys = [*by, "score"]
    df = scored_df.withColumn("_predicted", predict_label(score, threshold))
    df = df.withColumn("score", round_score(score))
    if partitions:
        band_col, _ = levels
        df = df.withColumns(levels).repartition(partitions, *by, band_col)
        group_keys, levels = [*group_keys, band_col], {
            name: col(name) for name in levels
        }
    counts_df = (
        df.groupBy(*group_keys)
        .agg(*confusion_counts(col(label), col("_predicted"), copies))
        .withColumns({"completed": tp + fn, "dropout": fp + tn})
    )
    totals_df = compute_roc_auc_from_counts(
        counts_df, by, levels, also_sum=["tp", "fp"]
    )
    return (
        totals_df.withColumns({"fn": col("completed") - tp, "tn": col("dropout") - fp})
        .select(*by, *CONFUSION_COLUMNS, "roc_auc")
        .fillna(0, list(CONFUSION_COLUMNS))
        .withColumns({"n_rows": tp + fp + fn + tn, **confusion_metrics()})
    )


def metric_list(metrics: DataFrame) -> DataFrame:
    """Unpivot one row of :func:`compute_classification_metrics` into name-value rows.

    All values are null if no rows were evaluated.
    """
    metric_names = [*confusion_metrics(), "roc_auc"]
    has_rows = col("n_rows") > 0
    masked_df = metrics.withColumns(
        {name: when(has_rows, col(name)) for name in metric_names}
    )
    return masked_df.unpivot([], metric_names, "metric", "metric_value")


def compute_confusion_counts(
    scored_df: DataFrame, label: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the four confusion matrix counts as one row, without ranking the scores."""
    return scored_df.agg(
        *confusion_counts(col(label), predict_label(col("score"), threshold))
    )


def confusion_table(cells: DataFrame) -> DataFrame:
    """Unpivot one row of confusion counts into the full 2x2 matrix, including zero counts."""
    matrix_df = cells.selectExpr("""stack(4,
            0, 0, tn, tn + fp,
            0, 1, fp, tn + fp,
            1, 0, fn, fn + tp,
            1, 1, tp, fn + tp
        ) AS (actual, predicted, n_rows, n_actual)""")
    return matrix_df.withColumn(
        "share_of_actual", try_divide("n_rows", "n_actual")
    ).drop("n_actual")


def compute_metrics_by_segment(
    scored_df: DataFrame, label: str, dimensions: Sequence[str]
) -> DataFrame:
    """Run :func:`compute_classification_metrics` per value of each string column in ``dimensions``.

    Identical rows are pre-aggregated to reduce skew from frequent scores, then exploded by
    dimension. Each dimension gets twice the shuffle partition count, because the same tasks
    both aggregate and rank.
    """
    aggregated_df = scored_df.groupBy(*dimensions, label, "score").agg(
        count("*").alias("_copies")
    )
    segment = posexplode(array(*dimensions)).alias("place", "segment")
    metrics_df = compute_classification_metrics(
        aggregated_df.select(segment, label, "score", "_copies"),
        label,
        by=["place", "segment"],
        copies="_copies",
        partitions=2 * len(dimensions) * get_shuffle_partitions(scored_df.sparkSession),
    )
    return metrics_df.select(
        unpivoted_column_name(dimensions).alias("dimension"), "*"
    ).drop("place")
