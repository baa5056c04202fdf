"""Dropout and completion aggregates: overall, per group, ranked and with subtotals."""

from collections.abc import Mapping, Sequence
from itertools import compress, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    grouping,
    isnotnull,
    lead,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from finishline.operators.joins import with_group_aggregates
from finishline.operators.ordering import (
    cumulative_frame,
    with_descending_totals,
    unbounded_frame,
)
from finishline.runtime import get_shuffle_partitions

_ROW_COUNTS = ("n_rows", "dropout", "completed")


def outcome_name(label: Column, default: str) -> Column:
    return when(label == 0, "Dropout").when(label == 1, "Completed").otherwise(default)


def class_counts(label: str) -> list[Column]:
    """Return the ``dropout`` and ``completed`` count aggregates. Other labels are ignored."""
    return [
        count_if(col(label) == 0).alias("dropout"),
        count_if(col(label) == 1).alias("completed"),
    ]


def completion_rate() -> Column:
    """Return ``completed / (dropout + completed)``, or null when both counts are 0."""
    return try_divide("completed", col("dropout") + col("completed"))


def count_labels(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per group and label value, in long format."""
    return df.groupBy(*by, label).agg(count("*").alias("n_rows"))


def compute_label_distribution(df: DataFrame, label: str) -> DataFrame:
    """Return the row count and percentage of each observed label, in ascending label order."""
    counts_df = count_labels(df, label)
    total = counts_df.agg(F.sum("n_rows")).scalar()
    return counts_df.select(
        label,
        outcome_name(col(label), "Other").alias("outcome"),
        "n_rows",
        (100.0 * col("n_rows") / total).alias("share_pct"),
    ).orderBy(label)


def pivot_outcomes(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Pivot class counts into columns per group. Missing classes count as 0; null keys are kept."""
    pivot_df = df.groupBy(*by).agg(*class_counts(label))
    return pivot_df.withColumn("completion_rate", completion_rate())


def rank_by_rate(pivot_df: DataFrame, key: str) -> DataFrame:
    """Add ``rate_rank``: 1 plus the number of groups with a strictly higher completion rate.

    Only distinct rates are sorted. Rates can be heavily skewed towards one value (typically 0),
    so the ranks are joined back with a salted join.
    """

    def add_rate_rank(rates_df: DataFrame) -> DataFrame:
        non_null_df = rates_df.filter(col("completion_rate").isNotNull())
        totals_df = with_descending_totals(non_null_df, "completion_rate", ["tied"])
        n_higher = col("through_tied") - col("tied")
        return totals_df.select(
            *rates_df.columns, (n_higher + 1).cast("int").alias("rate_rank")
        )

    tie_count = count("*").alias("tied")
    return with_group_aggregates(
        pivot_df, ["completion_rate"], key, [tie_count], add_rate_rank, "left"
    ).drop("tied")


def build_funnel(df: DataFrame, label: str, by: Sequence[str], step: str) -> DataFrame:
    """Count the rows that stop at each ``step`` and the rows that reach it, per group.

    Each group includes every step from 0 to its maximum, even steps at which no row stops.
    ``completion_rate`` is computed over the rows that reach the step. Each window partition
    holds only one row per distinct step.
    """
    step_counts_df = df.groupBy(*by, step).agg(
        count("*").alias("n_stopped"), *class_counts(label)
    )
    desc_window = Window.partitionBy(*by).orderBy(desc(step))
    source_cols = {
        "n_reached": "n_stopped",
        "dropout": "dropout",
        "completed": "completed",
    }
    window_exprs = {
        **{
            name: F.sum(source).over(cumulative_frame(desc_window))
            for name, source in source_cols.items()
        },
        "n_started": F.sum("n_stopped").over(unbounded_frame(desc_window)),
        "steps": sequence(lead(step, default=-1).over(desc_window) + 1, step),
    }
    gap_filled_df = step_counts_df.withColumns(window_exprs).withColumn(
        "reached", explode("steps")
    )
    return gap_filled_df.select(
        *by,
        col("reached").alias(step),
        when(col("reached") == col(step), col("n_stopped"))
        .otherwise(0)
        .alias("n_stopped"),
        "n_reached",
        (col("n_reached") / col("n_started")).alias("reached_share"),
        completion_rate().alias("completion_rate"),
    )


def build_outcome_cube(
    df: DataFrame, label: str, dimensions: Mapping[str, str], learner: str
) -> DataFrame:
    """Build a cube of outcome counts and exact distinct learner counts over ``dimensions``.

    ``dimensions`` maps each column to its short name. ``grouped_by`` concatenates the short names
    in a row's grouping set, which distinguishes subtotals from nulls in the data. The grand total
    is labelled ``all``.
    """
    grouping_label = concat_ws(
        "_", *(when(grouping(column) == 0, name) for column, name in dimensions.items())
    )
    cells_df, learner_count_cols = _build_additive_cells(
        df, label, list(dimensions), learner
    )
    learners_by_grouping_id = array(*map(_sum_or_zero, learner_count_cols))
    # A cube over empty input has no rows, so add a zero-count row to always get a grand total.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("n_rows")
    )
    cube_df = (
        cells_df.unionByName(placeholder_df, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(
            when(grouping_label == "", "all")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            *(_sum_or_zero(name).alias(name) for name in _ROW_COUNTS),
            learners_by_grouping_id[F.grouping_id()].alias("n_learners"),
        )
    )
    return cube_df.filter((col("n_rows") > 0) | (col("grouped_by") == "all")).select(
        "grouped_by",
        *dimensions,
        *_ROW_COUNTS,
        "n_learners",
        completion_rate().alias("completion_rate"),
    )


def _build_additive_cells(
    df: DataFrame, label: str, dimensions: Sequence[str], learner: str
) -> tuple[DataFrame, list[str]]:
    """Aggregate to the cube's finest grain, with counts that are additive for every grouping set.

    Within each group of a grouping set, a learner is counted in exactly one cell. Each grouping
    set has its own learner count column; the names are returned in ``grouping_id`` order. Rows
    are pre-aggregated, so even the most active learner sends at most one row per cell to a task.
    """
    # Set the partition count, or AQE would coalesce by compressed size despite the two sorts that follow.
    learner_cells_df = (
        df.groupBy(learner, *dimensions)
        .agg(count("*").alias("n_rows"), *class_counts(label))
        .repartition(get_shuffle_partitions(df.sparkSession), learner)
    )
    learner_flags = {}
    for grouping_id, dimension_mask in enumerate(
        product((True, False), repeat=len(dimensions))
    ):
        group_cols = list(compress(dimensions, dimension_mask))
        rolled_up_cols = [name for name in dimensions if name not in group_cols]
        window = Window.partitionBy(learner, *group_cols).orderBy(*rolled_up_cols)
        is_first = row_number().over(window) == 1 if rolled_up_cols else lit(True)
        learner_flags[f"_learners_{grouping_id}"] = is_first & isnotnull(learner)
    cells_df = (
        learner_cells_df.withColumns(learner_flags)
        .groupBy(*dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in _ROW_COUNTS),
            *(count_if(name).alias(name) for name in learner_flags),
        )
    )
    return cells_df, list(learner_flags)


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0))
