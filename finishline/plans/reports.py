"""Descriptive reporting jobs for completion rates and learner activity."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from finishline import learners
from finishline.functions.scores import is_binary
from finishline.learners import ACTIVITY_MEASURES, FEATURES, LABEL
from finishline.operators import correlation, distributions, outcomes
from finishline.operators.words import count_words
from finishline.runtime import rebalance_scan, run_in_parallel
from finishline.sources.folders import resolve_output_folder
from finishline.sources.tables import read_table, write_table


class ReportTable(NamedTuple):
    """A report's builder, applied to feature rows, and the SQL summed for its control total."""

    build: Callable[[DataFrame], DataFrame]
    counted: str


REPORT_COLUMNS = ("course_id", "motivation_label", LABEL, *FEATURES)

REPORT_TABLES = {
    "label_distribution": ReportTable(
        lambda df: outcomes.compute_label_distribution(df, LABEL), "n_rows"
    ),
    "motivation_pivot": ReportTable(
        lambda df: outcomes.pivot_outcomes(df, LABEL, ["motivation_label"]),
        "dropout + completed",
    ),
    "course_pivot": ReportTable(
        lambda df: outcomes.rank_by_rate(
            outcomes.pivot_outcomes(df, LABEL, ["course_id"]), "course_id"
        ),
        "dropout + completed",
    ),
    "correlation_matrix": ReportTable(
        lambda df: correlation.compute_pairwise_correlations(df, (*FEATURES, LABEL)),
        "n_pairs",
    ),
    "activity_histogram": ReportTable(
        lambda df: distributions.compute_class_histograms(df, LABEL, ACTIVITY_MEASURES),
        "n_rows",
    ),
}


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of cleaned records for each label.

    The dropout percentage is the baseline for model accuracy: the accuracy of always predicting
    dropout. Each non-binary label gets its own row.
    """
    return REPORT_TABLES["label_distribution"].build(
        learners.read_cleaned(spark, data_dir)
    )


def motivation_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dropout and completion counts and the completion rate for each motivation.

    Motivation labels are not normalised, so spelling variants and missing values stay visible.
    """
    return REPORT_TABLES["motivation_pivot"].build(
        learners.read_cleaned(spark, data_dir)
    )


def course_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropouts and completions per course, and rank courses by completion rate.

    Ties share a rank. Rate and rank are null for a course with neither outcome.
    """
    return REPORT_TABLES["course_pivot"].build(learners.read_cleaned(spark, data_dir))


def motivation_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned records by motivation and label in long format, including non-binary labels."""
    cleaned_df = learners.read_cleaned(spark, data_dir)
    return outcomes.count_labels(cleaned_df, LABEL, by=["motivation_label"])


def course_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned records by course and label in long format, including non-binary labels."""
    return outcomes.count_labels(
        learners.read_cleaned(spark, data_dir), LABEL, by=["course_id"]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and label over all cleaned records.

    Returns one row per ordered pair. Use it to check for multicollinearity when interpreting the
    model's coefficients.
    """
    return REPORT_TABLES["correlation_matrix"].build(
        learners.read_features(spark, data_dir)
    )


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 40-bin density histograms of four activity measures for each outcome class.

    Densities make the imbalanced classes comparable. Each histogram has its own bin range.
    """
    return REPORT_TABLES["activity_histogram"].build(
        learners.read_features(spark, data_dir)
    )


def report_tables_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five report tables and return their row counts and control totals.

    Dashboards can query these tables without scanning the source records. Rerunning with the same
    output folder overwrites them.
    """
    folder = resolve_output_folder(spark, output_dir)
    features_df = learners.read_features(spark, data_dir)

    def export_table(name: str) -> DataFrame:
        table = REPORT_TABLES[name]
        return write_table(table.build(features_df), folder, name).agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            coalesce(F.sum(expr(table.counted)), lit(0)).alias("n_counted"),
        )

    return reduce(DataFrame.union, run_in_parallel(spark, export_table, REPORT_TABLES))


def course_motivation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes and distinct learners over a cube of course and motivation.

    Distinct learner counts are not additive, because a learner can take several courses.
    """
    dimensions = {"course_id": "course", "motivation_label": "motivation"}
    cleaned_df = learners.read_cleaned(spark, data_dir)
    return outcomes.build_outcome_cube(
        cleaned_df, LABEL, dimensions, learner="learner_id"
    )


def course_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with completion and its class means, per course.

    Shows where the overall pattern does not hold, such as in a course without videos.
    """
    features_df = learners.read_features(spark, data_dir)
    return correlation.compute_label_correlations(
        features_df, LABEL, FEATURES, by=["course_id"]
    )


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's count, mean, stddev, min, max and exact quartiles per outcome."""
    return distributions.compute_class_summaries(
        learners.read_features(spark, data_dir), LABEL, FEATURES
    )


def activity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and upper quantiles of four activity measures per course and outcome.

    Each estimate is an observed value from its group, with a rank error well under 1%.
    """
    features_df = learners.read_features(spark, data_dir).filter(is_binary(LABEL))
    return distributions.compute_approx_quantiles(
        features_df, ["course_id", LABEL], ACTIVITY_MEASURES
    )


def keyed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences per language.

    Reads the ``documents`` table. Text is tokenised on spaces, tabs and line breaks only.
    """
    documents_df = rebalance_scan(read_table(spark, data_dir, "documents"))
    return count_words(documents_df, "text", by=["lang"])
