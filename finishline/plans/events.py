"""Batch jobs over the learner activity event log."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from finishline import learners
from finishline.operators import activity, traffic
from finishline.operators.features import add_features
from finishline.sources.tables import read_table

# The engagement features that can be derived from counts and dates alone.
_COUNTER_FEATURE_RULES = replace(
    learners.ENGAGEMENT_FEATURE_RULES, dates={}, positive_flags={}, category_flags={}
)


def ingestion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested events per topic and second, and compare with the topic's average throughput.

    Seconds without events have no row but lower the average. Redeliveries are counted as traffic.
    """
    return traffic.compute_rate_per_second(_read_events(spark, data_dir))


def ingestion_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's peak second, minute and hour, with their peak-to-average ratios.

    ``peak_ratio`` is the headroom that a consumer of the topic needs.
    """
    return traffic.find_peak_windows(_read_events(spark, data_dir))


def activity_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per enrolment with the activity counts and rates that the model uses.

    Aggregates the raw log into the export's metrics. Redelivered events are deduplicated.
    """
    facts = activity.extract_enrolment_facts(_read_events(spark, data_dir)).distinct()
    return add_features(
        activity.aggregate_enrolment_counters(facts), _COUNTER_FEATURE_RULES
    )


def daily_activity_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily activity by course and outcome (completed or dropped out).

    Events whose enrolment has no record or no valid label are reported as ``Unknown``.
    """
    records = learners.read_records(spark, data_dir)
    return activity.count_daily_activity_by_outcome(
        _read_events(spark, data_dir), records, learners.LABEL
    )


def active_learners_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active learners per course and day, and over the trailing week.

    Days are based on arrival time. The estimates have a standard error of about 1%.
    """
    return activity.estimate_active_learners(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_events")
