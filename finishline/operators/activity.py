"""Aggregate the raw event log into counts per enrolment, course and day.

Events are aggregated before being joined to learner records, so neither a high-volume account
nor a heavily duplicated enrolment can cause join fan-out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    max_by,
    size,
    unix_date,
    when,
)

from finishline.operators.joins import with_group_aggregates
from finishline.operators.keyed import filter_not_null
from finishline.operators.outcomes import outcome_name
from finishline.operators.profiling import SKETCH_PRECISION
from finishline.sources.schemas import ENROLMENT_KEY

COUNTERS = ("nevents", "ndays_act", "nplay_video", "nforum_posts", "nchapters")


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate attributable events. Redeliveries are identical, so ``distinct`` is enough."""
    return filter_attributable_events(events_df).distinct()


def extract_enrolment_facts(events_df: DataFrame) -> DataFrame:
    """Unpivot each delivery into enrolment facts: an event, an active day and an optional chapter.

    A fact is a ``kind`` and a ``value``. Deduplicating facts removes redeliveries and makes days
    and chapters distinct in one shuffle, without skew from high-volume enrolments.
    """
    facts = expr("""stack(3,
            CASE WHEN is_play THEN 'play' WHEN is_post THEN 'post' ELSE 'other' END, event_id,
            'day', bigint(unix_date(activity_date)),
            'chapter', bigint(chapter_no)
        ) AS (kind, value)""")
    return (
        filter_attributable_events(events_df)
        .select(*ENROLMENT_KEY, facts)
        .filter(col("value").isNotNull())
    )


def aggregate_enrolment_counters(facts_df: DataFrame) -> DataFrame:
    """Compute the ``COUNTERS`` and the first and last active day for each enrolment.

    Expects the deduplicated output of :func:`extract_enrolment_facts`.
    """
    kind = col("kind")
    activity_date = when(kind == "day", date_from_unix_date("value"))
    return facts_df.groupBy(*ENROLMENT_KEY).agg(
        count_if(kind.isin("play", "post", "other")).alias("nevents"),
        count(activity_date).alias("ndays_act"),
        count_if(kind == "play").alias("nplay_video"),
        count_if(kind == "post").alias("nforum_posts"),
        count_if(kind == "chapter").alias("nchapters"),
        F.min(activity_date).alias("start_dt"),
        F.max(activity_date).alias("last_dt"),
    )


def aggregate_running_counters(events_df: DataFrame) -> DataFrame:
    """Compute the same output as :func:`aggregate_enrolment_counters` directly from events.

    Expects the deduplicated output of :func:`filter_attributable_events`. The streaming state per
    enrolment is then just its counts and its distinct days and chapters.
    """
    active_dates = collect_set("activity_date")
    return events_df.groupBy(*ENROLMENT_KEY).agg(
        count("*").alias("nevents"),
        size(active_dates).cast("bigint").alias("ndays_act"),
        count_if("is_play").alias("nplay_video"),
        count_if("is_post").alias("nforum_posts"),
        size(collect_set("chapter_no")).cast("bigint").alias("nchapters"),
        array_min(active_dates).alias("start_dt"),
        array_max(active_dates).alias("last_dt"),
    )


def count_daily_activity_by_outcome(
    events_df: DataFrame, records_df: DataFrame, label: str
) -> DataFrame:
    """Count events and learners per course, day and outcome, using the latest record's outcome."""
    learner_days_df = (
        deduplicate_events(events_df)
        .groupBy(*ENROLMENT_KEY, "activity_date")
        .agg(count("*").alias("events"), count_if("is_play").alias("plays"))
    )
    outcomes_df = (
        filter_not_null(records_df, ENROLMENT_KEY)
        .groupBy(*ENROLMENT_KEY)
        .agg(max_by(label, "row_id").alias(label))
    )
    outcome = outcome_name(col(label), "Unknown").alias("outcome")
    return (
        learner_days_df.join(outcomes_df, list(ENROLMENT_KEY), "left")
        .groupBy("course_id", "activity_date", outcome)
        .agg(
            F.sum("events").alias("n_events"),
            F.sum("plays").alias("n_video_plays"),
            count("*").alias("n_learners"),
        )
        .withColumn("events_per_learner", col("n_events") / col("n_learners"))
    )


def estimate_active_learners(events_df: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct learners per course and arrival date, daily and over a trailing window.

    The trailing estimate merges daily HyperLogLog sketches, so each course's window partition
    holds only one row per day.
    """
    arrival_date = col("received_at").cast("date").alias("activity_date")
    daily_df = (
        filter_not_null(events_df, ENROLMENT_KEY)
        .groupBy("course_id", arrival_date)
        .agg(
            count("*").alias("n_deliveries"),
            hll_sketch_agg("learner_id", SKETCH_PRECISION).alias("learners"),
        )
    )
    window = (
        Window.partitionBy("course_id")
        .orderBy(unix_date("activity_date"))
        .rangeBetween(1 - trailing_days, Window.currentRow)
    )
    return daily_df.select(
        "course_id",
        "activity_date",
        "n_deliveries",
        hll_sketch_estimate("learners").alias("learners_day"),
        hll_sketch_estimate(hll_union_agg("learners").over(window)).alias(
            "learners_week"
        ),
    )


def with_early_activity(
    records_df: DataFrame, events_df: DataFrame, days: int = 7
) -> DataFrame:
    """Add ``COUNTERS`` for the first ``days`` from ``start_dt``, dropping records with no such events.

    Dates are bucketed into periods of ``days``. A record's window overlaps at most two periods,
    which turns the range join into an equi-join. Records with the same enrolment and start date
    share their counters, and are salted by ``row_id`` to handle skew.
    """
    activity_date = col("activity_date")

    def to_period(date: Column) -> Column:
        return floor(unix_date(date) / days)

    activity_df = (
        deduplicate_events(events_df)
        .groupBy(*ENROLMENT_KEY, "activity_date", "chapter_no")
        .agg(
            count("*").alias("events"),
            count_if("is_play").alias("plays"),
            count_if("is_post").alias("posts"),
        )
        .withColumn("period", to_period(activity_date))
    )
    first_period = to_period(col("start_dt"))

    def add_counters(groups_df: DataFrame) -> DataFrame:
        return (
            groups_df.withColumn(
                "period", explode(array(first_period, first_period + 1))
            )
            .join(activity_df, [*ENROLMENT_KEY, "period"])
            .filter(datediff(activity_date, "start_dt").between(0, days - 1))
            .groupBy(*groups_df.columns)
            .agg(
                F.sum("events").alias("nevents"),
                count_distinct(activity_date).alias("ndays_act"),
                F.sum("plays").alias("nplay_video"),
                F.sum("posts").alias("nforum_posts"),
                count_distinct("chapter_no").alias("nchapters"),
            )
        )

    group_keys = [*ENROLMENT_KEY, "start_dt"]
    return with_group_aggregates(
        filter_not_null(records_df, group_keys),
        group_keys,
        "row_id",
        refine=add_counters,
    )


def filter_attributable_events(events_df: DataFrame) -> DataFrame:
    """Keep events with a non-null enrolment key and time, selecting the columns the counters need."""
    return filter_not_null(events_df, [*ENROLMENT_KEY, "event_time"]).select(
        "event_id",
        *ENROLMENT_KEY,
        col("event_time").cast("date").alias("activity_date"),
        "chapter_no",
        col("event_type").eqNullSafe("video_play").alias("is_play"),
        col("event_type").eqNullSafe("forum_post").alias("is_post"),
    )
