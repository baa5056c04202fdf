"""Tables maintained from the change feed, tolerating out-of-order and duplicate updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when
from pyspark.sql.types import StructType

from finishline.learners import CLEANING_RULES, LABEL
from finishline.operators.outcomes import completion_rate
from finishline.plans.enrolments import UPDATE_ORDER, get_latest_updates
from finishline.sources.folders import join_path, resolve_output_folder
from finishline.sources.schemas import ENROLMENT_KEY
from finishline.sources.tables import stream_table
from finishline.sources.versioned import KEY_BUCKETS, UpsertTable
from finishline.streaming.job import StreamJob, create_checkpointed_writer, upsert_into

_OUTCOMES = ("dropout", "completed", "undecided")
_COURSE_COUNTS_SCHEMA = "course_id string, dropout long, completed long, undecided long, completion_rate double"


def record_upsert_job(updates: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that upserts the latest update per enrolment, writing only each batch's keys."""
    return upsert_into(
        get_latest_updates(updates), ENROLMENT_KEY, output_dir, "current_enrolments"
    )


def course_outcomes_job(
    updates: DataFrame, output_dir: str, buckets: int = KEY_BUCKETS
) -> StreamJob:
    """Build a job that maintains outcome counts per course, retracting superseded outcomes.

    Chained streaming aggregations do not support retractions. Instead, the stream stores each
    enrolment's current outcome, and each batch applies the delta from the previous outcomes
    to the stored course counts. Both tables are read as of the previous batch, which makes
    replays idempotent, and only the buckets affected by the batch are scanned.
    """
    spark, label = updates.sparkSession, col(LABEL)
    outcome = (
        when(label == 0, "dropout").when(label == 1, "completed").otherwise("undecided")
    )
    valid_outcome = when(CLEANING_RULES.accepts(need_label=False), outcome).alias(
        "outcome"
    )
    latest_df = get_latest_updates(
        updates.select(*ENROLMENT_KEY, *UPDATE_ORDER, valid_outcome)
    )
    latest_df = latest_df.select(*ENROLMENT_KEY, "outcome")

    def open_table(name: str, schema: StructType, *keys: str) -> UpsertTable:
        return UpsertTable(spark, join_path(output_dir, name), schema, keys, buckets)

    outcomes = open_table("enrolment_outcomes", latest_df.schema, *ENROLMENT_KEY)
    courses = open_table(
        "course_outcomes", StructType.fromDDL(_COURSE_COUNTS_SCHEMA), "course_id"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        outcomes.upsert(batch_df, batch_id)
        new_df = outcomes.changes.read([batch_id])
        old_df = outcomes.read(as_of=batch_id - 1, matching=new_df)
        old_counts_df = courses.read(
            as_of=batch_id - 1, matching=new_df.select("course_id").distinct()
        )
        counts_df = (
            old_counts_df.select("course_id", *_OUTCOMES)
            .union(new_df.select("course_id", *_outcome_deltas(+1)))
            .union(old_df.select("course_id", *_outcome_deltas(-1)))
            .groupBy("course_id")
            .agg(*(F.sum(name).alias(name) for name in _OUTCOMES))
        )
        courses.upsert(
            counts_df.withColumn("completion_rate", completion_rate()), batch_id
        )

    writer = create_checkpointed_writer(
        latest_df, output_dir, "course_outcomes"
    ).outputMode("update")
    return StreamJob(
        spark,
        writer.foreachBatch(upsert_batch),
        lambda: courses.read().filter(greatest(*_OUTCOMES) > 0),
    )


def stream_record_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each enrolment's current state, handling late and duplicate updates."""
    updates = stream_table(spark, data_dir, "learner_updates")
    return record_upsert_job(
        updates, resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_course_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Maintain dropout and completion counts per course as outcomes change.

    Each enrolment is counted once, using its latest update, and is ``undecided`` until labelled.
    """
    updates = stream_table(spark, data_dir, "learner_updates")
    return course_outcomes_job(
        updates, resolve_output_folder(spark, output_dir), buckets
    ).catch_up()


def _outcome_deltas(sign: int) -> list[Column]:
    return [
        when(col("outcome") == name, sign).otherwise(0).alias(name)
        for name in _OUTCOMES
    ]
