"""Streaming ingestion of learner records from CSV files and a message topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from finishline.learners import (
    CLEANING_RULES,
    FEATURE_TABLE_COLUMNS,
    LABEL,
    engagement_features,
)
from finishline.runtime import cached
from finishline.sources.csv_export import read_lines, typed_records
from finishline.sources.folders import join_path, resolve_output_folder
from finishline.sources.messages import parse_payloads
from finishline.sources.schemas import ENROLMENT_KEY, LEARNER_RECORDS, TOPIC_MESSAGES
from finishline.sources.tables import (
    BATCH_BYTES,
    create_file_stream_reader,
    stream_table,
)
from finishline.sources.versioned import AppendTable
from finishline.streaming.job import StreamJob, append_to, create_checkpointed_writer
from finishline.streaming.redelivery import deduplicate_stream

MESSAGE_KEY = ("topic", "partition_no", "offset_no")


def csv_features_job(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    batch_bytes: int | None = BATCH_BYTES,
) -> StreamJob:
    """Watch a folder for CSV exports, ingest each once, and append its features to a table."""
    reader = create_file_stream_reader(spark, batch_bytes).option(
        "recursiveFileLookup", True
    )
    features = engagement_features(typed_records(read_lines(reader, csv_path)))
    return append_to(
        features.select(*FEATURE_TABLE_COLUMNS), output_dir, "streamed_features"
    )


def message_ingest_job(messages: DataFrame, output_dir: str) -> StreamJob:
    """Deduplicate messages, store valid records and quarantine the rest with their payloads.

    Reading the job returns every message with its ``status``.
    """
    spark = messages.sparkSession
    validation_status = when(CLEANING_RULES.accepts(), "ok").otherwise("invalid")
    parsed = parse_payloads(deduplicate_stream(messages, MESSAGE_KEY), LEARNER_RECORDS)
    validated = parsed.withColumn("status", coalesce("defect", validation_status))

    def create_table(name: str, *columns: str) -> AppendTable:
        return AppendTable(
            spark, join_path(output_dir, name), validated.select(*columns).schema
        )

    records = create_table(
        "message_records", *MESSAGE_KEY, "broker_time", *LEARNER_RECORDS.names
    )
    quarantine = create_table("message_quarantine", *TOPIC_MESSAGES.names, "status")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("status") == "ok"
        with cached(
            batch_df.withColumn("payload", when(~is_valid, col("payload")))
        ) as df:
            records.append(df.filter(is_valid), batch_id)
            quarantine.append(df.filter(~is_valid), batch_id)

    def read_statuses() -> DataFrame:
        valid_df = records.read().withColumn("status", lit("ok"))
        return valid_df.unionByName(quarantine.read(), allowMissingColumns=True).select(
            *MESSAGE_KEY,
            "status",
            "row_id",
            *ENROLMENT_KEY,
            LABEL,
            *CLEANING_RULES.non_negative
        )

    writer = create_checkpointed_writer(validated, output_dir, "messages").foreachBatch(
        write_batch
    )
    return StreamJob(spark, writer, read_statuses)


def stream_csv_features(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Append the features of the CSV exports that have arrived since the last run."""
    return csv_features_job(
        spark, csv_path, resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_message_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate broker messages, drop redeliveries and quarantine invalid messages.

    Return every message's ``status``: ok, empty, malformed (not a single JSON object),
    mistyped (a field has the wrong type) or invalid (the record fails the cleaning rules).
    """
    messages = stream_table(spark, data_dir, "topic_messages")
    return message_ingest_job(
        messages, resolve_output_folder(spark, output_dir)
    ).catch_up()
