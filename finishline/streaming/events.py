"""Streaming aggregations of the event log: throughput, hourly counts and per-enrolment counters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, window

from finishline.functions.dates import to_utc_instant, to_utc_timestamp_ntz
from finishline.operators.activity import (
    filter_attributable_events,
    aggregate_running_counters,
)
from finishline.operators.traffic import compute_rate_per_minute
from finishline.sources.folders import resolve_output_folder
from finishline.sources.schemas import ENROLMENT_KEY
from finishline.sources.tables import stream_table
from finishline.streaming.backlog import BATCH_ROWS, replay_in_arrival_order
from finishline.streaming.job import StreamJob, append_to, upsert_into
from finishline.streaming.redelivery import deduplicate_stream, drop_local_duplicates


def ingestion_rate_job(events: DataFrame, output_dir: str) -> StreamJob:
    """Upsert ingestion rates per topic and minute. State grows with time, not event volume."""
    rates = compute_rate_per_minute(events)
    return upsert_into(rates, ["topic", "window_start"], output_dir, "minute_rates")


def event_windows_job(
    events: DataFrame, output_dir: str, length: str = "1 hour", wait: str = "1 hour"
) -> StreamJob:
    """Append deduplicated event counts for each event-time window once it closes.

    Batches must be in arrival order. Events timestamped after they were received are dropped,
    because a fast device clock would advance the watermark and close all open windows. The
    watermark bounds both the aggregation and deduplication state.
    """
    instant = to_utc_instant(col("event_time")).alias("instant")
    window_counts = (
        drop_local_duplicates(
            _filter_valid_event_times(events).select("event_id", "topic", instant),
            ["event_id"],
        )
        .withWatermark("instant", wait)
        .dropDuplicates(["event_id", "instant"])
        .groupBy("topic", window("instant", length))
        .agg(count("*").alias("n_events"))
        .select(
            "topic",
            to_utc_timestamp_ntz(col("window.start")).alias("window_start"),
            "n_events",
        )
    )
    return append_to(window_counts, output_dir, "event_windows")


def activity_counters_job(events: DataFrame, output_dir: str) -> StreamJob:
    """Upsert activity counters per enrolment. The deduplication state holds only event ids."""
    counters = aggregate_running_counters(
        deduplicate_stream(filter_attributable_events(events), ["event_id"])
    )
    return upsert_into(counters, ENROLMENT_KEY, output_dir, "activity_counters")


def stream_ingestion_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the event count, average throughput and peak second per topic and minute."""
    events = stream_table(spark, data_dir, "activity_events")
    return ingestion_rate_job(
        events, resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_event_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Emit hourly event counts by event time, with a one-hour watermark for late events.

    A backlog is processed in arrival order, about ``batch_rows`` events at a time. This keeps
    state small and prevents file listing order from causing events to be dropped as late.
    """
    folder = resolve_output_folder(spark, output_dir)
    events = _filter_valid_event_times(
        stream_table(spark, data_dir, "activity_events", batch_bytes=None)
    )
    job_factory = partial(event_windows_job, output_dir=folder)
    return replay_in_arrival_order(
        events, "received_at", job_factory, folder, "events", batch_rows
    ).catch_up()


def stream_activity_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each enrolment's activity counts for scoring."""
    events = stream_table(spark, data_dir, "activity_events")
    return activity_counters_job(
        events, resolve_output_folder(spark, output_dir)
    ).catch_up()


def _filter_valid_event_times(events: DataFrame) -> DataFrame:
    event_times = events.select("event_id", "topic", "event_time", "received_at")
    return event_times.filter(col("event_time") <= col("received_at"))
