"""Event log throughput per topic. Redelivered events count as traffic and are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    expr,
    greatest,
    lit,
    make_dt_interval,
    min_by,
    struct,
)

from finishline.functions.dates import seconds_between, window_start
from finishline.operators.joins import with_group_aggregates


def compute_rate_per_second(events: DataFrame) -> DataFrame:
    """Count events per topic and second, with the topic's average rate and the excess over it."""
    avg_rate = _average_per_window(lit(1)).alias("avg_per_second")
    rates = with_group_aggregates(
        _count_events_per_second(events), ["topic"], "window_start", [avg_rate]
    )
    excess = greatest(col("n_events") - col("avg_per_second"), lit(0.0))
    return rates.withColumn("excess", excess)


def find_peak_windows(
    events: DataFrame, window_sizes: Sequence[int] = (1, 60, 3600)
) -> DataFrame:
    """Return the peak window per topic and window size (in seconds), taking the earliest on ties.

    Larger windows are rolled up from per-second counts, so the log is scanned only once.
    """
    second_counts = _count_events_per_second(events)
    for size in window_sizes:
        second_counts = second_counts.withColumn(
            str(size), window_start("window_start", size)
        )
    window_counts = (
        second_counts.unpivot(
            ["topic", "n_events"],
            list(map(str, window_sizes)),
            "length",
            "window_start",
        )
        .groupBy(
            "topic", col("length").cast("int").alias("window_seconds"), "window_start"
        )
        .agg(F.sum("n_events").alias("n_events"))
    )
    peaks = window_counts.groupBy("topic", "window_seconds").agg(
        min_by("window_start", struct(-col("n_events"), "window_start")).alias(
            "peak_start"
        ),
        F.max("n_events").alias("peak_events"),
        _average_per_window(col("window_seconds")).alias("avg_events"),
    )
    return peaks.withColumn("peak_ratio", col("peak_events") / col("avg_events"))


def compute_rate_per_minute(events: DataFrame) -> DataFrame:
    """Compute the event count, average throughput and peak second per topic and minute.

    Each minute holds 60 per-second counters. This allows a single aggregation with fixed-size
    state, which a streaming query can update no matter how late a row arrives.
    """
    counters_sql = ", ".join(f"count_if(second = {second})" for second in range(60))
    minute_counts = (
        events.select(
            "topic",
            window_start("received_at", 60).alias("window_start"),
            F.second("received_at").alias("second"),
        )
        .groupBy("topic", "window_start")
        .agg(
            count("*").alias("n_events"),
            expr(f"array({counters_sql})").alias("per_second"),
        )
    )
    peak_count = array_max("per_second")
    peak_offset = make_dt_interval(secs=array_position("per_second", peak_count) - 1)
    return minute_counts.select(
        "topic",
        "window_start",
        "n_events",
        (col("n_events") / 60).alias("avg_per_second"),
        (col("window_start") + peak_offset).alias("peak_second"),
        peak_count.alias("peak_events"),
    )


def _count_events_per_second(events: DataFrame) -> DataFrame:
    windowed = events.select(
        "topic", window_start("received_at", 1).alias("window_start")
    )
    return windowed.groupBy("topic", "window_start").agg(count("*").alias("n_events"))


def _average_per_window(window_seconds: Column) -> Column:
    """Build an aggregate for mean events per window, including empty windows between active ones."""
    span_seconds = seconds_between(F.min("window_start"), F.max("window_start"))
    return F.sum("n_events") / (span_seconds / window_seconds + 1)
