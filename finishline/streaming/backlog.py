"""Replay a file backlog into a watermarked job in bounded, time-ordered batches.

Spark's file source orders files by modification time, which may not reflect row timestamps.
A bounded batch of later rows would advance the watermark past earlier, unprocessed rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, unix_seconds

from finishline.functions.dates import to_utc_instant
from finishline.operators.joins import Lookup
from finishline.operators.ordering import cumulative_frame
from finishline.sources.folders import join_path
from finishline.sources.tables import write_table
from finishline.sources.versioned import AppendTable
from finishline.streaming.job import StreamJob, create_checkpointed_writer

BATCH_ROWS = 500_000_000


def replay_in_arrival_order(
    backlog: DataFrame,
    arrival_col: str,
    job_factory: Callable[[DataFrame], StreamJob],
    folder: str,
    name: str,
    batch_rows: int = BATCH_ROWS,
) -> StreamJob:
    """Replay ``backlog`` into the job built by ``job_factory``, ordered by ``arrival_col``.

    ``backlog`` must deliver all pending files in one batch. Its query is stateless: it only
    splits rows on minute boundaries into slices of about ``batch_rows`` and runs the job after
    staging each one. A restart computes the same slices and skips those already staged.
    """
    spark = backlog.sparkSession
    staging_dir = join_path(folder, f"{name}_in_order")
    reader = spark.readStream.schema(backlog.schema).option("recursiveFileLookup", True)
    job = job_factory(reader.parquet(join_path(staging_dir, "*")))

    def replay_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_table = AppendTable(
            spark, join_path(staging_dir, f"backlog_{batch_id}"), backlog.schema
        )
        sliced_df, slice_ids = _assign_slices(batch_df, arrival_col, batch_rows)
        pending_ids = sorted(set(slice_ids) - set(staging_table.versions()))
        for slice_id in pending_ids:
            staging_table.append(
                sliced_df.filter(col("slice_no") == slice_id), slice_id
            )
            job.catch_up()
        if not pending_ids:
            job.catch_up()

    writer = create_checkpointed_writer(
        backlog, folder, f"{name}_in_order"
    ).foreachBatch(replay_batch)
    return StreamJob(spark, writer, job.read)


def _assign_slices(
    df: DataFrame, arrival_col: str, batch_rows: int
) -> tuple[DataFrame, list[int]]:
    """Return ``df`` with a ``slice_no`` column, and that column's distinct values.

    The unpartitioned window processes only one row per minute.
    """
    df = df.withColumn(
        "minute", floor(unix_seconds(to_utc_instant(col(arrival_col))) / 60)
    )
    row_offset = F.sum("count").over(cumulative_frame(Window.orderBy("minute"))) - col(
        "count"
    )
    slice_no = floor(row_offset / batch_rows).alias("slice_no")
    slice_lookup = Lookup.of(df.groupBy("minute").count().select("minute", slice_no))
    slice_ids = slice_lookup.table.agg(collect_set("slice_no")).first()[0]
    sliced_df = slice_lookup.join_to(df, ["minute"], spread_by=df.columns[0])
    if len(slice_ids) > 1:
        sliced_df = write_table(sliced_df, None, "slices", partition_by=["slice_no"])
    return sliced_df, slice_ids
