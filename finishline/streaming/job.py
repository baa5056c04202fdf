"""Shared streaming utilities: checkpointed sinks and helpers for running jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from finishline.runtime import default_settings, get_local_mode_settings
from finishline.sources.folders import join_path
from finishline.sources.tables import table_path
from finishline.sources.versioned import UpsertTable

# Deduplicating arbitrarily late redeliveries requires keeping every id in state, so use RocksDB
# to store it on disk and changelog checkpointing to write only the changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query with a ``read`` callback that returns its current output.

    ``release`` unpersists data cached across micro-batches. Call it after stopping a manually
    started query; the job can still be restarted.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    release: Callable[[], None] = lambda: None

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background, for example with ``processingTime="1 minute"``."""
        # A streaming query copies the session configuration when it starts.
        with default_settings(
            self.spark, _ROCKSDB_STATE_CONFIG | get_local_mode_settings(self.spark)
        ):
            return self.writer.trigger(
                **(trigger or {"processingTime": "0 seconds"})
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the stored output."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
            self.release()
        return self.read()


@contextmanager
def side_by_side(*jobs: StreamJob, **trigger) -> Iterator[Callable[[], None]]:
    """Run the jobs concurrently until the context exits.

    Yields a function that blocks until every job has processed all available input.
    """
    queries = []

    def process_all_available() -> None:
        for query in queries:
            query.processAllAvailable()

    try:
        for job in jobs:
            queries.append(job.start(**trigger))
        yield process_all_available
    finally:
        for query in queries:
            query.stop()
        for job in jobs:
            job.release()


def create_checkpointed_writer(
    df: DataFrame, folder: str, name: str
) -> DataStreamWriter:
    """Create a writer that checkpoints next to its output table, keeping the two together."""
    return df.writeStream.option(
        "checkpointLocation", join_path(folder, f"{name}.checkpoint")
    )


def append_to(df: DataFrame, folder: str, name: str) -> StreamJob:
    """Build a Parquet append job. The file sink's metadata log ensures exactly-once output."""
    spark = df.sparkSession
    path = table_path(folder, name)
    writer = (
        create_checkpointed_writer(df, folder, name)
        .format("parquet")
        .option("path", path)
    )
    return StreamJob(spark, writer, lambda: spark.read.schema(df.schema).parquet(path))


def upsert_into(
    agg_df: DataFrame, keys: Sequence[str], folder: str, name: str
) -> StreamJob:
    """Build a job that materializes a streaming aggregate by upserting only the changed rows."""
    spark = agg_df.sparkSession
    table = UpsertTable(spark, join_path(folder, name), agg_df.schema, keys)
    writer = (
        create_checkpointed_writer(agg_df, folder, name)
        .outputMode("update")
        .foreachBatch(table.upsert)
    )
    return StreamJob(spark, writer, table.read)
