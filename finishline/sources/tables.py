"""Read and write Parquet tables. Table NAME is stored as the file or subfolder ``NAME.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from finishline.sources.folders import (
    SUCCESS_MARKER,
    SUCCESS_MARKER_OPTIONS,
    join_path,
    is_file,
    resolve_output_folder,
)
from finishline.sources.schemas import STREAMED_TABLES

# Micro-batch size for processing a backlog. It limits how much work is lost on failure.
BATCH_BYTES = 256 * 2**30


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def is_table_committed(spark: SparkSession, folder: str, name: str) -> bool:
    """Check whether :func:`write_table` has committed this table."""
    return is_file(spark, join_path(table_path(folder, name), SUCCESS_MARKER))


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader limited to about ``batch_bytes`` per batch, or unlimited if None."""
    reader = spark.readStream
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream, using its declared schema."""
    path = table_path(folder, name)
    if is_file(spark, path):
        # The file source accepts a folder or a glob pattern, but not a single file's path.
        path = join_path(folder, f"{name}.{{parquet}}")
    return (
        create_file_stream_reader(spark, batch_bytes)
        .schema(STREAMED_TABLES[name])
        .parquet(path)
    )


def write_table(
    df: DataFrame, folder: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a table, overwriting any existing one, and return the stored table.

    If ``folder`` is None, write to a new path under the cluster's shared folder. This also acts
    as a reliable checkpoint: it truncates a long lineage and survives executor loss.
    """
    spark = df.sparkSession
    path = table_path(resolve_output_folder(spark, folder), name)
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)
