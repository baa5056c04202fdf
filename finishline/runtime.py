"""Spark runtime utilities for sessions, caching, concurrency and small DataFrames."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from finishline.errors import MissingColumnError

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 6


def create_session_builder(app_name: str = "finishline") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The settings do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Recording a Python call site costs about a millisecond per column operation.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core in local mode.

    On a single machine, Spark's default of 200 partitions is mostly overhead.
    """
    cores = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": cores} if is_local_mode(spark) else {}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that the user has not set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def require_columns(rows: DataFrame, required: Iterable[str], operation: str) -> None:
    """Raise ``MissingColumnError`` listing any missing columns. Case-insensitive, like Spark."""
    present = {name.lower() for name in rows.columns}
    missing = [name for name in dict.fromkeys(required) if name.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"{operation} needs the missing column(s) {', '.join(missing)}; "
            f"the input has {', '.join(rows.columns)}"
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context.

    Lineage is preserved, so lost blocks are recomputed and DataFrames derived from ``rows``
    remain usable after the context exits.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_small_scan(df: DataFrame, by: str) -> DataFrame:
    """Repartition a scan whose few splits would leave most cores idle. Large scans are unchanged.

    Hash partitioning on ``by`` avoids the sort that Spark runs before round-robin partitioning.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, by) if 2 * df.rdd.getNumPartitions() <= cores else df


def rebalance_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan before work that costs far more than a shuffle, such as parsing.

    The threshold is higher than in :func:`repartition_small_scan`: with under two splits per
    core, one large file or row group would become a straggler and delay the whole stage.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < 2 * cores else df


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently under the caller's job group."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model coefficients, without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def materialise(df: DataFrame) -> DataFrame:
    """Collect a small result into a local DataFrame while its inputs are still cached."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)
