"""Versioned Parquet tables for jobs that may be retried at any point.

Each version is written to its own folder and becomes visible only once committed. Writes are
therefore idempotent, and their cost scales with the new data rather than the table size.
Concurrent writers are not supported.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, isnull, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from finishline.operators.keyed import get_latest_per_key
from finishline.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    join_path,
    list_committed_subfolders,
)

_VERSION_COLUMN = "write_no"

# Large tables need more buckets so that a small batch can skip most of them.
KEY_BUCKETS = 32


class AppendTable:
    """An append-only table. With ``foreachBatch``, use the batch id as the version.

    ``layout`` maps partition column names to the integer expressions that partition each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.layout = dict(layout or {})

    def versions(self, among: Sequence[int] | None = None) -> list[int]:
        """Return the committed versions in ascending order."""
        version_glob = "*" if among is None else "{" + ",".join(map(str, among)) + "}"
        names = list_committed_subfolders(
            self.spark, self.path, f"{_VERSION_COLUMN}={version_glob}"
        )
        return sorted(int(name.removeprefix(f"{_VERSION_COLUMN}=")) for name in names)

    def append(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``, unless that version is already committed."""
        df = df.select(*self.schema.names)
        if self.versions(among=[version]):
            # A replayed batch must still be computed, because that commits the stream's state.
            df.write.mode("overwrite").format("noop").save()
            return
        if self.layout:
            df = df.withColumns(self.layout).hint("rebalance", *self.layout)
        writer = df.write.mode("overwrite").options(partitionOverwriteMode="static")
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._folder(version), partitionBy=[*self.layout]
        )

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions, or all committed versions by default."""
        df = self.read_numbered(self.versions() if versions is None else versions)
        return df.select(*self.schema.names)

    def read_numbered(self, versions: Sequence[int]) -> DataFrame:
        partition_fields = (
            StructField(name, LongType()) for name in (_VERSION_COLUMN, *self.layout)
        )
        reader = self.spark.read.schema(StructType([*self.schema, *partition_fields]))
        if not versions:
            return reader.parquet()
        return reader.option("basePath", self.path).parquet(
            *map(self._folder, versions)
        )

    def _folder(self, version: int) -> str:
        return join_path(self.path, f"{_VERSION_COLUMN}={version}")


class UpsertTable:
    """A merge-on-read table that exposes the latest row for each non-null key.

    Version 0 is the initial load and is never rewritten. Later versions are compacted in tiers:
    every ``fan_in`` versions into one, every ``fan_in`` of those into one, and so on. This limits
    read amplification at a cost that scales with the changes, not the table size. Nothing is
    deleted, so concurrent readers are safe.

    With ``buckets``, rows are hash-partitioned by key, and key lookups scan only the matching
    buckets. The bucket count must stay the same for the life of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int | None = None,
        fan_in: int = 8,
    ):
        self.keys, self.fan_in = list(keys), fan_in
        bucket = pmod(xxhash64(*keys), lit(buckets))
        self.layout = {f"bucket_of_{buckets}": bucket} if buckets else {}
        self.changes = AppendTable(
            spark, join_path(path, "changes"), schema, self.layout
        )
        self.merged = AppendTable(spark, join_path(path, "merged"), schema, self.layout)

    def latest_version(self) -> int | None:
        return max(self.changes.versions(), default=None)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or replace the rows in ``df``, which must have unique keys."""
        self.changes.append(df, version)
        if (
            version
            and version % self.fan_in == 0
            and not self.merged.versions(among=[version])
        ):
            changes, _ = self._changed(self._merges_after(version), version)
            self.merged.append(
                get_latest_per_key(changes, self.keys, [_VERSION_COLUMN]), version
            )

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the snapshot at version ``as_of``, which defaults to the latest.

        ``matching`` filters the rows to its keys before versions are compared. The initial load
        is never aggregated: an anti join removes the keys that have changed since.
        """
        as_of = (self.latest_version() or 0) if as_of is None else as_of
        initial_load = self.changes.read_numbered(
            self.changes.versions(among=[0] * (as_of >= 0))
        )
        changes, n_writes = self._changed(0, as_of)
        if matching is not None and as_of >= 0:
            bucket_filter = self._in_buckets_of(matching)
            initial_load, changes = (
                df.filter(bucket_filter).join(matching, self.keys, "left_semi")
                for df in (initial_load, changes)
            )
        columns = self.changes.schema.names
        if not n_writes:
            return initial_load.select(*columns)
        latest = (
            get_latest_per_key(changes, self.keys, [_VERSION_COLUMN])
            if n_writes > 1
            else changes
        )
        unchanged = initial_load.join(changes, self.keys, "left_anti")
        return latest.select(*columns).union(unchanged.select(*columns))

    def read_changed(self, as_of: int) -> DataFrame:
        """Return the rows of :meth:`read` that were inserted or updated after the initial load."""
        changes, n_writes = self._changed(0, as_of)
        latest = (
            get_latest_per_key(changes, self.keys, [_VERSION_COLUMN])
            if n_writes > 1
            else changes
        )
        return latest.select(*self.changes.schema.names)

    def _merges_after(self, version: int) -> int:
        """Return the exclusive lower bound of the version range compacted at ``version``."""
        span = self.fan_in
        while version % (span * self.fan_in) == 0:
            span *= self.fan_in
        return version - span

    def _changed(self, start_version: int, end_version: int) -> tuple[DataFrame, int]:
        """Read the changes in ``(start_version, end_version]`` from as few folders as possible.

        Return the rows and the number of folders read.
        """
        compacted = []
        uncompacted = []
        version = end_version
        while version > start_version:
            if version % self.fan_in == 0 and self.merged.versions(among=[version]):
                compacted.append(version)
                version = self._merges_after(version)
            else:
                uncompacted.append(version)
                version -= 1
        uncompacted = self.changes.versions(among=uncompacted)
        df = self.merged.read_numbered(compacted).unionByName(
            self.changes.read_numbered(uncompacted)
        )
        return df, len(compacted) + len(uncompacted)

    def _in_buckets_of(self, keys_df: DataFrame) -> Column:
        if not self.layout:
            return lit(True)
        ((name, bucket),) = self.layout.items()
        # Rows written with a different bucket count are null in this column and are never pruned.
        return col(name).isin(keys_df.agg(collect_set(bucket)).first()[0]) | isnull(
            name
        )
