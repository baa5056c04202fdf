"""Deterministic train/test splits and samples, reproducible across clusters and task retries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, floor, lit, when

from finishline.functions.draws import (
    DEFAULT_SEED,
    seeded_hash,
    percent_bucket,
    uniform_draw,
)
from finishline.operators.ordering import integer_levels, find_values_at_ranks

TRAIN, TEST = "train", "test"


@dataclass(frozen=True)
class HashSplit:
    """Hash-based split that adds ``bucket`` and ``side``.

    Assignments are stable as the data grows. Rows with a null key go to the training set.
    """

    key: str
    train_percent: int = 80
    seed: int = DEFAULT_SEED

    def __call__(self, rows: DataFrame) -> DataFrame:
        bucketed_df = rows.withColumn(
            "bucket", percent_bucket(col(self.key), self.seed)
        )
        is_test = col("bucket") >= self.train_percent
        return bucketed_df.withColumn("side", when(is_test, TEST).otherwise(TRAIN))


@dataclass(frozen=True)
class StratifiedSplit:
    """Stratified split that adds ``side``.

    Each stratum is split at ``train_percent``, rounded to the nearest row. ``key`` must be unique.
    """

    key: str
    strata: Sequence[str]
    train_percent: int = 80
    seed: int = DEFAULT_SEED

    def __call__(self, rows: DataFrame) -> DataFrame:
        flagged_df = mark_exact_sample(
            rows,
            self.strata,
            seeded_hash(col(self.key), "split", self.seed),
            quota=lambda size: floor((size * self.train_percent + 50) / 100),
        )
        return flagged_df.withColumn(
            "side", when(col("drawn"), TRAIN).otherwise(TEST)
        ).drop("drawn")


@dataclass(frozen=True)
class RandomSplit:
    """Random split that adds ``side`` using Spark's ``randomSplit``.

    No key is required, but the result depends on the input file layout.
    """

    train_percent: int = 80
    seed: int = DEFAULT_SEED

    def __call__(self, rows: DataFrame) -> DataFrame:
        weights = [self.train_percent / 100, (100 - self.train_percent) / 100]
        train_df, test_df = rows.randomSplit(weights, self.seed)
        return train_df.withColumn("side", lit(TRAIN)).union(
            test_df.withColumn("side", lit(TEST))
        )


def hash_sample(
    rows: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``, independently of other rows and any split."""
    return rows.filter(uniform_draw(col(key), "sample", seed) < fraction)


def mark_exact_sample(
    rows: DataFrame,
    strata: Sequence[str],
    sort_key: Column,
    quota: Callable[[Column], Column],
) -> DataFrame:
    """Flag the ``quota(size)`` rows with the lowest ``sort_key`` in each stratum as ``drawn``.

    Only each stratum's cutoff value is computed. Rows are then compared with it map-side, so
    even a heavily skewed stratum is neither sorted nor shuffled.
    """
    keyed_df = rows.withColumn("_ticket", sort_key)
    rank_lookup = find_values_at_ranks(
        keyed_df, strata, integer_levels("_ticket"), lambda size: array(quota(size))
    )
    cutoffs = replace(
        rank_lookup,
        table=rank_lookup.table.select(*strata, col("_ticket").alias("_last")),
    )
    return (
        cutoffs.join_to(keyed_df, strata, spread_by="_ticket", how="left")
        .withColumn("drawn", coalesce(col("_ticket") <= col("_last"), lit(False)))
        .drop("_ticket", "_last")
    )
