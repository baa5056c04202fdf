"""Exact running totals and order statistics without sorting a whole group in one task.

A sort order is defined by *levels*: named columns, from coarse bands (range buckets) down to the
value itself, compared lexicographically. Each band contains a bounded number of distinct values
at the next level, regardless of the data. Every window partition covers the distinct values of a
single band, so its size is bounded too. Sort columns must not contain null or NaN.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lead,
    lit,
    log2,
    max_by,
    shiftright,
    signum,
)

from finishline.operators.joins import Lookup, join_null_safe

BandLevels = Mapping[str, Column]

SORTABLE_ROWS = 50_000


def unit_interval_levels(name: str) -> BandLevels:
    """Build levels for scores and rates.

    There are 4,096 bands per unit, each with fewer than 250,000 distinct nine-decimal values.
    """
    return {f"_{name}_band": floor(col(name) * 4096), name: col(name)}


def integer_levels(name: str) -> BandLevels:
    """Build levels for any ``bigint``. Each level adds up to 14 bits of precision."""
    bands = {
        f"_{name}_above_{shift}": shiftright(name, shift) for shift in (50, 36, 22, 8)
    }
    return {**bands, name: col(name)}


def double_levels(name: str) -> BandLevels:
    """Build logarithmic levels for any finite double, with a fan-out of at most a few million."""
    value = col(name)
    # No double has a base-2 logarithm below -1074, so the shifted logarithm is positive.
    signed_log = signum(value) * coalesce(log2(F.abs(value)) + 1075, lit(0.0))
    return {
        f"_{name}_coarse": floor(signed_log * 2**8),
        f"_{name}_fine": floor(signed_log * 2**30),
        name: value,
    }


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the start of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a whole-partition frame that shares its sort with other frames of ``window``."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_descending_totals(
    counts_df: DataFrame, value: str, counts: Sequence[str]
) -> DataFrame:
    """Add running totals of ``counts`` in descending order of ``value``.

    The input must have one row per ``value`` in [0, 1]. Three columns are added for each count
    ``c``: ``through_c`` is the inclusive running total, ``total_c`` is the grand total, and
    ``next_c`` is the count at the next lower value. Per-band offsets are broadcast in a table
    of at most 4,097 rows.
    """
    levels = unit_interval_levels(value)
    band_col, _ = levels
    banded_df = counts_df.withColumns(levels)
    global_window = Window.orderBy(desc(band_col))
    band_window = Window.partitionBy(band_col).orderBy(desc(value))

    band_aggs, offset_cols, output_cols = [], [], []
    for name in counts:
        band_aggs += [
            F.sum(name).alias(name),
            max_by(name, value).alias(f"_top_{name}"),
        ]
        offset_cols += [
            (F.sum(name).over(cumulative_frame(global_window)) - col(name)).alias(
                f"_above_{name}"
            ),
            lead(f"_top_{name}").over(global_window).alias(f"_below_{name}"),
            F.sum(name).over(unbounded_frame(global_window)).alias(f"total_{name}"),
        ]
        output_cols += [
            (
                col(f"_above_{name}") + F.sum(name).over(cumulative_frame(band_window))
            ).alias(f"through_{name}"),
            coalesce(lead(name).over(band_window), f"_below_{name}").alias(
                f"next_{name}"
            ),
            f"total_{name}",
        ]
    offsets_df = (
        banded_df.groupBy(band_col).agg(*band_aggs).select(band_col, *offset_cols)
    )
    return join_null_safe(banded_df, broadcast(offsets_df), [band_col]).select(
        *counts_df.columns, *output_cols
    )


def find_values_at_ranks(
    rows: DataFrame,
    by: Sequence[str],
    levels: BandLevels,
    ranks_fn: Callable[[Column], Column],
    copies: Column | int = 1,
) -> Lookup:
    """Find the values at the given ranks in each group, without shuffling the input rows.

    ``ranks_fn`` maps a group's row count to an array of 1-based ranks; out-of-range ranks are
    ignored. Each row is counted ``copies`` times. The result contains the ``by`` columns,
    ``rank``, ``group_rows`` and the level columns.

    Each pass counts rows per band and keeps only the band containing the target rank. Once no
    such band has more than ``SORTABLE_ROWS`` rows to sort, a final pass resolves all other levels.
    """
    level_cols = list(levels)
    rows = rows.withColumns(dict(levels)).select(
        *by, *level_cols, lit(copies).alias("_copies")
    )
    count_aggs = [F.sum("_copies").alias("_size"), count("*").alias("_rows")]
    band_size = col("_size")
    running_total = col("_through")
    rank_in_band = col("rank").between(running_total - band_size + 1, running_total)

    group_window = Window.partitionBy(*by).orderBy(level_cols[0])
    frames = {
        "_through": cumulative_frame(group_window),
        "group_rows": unbounded_frame(group_window),
    }
    bands_df = rows.groupBy(*by, level_cols[0]).agg(
        *count_aggs, lit(2).alias("_splits_at")
    )
    bands_df = bands_df.withColumns(
        {name: F.sum(band_size).over(frame) for name, frame in frames.items()}
    )
    target_rank = explode(array_distinct(ranks_fn(col("group_rows"))))
    target_bands = Lookup.of(
        bands_df.withColumn("rank", target_rank).filter(rank_in_band)
    )

    # _splits_at is the 1-based index of the first level that varies within a band, or 0 if none does.
    level_varies = array(*(F.min(name) < F.max(name) for name in level_cols))
    band_aggs = [*count_aggs, array_position(level_varies, True).alias("_splits_at")]
    depth = 1
    while depth < len(level_cols):
        candidates_df = target_bands.join_to(
            rows, [*by, *level_cols[:depth]], spread_by=level_cols[-1]
        )
        depth = _find_next_split_depth(target_bands.table) or len(level_cols)
        offset = (running_total - band_size).alias("_through")
        bands_df = candidates_df.groupBy(
            *by, "rank", "group_rows", offset, *level_cols[:depth]
        ).agg(*band_aggs)
        rank_window = Window.partitionBy(*by, "rank").orderBy(*level_cols[:depth])
        bands_df = bands_df.withColumn(
            "_through",
            running_total + F.sum(band_size).over(cumulative_frame(rank_window)),
        )
        target_bands = Lookup.of(bands_df.filter(rank_in_band))
    return Lookup(
        target_bands.table.select(*by, "rank", "group_rows", *level_cols),
        target_bands.is_small,
    )


def _find_next_split_depth(bands_df: DataFrame) -> int | None:
    """Return the smallest depth that splits a band too large to sort, or None if there is none."""
    oversized_df = bands_df.filter(
        (col("_rows") > SORTABLE_ROWS) & (col("_splits_at") > 0)
    )
    return (
        None
        if oversized_df.isEmpty()
        else oversized_df.agg(F.min("_splits_at")).first()[0]
    )
