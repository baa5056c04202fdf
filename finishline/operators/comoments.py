"""Per-partition pairwise moments for the correlation matrix, computed with matrix products."""

import sys
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = (
    "a int, b int, n long, mean_a double, mean_b double, squares_a double, squares_b double, "
    "products double, min_a double, max_a double, min_b double, max_b double, unit_a double, "
    "unit_b double"
)

_MIN_NORMAL_FLOAT = sys.float_info.min


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry ``[a, b]`` describes column a where a and b are both finite.

    To prevent overflow, means, sums of squares and cross products are computed on values divided
    by ``unit``, a power of two near their largest magnitude.
    """

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    unit: np.ndarray

    def in_unit(self, scale: np.ndarray) -> "_Moments":
        factor = self.unit / scale
        return self._replace(
            mean=self.mean * factor,
            squares=self.squares * factor**2,
            products=self.products * factor * factor.T,
            unit=scale,
        )


def partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition of double columns to one ``SCHEMA`` row per pair with a <= b."""
    partials = (
        moments
        for batch in batches
        for moments in _compute_moments_by_null_pattern(batch)
    )
    first = next(partials, None)
    if first is None:
        return
    merged = reduce(_merge_moments, partials, first)
    a, b = np.triu_indices(len(merged.n))
    yield pa.record_batch(
        {
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "n": merged.n[a, b],
            "mean_a": merged.mean[a, b],
            "mean_b": merged.mean[b, a],
            "squares_a": merged.squares[a, b],
            "squares_b": merged.squares[b, a],
            "products": merged.products[a, b],
            "min_a": merged.lowest[a, b],
            "max_a": merged.highest[a, b],
            "min_b": merged.lowest[b, a],
            "max_b": merged.highest[b, a],
            "unit_a": merged.unit[a, b],
            "unit_b": merged.unit[b, a],
        }
    )


def _compute_moments_by_null_pattern(batch: pa.RecordBatch) -> Iterator[_Moments]:
    """Yield moments per missing-value pattern, using one centred matrix product for each."""
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    is_finite = np.isfinite(values)
    order = np.lexsort(np.packbits(is_finite, axis=0))
    values = np.where(is_finite, values, 0.0)[:, order]
    is_finite = is_finite[:, order]
    block_starts = np.flatnonzero(
        np.diff(is_finite, axis=1, prepend=~is_finite[:, :1]).any(axis=0)
    )
    for start, block in zip(block_starts, np.split(values, block_starts[1:], axis=1)):
        pair_mask = np.outer(is_finite[:, start], is_finite[:, start])
        mins = block.min(axis=1, keepdims=True)
        maxs = block.max(axis=1, keepdims=True)
        scale = np.ldexp(
            0.5, np.frexp(np.maximum(np.maximum(-mins, maxs), _MIN_NORMAL_FLOAT))[1]
        )
        scaled = block / scale
        mean = scaled.mean(axis=1, keepdims=True)
        centred = scaled - mean
        cross_products = centred @ centred.T
        yield _Moments(
            n=pair_mask * block.shape[1],
            mean=np.where(pair_mask, mean, 0.0),
            squares=np.where(pair_mask, cross_products.diagonal()[:, None], 0.0),
            products=np.where(pair_mask, cross_products, 0.0),
            lowest=np.where(pair_mask, mins, np.inf),
            highest=np.where(pair_mask, maxs, -np.inf),
            unit=np.where(pair_mask, scale, _MIN_NORMAL_FLOAT),
        )


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge centred moments (Chan, Golub and LeVeque, 1979); raw sums would lose precision."""
    scale = np.maximum(left.unit, right.unit)
    left = left.in_unit(scale)
    right = right.in_unit(scale)
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    weighted_delta = delta * (left.n * right_weight)
    return _Moments(
        n=n,
        mean=left.mean + delta * right_weight,
        squares=left.squares + right.squares + weighted_delta * delta,
        products=left.products + right.products + weighted_delta * delta.T,
        lowest=np.minimum(left.lowest, right.lowest),
        highest=np.maximum(left.highest, right.highest),
        unit=scale,
    )
