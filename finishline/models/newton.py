"""Executor-side numerical routines for fitting many logistic regressions at once.

A Newton step needs only sums over rows, so tasks emit partial sums and Spark aggregates them.
A point is a parameter vector: the intercept followed by one coefficient per feature. A design
matrix has a row of ones followed by one row per feature.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Serialise this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_STEPS = 100

# A step with a smaller predicted improvement is the last one, since convergence is then quadratic.
_CONVERGENCE_TOLERANCE = 1e-6
_ROUNDING_TOLERANCE = 1e-12
_MAX_SWEEPS = 1000
_CODEC = "zstd"


class Search(NamedTuple):
    """Optimiser state: the next ``point`` to evaluate, the best point so far and its objective."""

    point: np.ndarray
    best: np.ndarray
    objective: float = np.inf
    done: bool = False

    def outcome(self) -> np.ndarray:
        """Return the optimum if the search converged, otherwise the best point evaluated."""
        return self.point if self.done else self.best


def pack_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch of ``example`` arrays into a compressed matrix, one column per example."""
    for batch in filter(len, batches):
        values = batch["example"].flatten().to_numpy(zero_copy_only=False)
        matrix = values.reshape(len(batch), -1).T
        block = pa.compress(matrix.tobytes(), _CODEC, asbytes=True)
        yield pa.record_batch({"shape": [matrix.shape], "block": [block]})


def variant_sums(
    batches: Iterator[pa.RecordBatch], trials: Sequence[tuple[int, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sums for every (weight index, point) trial, indexed by ``slot``.

    Each input block comes from :func:`pack_examples` and holds the design matrix, the labels
    and the weights, in that order.
    """
    total, num_params = None, len(trials[0][1])
    for matrix in _unpack_blocks(batches):
        trial_sums = {}
        for weight_idx in {weight_idx for weight_idx, _ in trials}:
            weight = matrix[num_params + 1 + weight_idx]
            included = np.compress(weight != 0, matrix[: num_params + 1], axis=1)
            design = included[:num_params]
            label = included[num_params]
            weight = weight[weight != 0]
            moments = _moments(design, weight)
            for trial_idx, (trial_weight_idx, point) in enumerate(trials):
                if trial_weight_idx == weight_idx:
                    trial_sums[trial_idx] = _weighted_sums(
                        point, design, label, weight, moments
                    )
        sums = np.concatenate(
            [trial_sums[trial_idx] for trial_idx in range(len(trials))]
        )
        total = sums if total is None else total + sums
    if total is not None:
        yield pa.record_batch({"slot": np.arange(len(total)), "value": total})


def fit_whole_group(
    examples: pd.DataFrame,
    features: Sequence[str],
    start: Sequence[float],
    strength: float,
) -> pd.DataFrame:
    """Fit a group in a single task, stopping at convergence or after ``MAX_STEPS``."""
    arrays = _to_arrays(examples, features)
    search = Search(np.array(start), np.array(start))
    for _ in range(MAX_STEPS):
        search = newton_step(search, _weighted_sums(search.point, *arrays), strength)
        if search.done:
            break
    group = examples["group"].iloc[0]
    return pd.DataFrame(
        {"group": [group], "point": [search.outcome()], "done": [search.done]}
    )


def shard_sums(
    examples: pd.DataFrame, searches: pd.DataFrame, features: Sequence[str]
) -> pd.DataFrame:
    """Compute one shard's partial sums at its group's current point."""
    sums = [
        _weighted_sums(point, *_to_arrays(examples, features))
        for point in searches["point"]
    ]
    return pd.DataFrame(
        {"group": searches["group"], "sums": pd.Series(sums, dtype=object)}
    )


def advance_searches(
    batches: Iterator[pd.DataFrame], strength: float
) -> Iterator[pd.DataFrame]:
    """Take one Newton step per row. Each row holds a :class:`Search` and its group's ``sums``."""
    for batch in batches:
        updated_searches = [
            newton_step(Search(row.point, row.best, row.objective), row.sums, strength)
            for row in batch.itertuples()
        ]
        yield batch.drop(columns="sums").assign(
            **pd.DataFrame(updated_searches, index=batch.index)
        )


def newton_step(
    search: Search,
    sums: np.ndarray,
    strength: float,
    l1_share: float = 0.0,
    feature_mask: Sequence[bool] | bool = True,
) -> Search:
    """Take a Newton step from ``search.point``, or backtrack halfway if the objective increased.

    As in MLlib, the penalty applies to coefficients scaled by their feature's weighted standard
    deviation. Features that are constant or excluded by ``feature_mask`` get a coefficient of 0.
    """
    point, means = search.point, sums / sums[1]
    mean, mean_square, gradient, *hessian = means[1:].reshape(-1, len(point))
    hessian = np.array(hessian)
    variance = (mean_square - mean**2)[1:]
    active = 1 + np.flatnonzero(
        (variance > _ROUNDING_TOLERANCE * mean_square[1:]) & feature_mask
    )
    std = np.sqrt(variance[active - 1])

    lasso = strength * l1_share
    ridge = strength * (1 - l1_share)
    scaled = point[active] * std
    objective = means[0] + lasso * np.abs(scaled).sum() + ridge * (scaled @ scaled) / 2
    if not objective <= search.objective + _ROUNDING_TOLERANCE:
        return search._replace(point=(search.best + point) / 2)

    # The intercept is not penalised, so eliminate it first and recover it by back-substitution.
    rhs = hessian @ point - gradient
    pivot = hessian[0, 0] + _ROUNDING_TOLERANCE
    coupling = hessian[0, active]
    reduced_hessian = (
        hessian[np.ix_(active, active)] - np.outer(coupling, coupling) / pivot
    )
    reduced_hessian = reduced_hessian / np.outer(std, std) + (
        ridge + _ROUNDING_TOLERANCE
    ) * np.eye(len(active))
    solution = _minimise(
        reduced_hessian, (rhs[active] - coupling * rhs[0] / pivot) / std, lasso, scaled
    )

    next_point = np.zeros_like(point)
    next_point[active] = solution / std
    next_point[0] = (rhs[0] - coupling @ next_point[active]) / pivot
    gain = (next_point - point) @ hessian @ (next_point - point) + ridge * np.square(
        solution - scaled
    ).sum()
    return Search(next_point, point, objective, bool(gain < _CONVERGENCE_TOLERANCE))


def _minimise(
    matrix: np.ndarray, rhs: np.ndarray, lasso: float, start: np.ndarray
) -> np.ndarray:
    """Minimise ``x @ matrix @ x / 2 - rhs @ x + lasso * sum(abs(x))``.

    A non-zero lasso term is solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010).
    """
    if not lasso:
        return np.linalg.solve(matrix, rhs)
    x = start.copy()
    for _ in range(_MAX_SWEEPS):
        x_prev = x.copy()
        for i, row in enumerate(matrix):
            partial_residual = rhs[i] - row @ x + row[i] * x[i]
            x[i] = (partial_residual - min(max(partial_residual, -lasso), lasso)) / row[
                i
            ]
        if np.square(x - x_prev).sum() < _ROUNDING_TOLERANCE:
            break
    return x


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for (num_rows, num_cols), block in zip(
            batch["shape"].to_pylist(), batch["block"]
        ):
            raw = pa.decompress(block.as_buffer(), 8 * num_rows * num_cols, _CODEC)
            yield np.frombuffer(raw).reshape(num_rows, num_cols)


def _design_matrix(examples: pd.DataFrame, features: Sequence[str]) -> np.ndarray:
    return np.array(
        [np.ones(len(examples)), *(np.asarray(examples[name]) for name in features)]
    )


def _to_arrays(
    examples: pd.DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, ...]:
    label, weight = (examples[name].to_numpy(float) for name in ("label", "weight"))
    return _design_matrix(examples, features), label, weight


def _moments(design: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Return weighted sums of the design matrix and its squares, which are point-independent."""
    return np.concatenate([design @ weight, np.square(design) @ weight])


def _weighted_sums(
    point: np.ndarray,
    design: np.ndarray,
    label: np.ndarray,
    weight: np.ndarray,
    moments: np.ndarray | None = None,
) -> np.ndarray:
    """Return weighted sums of the loss, the design matrix, its squares, gradient and Hessian."""
    margin = point @ design
    exp_term = np.exp(-np.abs(margin))
    probability = np.where(margin > 0, 1.0, exp_term) / (1 + exp_term)
    return np.concatenate(
        [
            [weight @ (np.maximum(margin, 0) - label * margin + np.log1p(exp_term))],
            _moments(design, weight) if moments is None else moments,
            design @ (weight * (probability - label)),
            (
                (design * (weight * exp_term / np.square(1 + exp_term))) @ design.T
            ).ravel(),
        ]
    )
