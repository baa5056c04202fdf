"""Single-machine reference implementations, independent of the library's model code."""

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd

from finishline.learners import FEATURES, LABEL
from finishline.plans.shared_sql import BUCKET, CLEANED, USABLE
from tests.comparing import run_sql


def read_usable_rows(data_dir: str) -> pd.DataFrame:
    """Return unscaled model input with split, bucket and class weight, indexed by ``row_id``."""
    labels = run_sql(data_dir, f"SELECT {LABEL} FROM {CLEANED}").df()[LABEL]
    rows = run_sql(data_dir, f"SELECT *, {BUCKET} AS bucket FROM {USABLE}").df()
    class_weights = len(labels) / (2 * labels.value_counts())
    return rows.assign(weight=rows[LABEL].map(class_weights)).set_index("row_id")


def split_train_test(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return rows[rows.side == "train"], rows[rows.side == "test"]


def resplit(
    rows: pd.DataFrame, seed: int, train_percent: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    digests = (
        hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest() for row_id in rows.index
    )
    is_train = np.array(
        [int(digest[:8], 16) % 100 < train_percent for digest in digests]
    )
    return rows[is_train], rows[~is_train]


class ReferenceLogisticModel:
    """Regularized logistic regression fitted by accelerated proximal gradient descent."""

    def __init__(
        self,
        train: pd.DataFrame,
        features: Sequence[str] = FEATURES,
        strength: float = 0.01,
        l1_share: float = 0.0,
    ):
        self.features = list(features)
        values = train[self.features].to_numpy(float)
        label = train[LABEL].to_numpy(float)
        weight = train.weight.to_numpy(float) / train.weight.sum()
        mean = weight @ values
        std = np.where(
            np.ptp(values, axis=0), np.sqrt(weight @ (values - mean) ** 2), np.inf
        )
        design = np.column_stack([np.ones(len(values)), (values - mean) / std])

        penalty = np.r_[0.0, np.full(len(mean), strength)]
        step = 1 / (np.linalg.eigvalsh(design.T * weight @ design)[-1] / 4 + strength)
        coefs = lookahead = np.zeros(len(penalty))
        for _ in range(50_000):
            error = weight * (_sigmoid(design @ lookahead) - label)
            candidate = lookahead - step * (
                error @ design + (1 - l1_share) * penalty * lookahead
            )
            next_coefs = np.sign(candidate) * np.maximum(
                np.abs(candidate) - step * l1_share * penalty, 0
            )
            if np.abs(next_coefs - lookahead).max() < 1e-9:
                break
            coefs, lookahead = next_coefs, next_coefs + 0.9 * (next_coefs - coefs)
        else:
            raise AssertionError("the brute-force fit did not converge")
        self.slopes = coefs[1:] / std
        self.intercept = coefs[0] - self.slopes @ mean

    def __call__(self, rows: pd.DataFrame) -> pd.Series:
        margin = rows[self.features].to_numpy(float) @ self.slopes + self.intercept
        return pd.Series(_sigmoid(margin), rows.index)


def pairwise_roc_auc(label: pd.Series, score: pd.Series) -> float:
    score_diffs = score[label == 1].to_numpy()[:, None] - score[label == 0].to_numpy()
    return (np.sign(score_diffs.round(12)).mean() + 1) / 2


def compute_metrics(label: pd.Series, score: pd.Series) -> dict[str, float]:
    predicted = (score > 0.5).astype(int)

    def f1(outcome: int) -> float:
        actual_mask = label == outcome
        predicted_mask = predicted == outcome
        return (
            2
            * (actual_mask & predicted_mask).sum()
            / (actual_mask.sum() + predicted_mask.sum())
        )

    return {
        "accuracy": (label == predicted).mean(),
        "weighted_f1": f1(0) * (label == 0).mean() + f1(1) * (label == 1).mean(),
        "roc_auc": pairwise_roc_auc(label, score),
    }


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
