"""Executor-side Arrow functions for computing exact ROC AUC over high-cardinality scores.

Scores are shuffled as sorted *runs*: the distinct values and counts that one task found for one
class in one band. A frequent value takes only one entry per run, however many rows share it.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAND_KEYS = ("place", "group", "band")
RUNS_SCHEMA = (
    "place long, group long, band long, label long, values binary, counts binary"
)
BAND_TOTALS_SCHEMA = (
    "place long, group long, band long, completed long, dropout long, wins double"
)

_CHUNK_ROWS = 250_000


def cut_runs(
    batches: Iterator[pa.RecordBatch], edges: Sequence[Sequence[float]]
) -> Iterator[pa.RecordBatch]:
    """Split batches of ``group``, ``label`` and ``scores`` into sorted runs per band.

    ``edges`` holds a separate list of band boundaries for each score.
    """
    for chunk in _iter_chunks(batches):
        groups = chunk["group"].to_numpy()
        labels = chunk["label"].to_numpy()
        scores = (
            chunk["scores"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(chunk), -1)
        )
        for group, label in product(np.unique(groups).tolist(), (0, 1)):
            class_scores = scores[(groups == group) & (labels == label)]
            if not len(class_scores):
                continue
            for score_index, score_edges in enumerate(edges):
                values, counts = np.unique(
                    class_scores[:, score_index], return_counts=True
                )
                offsets = np.r_[0, np.searchsorted(values, score_edges), len(values)]
                bands = np.flatnonzero(np.diff(offsets))
                runs = [slice(offsets[band], offsets[band + 1]) for band in bands]
                yield pa.record_batch(
                    {
                        "place": [score_index] * len(runs),
                        "group": [group] * len(runs),
                        "band": bands,
                        "label": [label] * len(runs),
                        "values": [values[run].tobytes() for run in runs],
                        "counts": [
                            counts[run].astype(np.int32).tobytes() for run in runs
                        ],
                    }
                )


def band_totals(runs: pa.Table) -> pa.Table:
    """Compute one band's class counts and Mann-Whitney U statistic (``wins``).

    U counts the completed-dropout pairs in which the completed row scores higher; ties count half.
    """
    (neg_scores, neg_counts), (pos_scores, pos_counts) = _merge_runs(
        runs, 0
    ), _merge_runs(runs, 1)
    neg_cumsum = np.r_[0, np.cumsum(neg_counts)]
    n_below, n_at_or_below = (
        neg_cumsum[np.searchsorted(neg_scores, pos_scores, side)]
        for side in ("left", "right")
    )
    totals = {
        "completed": [pos_counts.sum()],
        "dropout": [neg_counts.sum()],
        "wins": [pos_counts @ ((n_below + n_at_or_below) / 2)],
    }
    return pa.table({name: runs[name][:1] for name in BAND_KEYS} | totals)


def _merge_runs(runs: pa.Table, label: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs of one class and return its values in ascending order with their counts."""
    class_runs = runs.filter(runs["label"].to_numpy() == label)
    values = np.frombuffer(b"".join(class_runs["values"].to_pylist()))
    counts = np.frombuffer(b"".join(class_runs["counts"].to_pylist()), np.int32)
    order = np.argsort(values)
    return values[order], counts[order].astype(np.int64)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)
