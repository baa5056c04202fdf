"""Tests that ROC AUC from sorted runs matches pairwise AUC regardless of bucket boundaries."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from finishline.operators import evaluation, ranking
from tests.brute_force import pairwise_roc_auc

SCORE_EXPRESSIONS = (
    "sin(id) + label",
    "id % 7 - label",
    "0",
    "if(id % 11 = 0, -1e300, 1 + id * 1e-15)",
)


@pytest.mark.parametrize("rows_per_band", [40, 1_000_000])
def test_auc_is_exact_for_distinct_tied_and_clustered_scores(
    spark, monkeypatch, rows_per_band
):
    monkeypatch.setattr(evaluation, "ROWS_PER_BAND", rows_per_band)
    df = spark.range(600, numPartitions=4).selectExpr(
        "id", "id % 3 AS fold", "int(id % 5 = 0) AS label"
    )
    scores = [expr(score).cast("double") for score in SCORE_EXPRESSIONS]
    aucs = evaluation.compute_roc_auc_from_scores(
        df, "label", scores, "fold", n_rows=600
    ).collect()

    scored = df.withColumns(
        {str(index): score for index, score in enumerate(scores)}
    ).toPandas()
    expected = {
        (index, fold): pairwise_roc_auc(holdout["label"], holdout[str(index)].rank())
        for fold, holdout in scored.groupby("fold")
        for index in range(len(scores))
    }
    actual = {(row.place, row.fold): row.roc_auc for row in aucs}
    assert actual == pytest.approx(expected, abs=1e-12)


def test_task_emits_one_run_per_bucket_and_deduplicates_tied_values():
    scores = [[float(number), 0.5] for number in range(1000)]
    batch = pa.record_batch(
        {"group": [0] * 1000, "label": [1] * 1000, "scores": scores}
    )
    distinct, tied = ranking.cut_runs(iter([batch]), edges=[[250.0], [0.5, 0.5]])
    assert [len(np.frombuffer(run)) for run in distinct["values"].to_pylist()] == [
        250,
        750,
    ]
    assert [
        np.frombuffer(run, np.int32).tolist() for run in tied["counts"].to_pylist()
    ] == [[1000]]
