"""Tests for training with custom settings and for scoring and evaluating saved models."""

import json

import numpy as np
import pandas as pd
import pytest

from finishline import cli, learners
from finishline.errors import FinishlineError, MissingModelError
from finishline.learners import LEAKAGE_COLUMNS, FEATURES, LABEL, SPLIT
from finishline.models.settings import TrainingSettings
from finishline.models.training_set import prepared
from finishline.models.trees import FIT_BY_NAME
from finishline.plans import modelling, scorecard
from finishline.sources.tables import read_table
from finishline.streaming import scoring
from tests.awkward import record, write_tables
from tests.brute_force import (
    ReferenceLogisticModel,
    pairwise_roc_auc,
    compute_metrics,
    resplit,
    read_usable_rows,
)
from tests.comparing import assert_same_rows, run_sql
from tests.test_models import SCORABLE_RECORDS_SQL, align_by_row_id


@pytest.fixture(scope="module")
def trees_dir(spark, awkward_dir, tmp_path_factory) -> str:
    model_dir = str(tmp_path_factory.mktemp("trees"))
    modelling.tree_model_deployment(spark, awkward_dir, model_dir)
    return model_dir


def test_each_experiment_matches_reference_model_with_same_settings(
    spark, awkward_dir, tmp_path
):
    results = modelling.training_experiments(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    log = (
        read_table(spark, str(tmp_path), "experiment_log")
        .toPandas()
        .set_index("run_name")
    )
    assert len(results) == 39 and len(log) == 3
    for name, settings in modelling.EXAMPLE_RUNS.items():
        train, test = resplit(
            read_usable_rows(awkward_dir), settings.seed, settings.train_percent
        )
        reference = ReferenceLogisticModel(
            train, FEATURES, settings.strength, settings.l1_share
        )
        run = results[results.run_name == name].set_index("term").loc[list(FEATURES)]
        standardised = reference.slopes * train[list(FEATURES)].astype(float).std()
        assert run.coefficient.tolist() == pytest.approx(
            standardised.tolist(), abs=0.005
        )
        expected = compute_metrics(test[LABEL], reference(test)) | {
            "n_train": len(train),
            "n_test": len(test),
        }
        for row in (run.iloc[0], log.loc[name]):
            assert {key: row[key] for key in expected} == pytest.approx(
                expected, abs=0.01
            )
        assert TrainingSettings.load(spark, str(tmp_path / "runs" / name)) == settings


def test_cli_passes_training_settings(spark, awkward_dir, tmp_path):
    output_args = ["--output-dir", str(tmp_path)]
    assert (
        cli.main(["train_completion_model", awkward_dir, "--seed", "3", *output_args])
        == 0
    )
    assert TrainingSettings.load(spark, str(tmp_path)) == TrainingSettings(seed=3)
    runs = json.dumps({"strong": {"strength": 2}})
    assert (
        cli.main(["training_experiments", awkward_dir, "--runs", runs, *output_args])
        == 0
    )
    assert TrainingSettings.load(spark, str(tmp_path / "runs/strong")).strength == 2
    with pytest.raises(FinishlineError, match="l1_share"):
        TrainingSettings(l1_share=2)


def test_saved_model_is_evaluated_on_its_own_test_split(spark, awkward_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    output_dir = str(tmp_path / "out")
    modelling.train_completion_model(
        spark, awkward_dir, model_dir, TrainingSettings(7, 60)
    )
    train, test = resplit(read_usable_rows(awkward_dir), 7, 60)
    rows = align_by_row_id(
        scorecard.saved_model_assessment(spark, awkward_dir, output_dir, model_dir),
        test,
    )
    label = rows[LABEL].to_numpy()
    score = rows.score.to_numpy()
    assert score == pytest.approx(
        ReferenceLogisticModel(train)(test).to_numpy(), abs=0.005
    )

    scored_df = modelling.batch_scoring(spark, awkward_dir, model_dir=model_dir)
    assert np.allclose(
        align_by_row_id(scored_df.where("side = 'test'"), test).probability, score
    )

    meets_threshold = score >= score[:, None]
    assert (
        rows.cell == np.array([["tn", "fp"], ["fn", "tp"]])[label, 1 * (score > 0.5)]
    ).all()
    assert rows.tpr.to_numpy() == pytest.approx(
        meets_threshold[:, label == 1].mean(axis=1)
    )
    assert rows.fpr.to_numpy() == pytest.approx(
        meets_threshold[:, label == 0].mean(axis=1)
    )
    ranked = rows.sort_values(["score", "row_id"], ascending=[False, True])
    assert ranked.decile.tolist() == [
        1 + 10 * rank // len(rows) for rank in range(len(rows))
    ]
    precisions = (meets_threshold @ label / meets_threshold.sum(axis=1))[label == 1]
    assert np.allclose(rows.average_precision, precisions.mean())
    assert np.allclose(rows.roc_auc, pairwise_roc_auc(rows[LABEL], rows.score))

    for name in [*scorecard.EVALUATION_REPORTS, "at_risk_learners"]:
        standalone_df = getattr(scorecard, name)(
            spark, awkward_dir, model_dir=model_dir
        )
        assert_same_rows(
            read_table(spark, output_dir, name).collect(), standalone_df.collect()
        )
    cells = run_sql(
        output_dir, "SELECT n_rows FROM confusion_matrix ORDER BY actual, predicted"
    ).df()
    assert cells.n_rows.tolist() == [
        (rows.cell == cell).sum() for cell in ("tn", "fp", "fn", "tp")
    ]
    for percent, tp in run_sql(
        output_dir, "SELECT threshold_pct, tp FROM threshold_sweep"
    ).fetchall():
        assert tp == label[score > percent / 100].sum()


def test_evaluation_raises_when_explicit_model_dir_is_empty(
    spark, awkward_dir, tmp_path
):
    for job in (scorecard.saved_model_assessment, modelling.tree_feature_importance):
        with pytest.raises(MissingModelError):
            job(spark, awkward_dir, model_dir=str(tmp_path))


def test_saved_trees_match_refit_with_different_partitioning(
    spark, awkward_dir, trees_dir
):
    predictions_df = read_table(spark, trees_dir, "tree_predictions")
    scorable = run_sql(awkward_dir, SCORABLE_RECORDS_SQL).df().set_index("row_id")
    split_df = (
        SPLIT(learners.read_features(spark, awkward_dir)).orderBy("nevents").coalesce(1)
    )
    with prepared(split_df, LABEL, FEATURES, LEAKAGE_COLUMNS, ["row_id"]) as data:
        for name, fit in FIT_BY_NAME.items():
            refit_df = fit(data, "row_id").predict(
                learners.read_scorable(spark, awkward_dir)
            )
            saved = align_by_row_id(
                predictions_df.where(f"model_name = '{name}'"), scorable
            )
            assert np.allclose(
                saved.probability,
                align_by_row_id(refit_df, scorable).probability,
                0,
                1e-9,
            )


def test_evaluation_and_score_monitor_accept_saved_trees(spark, awkward_dir, trees_dir):
    forest_dir = f"{trees_dir}/random_forest"
    predictions = run_sql(
        trees_dir, "FROM tree_predictions WHERE model_name = 'random_forest'"
    ).df()
    test = predictions[predictions.side == "test"]
    summary = dict(scorecard.metrics_summary(spark, awkward_dir, forest_dir).collect())
    expected = compute_metrics(test[LABEL], test.probability)
    assert {name: summary[name] for name in expected} == pytest.approx(expected)

    candidates_sql = """FROM learner_records WHERE learner_id IS NOT NULL AND course_id IS NOT NULL
        QUALIFY row_id = max(row_id) OVER (PARTITION BY learner_id, course_id)
            AND viewed = 1 AND coalesce(completed_or_not, 0) = 0"""
    candidates = predictions[
        predictions.row_id.isin(run_sql(awkward_dir, candidates_sql).df().row_id)
    ]
    lowest_scoring = (
        candidates.round(9)
        .sort_values(["probability", "row_id"])
        .groupby("course_id")
        .head(3)
    )
    at_risk = scorecard.at_risk_learners(spark, awkward_dir, 3, forest_dir).toPandas()
    assert sorted(at_risk.row_id) == sorted(lowest_scoring.row_id)

    daily_scores = scoring.stream_score_monitor(
        spark, awkward_dir, model_dir=forest_dir
    ).toPandas()
    updates_df = learners.prepare_scorable_records(
        read_table(spark, awkward_dir, "learner_updates")
    )
    assert (
        daily_scores.n_scored.sum()
        == updates_df.dropna(subset="changed_at").distinct().count()
    )


def test_tree_importances_sum_to_one_over_split_features(spark, empty_dir, trees_dir):
    importances = modelling.tree_feature_importance(
        spark, empty_dir, model_dir=trees_dir
    ).toPandas()
    assert len(importances) == 24
    for _, model in importances.sort_values("importance_rank").groupby("model_name"):
        assert sorted(model.feature) == sorted(FEATURES)
        assert model.importance.sum() == pytest.approx(1)
        assert model.importance.is_monotonic_decreasing
        assert ((model.n_splits > 0) == (model.importance > 0)).all()


def test_backtest_matches_reference_model_trained_on_prior_quarters(spark, sample_dir):
    rows = read_usable_rows(sample_dir).dropna(subset="start_dt")
    quarters = rows.groupby(rows.start_dt.dt.to_period("Q").dt.start_time)
    results = sorted(modelling.cohort_backtest(spark, sample_dir).collect())
    for row, (quarter_start, test) in zip(results, quarters, strict=True):
        train = rows[(rows.start_dt < quarter_start) & ~(rows.last_dt >= quarter_start)]
        assert row[:4] == (
            quarter_start.date(),
            len(train),
            len(test),
            test[LABEL].sum(),
        )
        counts = train[LABEL].value_counts()
        if len(counts) < 2 or counts.min() < 10:
            assert row[4:] == (None, None, None)
            continue
        reference = ReferenceLogisticModel(
            train.assign(weight=train[LABEL].map(len(train) / (2 * counts)))
        )
        expected = compute_metrics(test[LABEL], reference(test))
        assert pd.Series(row[4:], dtype=float).tolist() == pytest.approx(
            list(expected.values()), abs=0.002, nan_ok=True
        )


def test_backtest_without_history_has_no_metrics(spark, empty_dir, tmp_path):
    data_dir = write_tables(tmp_path, {"learner_records": [record()]})
    assert modelling.cohort_backtest(spark, data_dir).first()[1:] == (
        0,
        1,
        0,
        None,
        None,
        None,
    )
    assert modelling.cohort_backtest(spark, empty_dir).isEmpty()
