"""Tests that trained models match reference implementations on typical and edge-case records."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from finishline import learners
from finishline.errors import LeakageError, MissingClassError, MissingModelError
from finishline.learners import LEAKAGE_COLUMNS, FEATURES, LABEL, SPLIT
from finishline.models.logistic import LogisticModel, fit_logistic
from finishline.models.per_group import fit_per_group, predict_per_group
from finishline.models.training_set import prepare_training_set
from finishline.operators import joins
from finishline.plans import modelling, outlook
from finishline.plans.shared_sql import LABELLED, SIDE, USABLE
from finishline.sources.tables import read_table
from tests.awkward import event, record, write_tables
from tests.brute_force import (
    ReferenceLogisticModel,
    pairwise_roc_auc,
    compute_metrics,
    split_train_test,
    read_usable_rows,
)
from tests.comparing import run_sql

# Cleaning drops unlabelled rows, so copy the label to `outcome` and replace it with a constant.
SCORABLE_RECORDS_SQL = f"""
WITH relabelled AS (SELECT * REPLACE (0 AS {LABEL}), {LABEL} AS outcome FROM learner_records)
FROM (WITH learner_records AS (FROM relabelled) FROM {USABLE})"""

FIRST_WEEK_FEATURES_SQL = f"""
SELECT row_id, {LABEL}, {SIDE} AS side, count(*) AS n_events, ln(1 + count(*)) AS events,
    ln(1 + count(DISTINCT event_time::DATE)) AS dates,
    ln(1 + count(DISTINCT chapter_no)) AS chapters,
    ln(1 + count(*) FILTER (event_type = 'video_play')) AS plays,
    ln(1 + count(*) FILTER (event_type = 'forum_post')) AS posts,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY {LABEL})) AS weight
FROM {LABELLED} JOIN (SELECT DISTINCT * FROM activity_events) USING (learner_id, course_id)
WHERE event_time::DATE - start_dt BETWEEN 0 AND 6 GROUP BY row_id, {LABEL}"""


def align_by_row_id(result_df, expected_rows):
    """Return the result in the expected row order, asserting each row ID appears exactly once."""
    actual = result_df.toPandas().set_index("row_id")
    assert sorted(actual.index) == sorted(expected_rows.index)
    return actual.loc[expected_rows.index]


def assert_predictions_match(actual, expected_probs, tolerance: float = 0.005) -> None:
    assert actual.probability.to_numpy() == pytest.approx(
        expected_probs.to_numpy(), abs=tolerance
    )
    assert (actual.prediction == (actual.probability > 0.5)).all()


@pytest.fixture
def dropouts_dir(tmp_path) -> str:
    tables = {
        "learner_records": [record(number, nevents=number) for number in range(40)],
        "activity_events": [event(1, datetime(2024, 3, 2))],
    }
    return write_tables(tmp_path, tables)


def test_saved_model_matches_reference_and_scores_all_valid_records(
    spark, filled_dir, tmp_path
):
    train, _ = split_train_test(read_usable_rows(filled_dir))
    reference = ReferenceLogisticModel(train)
    features = train[list(FEATURES)].astype(float)
    terms = modelling.train_completion_model(
        spark, filled_dir, str(tmp_path)
    ).toPandas()
    assert terms.term.tolist() == [*FEATURES, "intercept"]
    assert set(terms.n_train) == {len(train)}
    assert terms.feature_mean.tolist() == pytest.approx(
        [*features.mean(), np.nan], nan_ok=True
    )
    assert terms.feature_std.tolist() == pytest.approx(
        [*features.std(), np.nan], nan_ok=True
    )
    standardised = (
        reference.slopes * features.std(),
        reference.intercept + reference.slopes @ features.mean(),
    )
    assert terms.coefficient.tolist() == pytest.approx(
        np.append(*standardised), abs=0.005
    )

    scorable = run_sql(filled_dir, SCORABLE_RECORDS_SQL).df().set_index("row_id")
    predictions_df = modelling.batch_scoring(spark, filled_dir, model_dir=str(tmp_path))
    scored = align_by_row_id(predictions_df, scorable)
    assert_predictions_match(scored, reference(scorable))
    assert (
        scored.side == scorable.side.where(scorable.outcome.isin([0, 1]), "unlabelled")
    ).all()


def test_holdout_metrics_match_reference(spark, filled_dir):
    train, test = split_train_test(read_usable_rows(filled_dir))
    actual = modelling.model_evaluation(spark, filled_dir).first()
    expected = compute_metrics(test[LABEL], ReferenceLogisticModel(train)(test))
    assert {name: actual[name] for name in expected} == pytest.approx(
        expected, abs=0.005
    )
    assert actual.n_test == actual.tn + actual.fp + actual.fn + actual.tp == len(test)
    assert actual.n_completed == actual.fn + actual.tp == test[LABEL].sum()


def test_constant_features_have_zero_importance_and_rank_by_name(spark, tmp_path):
    records = [
        record(n, completed_or_not=int(n % 9 > 5), nchapters=-(n % 9))
        for n in range(200)
    ]
    data_dir = write_tables(tmp_path, {"learner_records": records})
    top, *rest = (
        modelling.feature_importance(spark, data_dir)
        .orderBy("importance_rank")
        .collect()
    )
    assert (
        top.feature == "nchapters"
        and top.is_top
        and top.importance == -top.coefficient > 1
    )
    constant_cols = sorted(set(FEATURES) - {"nchapters"})
    assert rest == [
        (name, 0, 0, rank, False) for rank, name in enumerate(constant_cols, start=2)
    ]


def test_model_save_load_round_trip_is_exact(spark, awkward_dir, tmp_path):
    with pytest.raises(MissingModelError):
        modelling.batch_scoring(spark, awkward_dir, model_dir=str(tmp_path))
    with learners.training_set(spark, awkward_dir) as data:
        model = fit_logistic(data)
    model.save(spark, str(tmp_path))
    loaded = LogisticModel.load(spark, str(tmp_path))
    assert loaded == model and list(loaded.scaling) == list(FEATURES)


def test_mllib_export_predictions_match_reference(spark, awkward_dir):
    train, test = split_train_test(read_usable_rows(awkward_dir))
    actual = align_by_row_id(modelling.mllib_model_export(spark, awkward_dir), test)
    assert_predictions_match(actual, ReferenceLogisticModel(train)(test))


@pytest.mark.parametrize("column", [*LEAKAGE_COLUMNS, "Normalized_Pa", LABEL])
def test_label_leakage_columns_are_rejected(spark, awkward_dir, column):
    df = SPLIT(learners.read_features(spark, awkward_dir))
    with pytest.raises(LeakageError, match=column):
        prepare_training_set(df, LABEL, [*FEATURES, column], LEAKAGE_COLUMNS)


def test_class_weights_can_be_computed_from_training_rows_only(spark, awkward_dir):
    df = SPLIT(learners.read_features(spark, awkward_dir))
    data = prepare_training_set(
        df, LABEL, FEATURES, LEAKAGE_COLUMNS, weights_from="train"
    )
    totals = [
        total
        for _, total in data.train.groupBy(LABEL).agg(F.sum("class_weight")).collect()
    ]
    assert totals == pytest.approx([data.train_counts.total / 2] * 2)


@pytest.mark.parametrize(
    "job",
    [
        modelling.train_completion_model,
        modelling.random_forest_model,
        modelling.boosted_trees_model,
        modelling.weighting_vs_resampling,
        modelling.leakage_ablation,
    ],
)
def test_single_class_training_raises_missing_class_error(spark, dropouts_dir, job):
    with pytest.raises(MissingClassError, match="0 labelled 1"):
        job(spark, dropouts_dir)


def test_gradient_descent_trace_matches_local_implementation(spark, filled_dir):
    train, _ = split_train_test(read_usable_rows(filled_dir))
    features = train[list(FEATURES)].astype(float)
    design_matrix = ((features - features.mean()) / features.std()).assign(
        intercept=1.0
    )
    label = train[LABEL].to_numpy()
    weight = train.weight.to_numpy() / train.weight.sum()
    trace = modelling.logistic_descent_trace(spark, filled_dir).toPandas()
    assert len(trace) == 11 * 13

    coefs, is_slope = np.zeros(13), np.arange(13) < 12
    for _, actual in trace.groupby("iteration"):
        margin = design_matrix.to_numpy() @ coefs
        loss = (
            weight @ (np.logaddexp(0, margin) - label * margin)
            + 0.005 * is_slope @ coefs**2
        )
        assert actual.term.tolist() == design_matrix.columns.tolist()
        assert actual.coefficient.tolist() == pytest.approx(coefs, abs=1e-10)
        assert actual.objective.tolist() == pytest.approx([loss] * 13, abs=1e-10)
        error = weight * (1 / (1 + np.exp(-margin)) - label)
        coefs = coefs - 0.2 * (
            error @ design_matrix.to_numpy() + 0.01 * is_slope * coefs
        )


def test_gradient_descent_trace_is_empty_without_training_rows(spark, empty_dir):
    assert modelling.logistic_descent_trace(spark, empty_dir).isEmpty()


def test_tree_models_generalise_and_match_model_comparison(spark, sample_dir):
    train, test = split_train_test(read_usable_rows(sample_dir))
    scores = {
        "logistic": ReferenceLogisticModel(train)(test),
        "always_dropout": test.weight * 0,
    }
    for name in ("random_forest", "boosted_trees"):
        actual = align_by_row_id(
            getattr(modelling, f"{name}_model")(spark, sample_dir), test
        )
        assert (actual.prediction == test[LABEL]).groupby(
            test[LABEL]
        ).mean().min() >= 0.5
        scores[name] = actual.probability
    aucs = {
        name: pairwise_roc_auc(test[LABEL], score) for name, score in scores.items()
    }
    assert min(aucs["random_forest"], aucs["boosted_trees"]) >= aucs["logistic"] - 0.05

    comparison = modelling.compare_models(spark, sample_dir).collect()
    assert sorted(row.model_name for row in comparison) == sorted(scores)
    assert [row.model_name for row in comparison if row.is_best] == [
        max(aucs, key=aucs.get)
    ]
    for row in comparison:
        expected = compute_metrics(test[LABEL], scores[row.model_name])
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, abs=0.002
        )
        assert (row.n_train, row.n_test) == (len(train), len(test))


def compute_course_probabilities(train, test):
    """Return each test row's reference probability and whether its course has its own model."""
    probs = ReferenceLogisticModel(train)(test)
    has_course_model = test.weight < 0
    for course, rows in train.groupby("course_id"):
        if min(rows[LABEL].sum(), (1 - rows[LABEL]).sum()) >= 10:
            in_course = test.course_id == course
            probs[in_course], has_course_model[in_course] = (
                ReferenceLogisticModel(rows)(test[in_course]),
                True,
            )
    assert has_course_model.any() and not has_course_model.all()
    return probs, has_course_model


def test_each_course_with_enough_data_gets_its_own_model(spark, filled_dir, tmp_path):
    train, test = split_train_test(read_usable_rows(filled_dir))
    expected_probs, has_course_model = compute_course_probabilities(train, test)
    actual = align_by_row_id(
        modelling.per_course_models(spark, filled_dir, str(tmp_path)), test
    )
    assert_predictions_match(actual, expected_probs)
    assert (actual.model_used == np.where(has_course_model, "course", "overall")).all()
    saved_models_df = read_table(spark, str(tmp_path), "course_models")
    assert saved_models_df.count() == test.course_id[has_course_model].nunique()


def test_sharded_course_model_matches_reference(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    train, test = split_train_test(read_usable_rows(awkward_dir))
    with learners.training_set(spark, awkward_dir, "row_id", "course_id") as data:
        overall_model = fit_logistic(data)
        models = fit_per_group(
            data, "course_id", "row_id", overall_model, rows_per_shard=60
        )
        scored_df = predict_per_group(
            data.test, models, "course_id", "row_id", overall_model
        )
        assert_predictions_match(
            align_by_row_id(scored_df, test),
            compute_course_probabilities(train, test)[0],
        )


def test_early_model_matches_reference_on_first_week_features(spark, filled_dir):
    train, test = split_train_test(
        run_sql(filled_dir, FIRST_WEEK_FEATURES_SQL).df().set_index("row_id")
    )
    actual = align_by_row_id(modelling.early_completion_model(spark, filled_dir), test)
    assert (actual.n_early_events == test.n_events).all()
    reference = ReferenceLogisticModel(
        train, ["events", "dates", "chapters", "plays", "posts"]
    )
    assert_predictions_match(actual, reference(test), tolerance=0.02)


def test_early_model_returns_null_predictions_for_single_class(spark, dropouts_dir):
    result_df = modelling.early_completion_model(spark, dropouts_dir)
    assert set(result_df.drop("row_id").collect()) == {(0, 1, None, None)}


def test_risk_reason_is_feature_with_most_negative_contribution(
    spark, filled_dir, tmp_path
):
    scorable = run_sql(filled_dir, SCORABLE_RECORDS_SQL).df().set_index("row_id")
    unlabelled = scorable[scorable.outcome.isna()][list(FEATURES)].astype(float)
    actual = align_by_row_id(
        outlook.risk_reasons(spark, filled_dir, str(tmp_path)), unlabelled
    )

    terms = (
        read_table(spark, str(tmp_path), "completion_model")
        .toPandas()
        .set_index("term")
    )
    contributions = (
        (unlabelled - terms.feature_mean) / terms.feature_std * terms.coefficient
    )
    has_negative = contributions.min(axis=1) < 0
    assert (actual.reason.notna() == has_negative).all()
    assert (actual.reason == contributions.idxmin(axis=1))[has_negative].all()
    assert np.allclose(
        actual.log_odds[has_negative], contributions.min(axis=1)[has_negative]
    )


def test_forecast_sums_unweighted_model_probabilities(spark, filled_dir):
    train, test = split_train_test(read_usable_rows(filled_dir))
    reference = ReferenceLogisticModel(
        train.assign(weight=1.0), strength=outlook.FORECAST_PENALTY.strength
    )
    scorable = run_sql(filled_dir, SCORABLE_RECORDS_SQL).df()
    unlabelled = scorable[scorable.outcome.isna()]
    expected = reference(unlabelled).groupby(unlabelled.course_id).agg(["count", "sum"])

    forecast = (
        outlook.completion_forecast(spark, filled_dir).toPandas().set_index("course_id")
    )
    actual = forecast.loc[expected.index, ["n_open", "expected_completions"]]
    assert actual.to_numpy() == pytest.approx(expected.to_numpy(), abs=0.02)
    totals = forecast.sum()
    assert (totals.n_open, totals.n_test) == (len(unlabelled), len(test))
    assert totals.test_completed == test[LABEL].sum()
    assert (
        abs(totals.test_expected - totals.test_completed)
        < 3 * totals.test_completed**0.5
    )


@pytest.mark.parametrize("factor", [1e130, 1e200, 1e307])
def test_model_is_invariant_to_feature_scale(spark, factor):
    def fit_and_predict(scale: float) -> tuple[LogisticModel, list[float]]:
        label = (col("id") % 4 == 0).cast("int")
        value = (col("id") % 7 + 3 * label) * scale
        df = spark.range(200).withColumns(
            {"side": lit("train"), LABEL: label, "x": value}
        )
        model = fit_logistic(prepare_training_set(df, LABEL, ["x"], []))
        return model, [row.probability for row in model.predict(df).collect()]

    (baseline, expected), (scaled, actual) = fit_and_predict(1.0), fit_and_predict(
        factor
    )
    assert scaled.scaling["x"] == pytest.approx(
        [factor * value for value in baseline.scaling["x"]]
    )
    assert scaled.point(["x"]) == pytest.approx(baseline.point(["x"]), abs=1e-5)
    assert actual == pytest.approx(expected, abs=1e-5)
