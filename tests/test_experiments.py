"""Tests that models fitted in shared passes match individually fitted reference models."""

import random
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import udf

from finishline import learners
from finishline.errors import ConvergenceWarning
from finishline.learners import LEAKAGE_COLUMNS, FEATURES, LABEL
from finishline.models import newton
from finishline.models.logistic import LogisticModel, Penalty, fit_logistic
from finishline.models.variants import Variant, fit_variants, refit
from finishline.plans import modelling, sampling
from tests.awkward import record, write_tables
from tests.brute_force import (
    ReferenceLogisticModel,
    pairwise_roc_auc,
    compute_metrics,
    split_train_test,
    read_usable_rows,
)


def assert_metrics_match(row, reference: ReferenceLogisticModel, test) -> None:
    expected = compute_metrics(test[LABEL], reference(test)) | {"n_test": len(test)}
    assert {name: row[name] for name in expected} == pytest.approx(expected, abs=0.001)


def test_fit_variants_matches_mllib(spark, sample_dir):
    variants = [Variant(), Variant(penalty=Penalty(0.1, 0.5))]
    with learners.training_set(spark, sample_dir) as data:
        for variant, model in fit_variants(data, variants).items():
            expected = fit_logistic(data, variant.penalty).point(FEATURES)
            assert model.point(FEATURES) == pytest.approx(expected, abs=0.005)


def test_fit_variants_reads_training_rows_once(spark, awkward_dir):
    read_count = spark.sparkContext.accumulator(0)

    @udf("double")
    def count_reads(weight):
        read_count.add(1)
        return weight

    with learners.training_set(spark, awkward_dir) as data:
        df = data.rows.withColumn("class_weight", count_reads("class_weight"))
        fit_variants(
            replace(data, rows=df), [Variant(), Variant(penalty=Penalty(0.1, 0.5))]
        )
    assert read_count.value == data.train_counts.total


def test_refit_converges_from_poor_initial_coefficients(spark, awkward_dir):
    train, _ = split_train_test(read_usable_rows(awkward_dir))
    with learners.training_set(spark, awkward_dir) as data:
        initial_model = LogisticModel.at([4.0, *[-3.0] * len(FEATURES)], data)
        _, slopes = refit(data, initial_model).unscaled()
    assert list(slopes.values()) == pytest.approx(
        ReferenceLogisticModel(train).slopes, abs=1e-4
    )


def test_tuning_cross_validates_on_training_set(spark, filled_dir):
    train, test = split_train_test(read_usable_rows(filled_dir))
    rows = modelling.tune_logistic_model(spark, filled_dir).collect()
    assert len(rows) == 6
    for row in rows:
        fold_aucs = []
        for _, holdout in train.groupby(train.bucket % 3):
            reference = ReferenceLogisticModel(
                train.drop(holdout.index), FEATURES, row.strength, row.l1_share
            )
            fold_aucs.append(pairwise_roc_auc(holdout[LABEL], reference(holdout)))
        assert row.mean_auc == pytest.approx(fmean(fold_aucs), abs=0.001)
        assert row.n_train == len(train) and (row.test_auc is not None) == row.is_best

    (best,) = (row for row in rows if row.is_best)
    assert best.mean_auc == max(row.mean_auc for row in rows)
    best_model = ReferenceLogisticModel(train, FEATURES, best.strength, best.l1_share)
    assert best.test_auc == pytest.approx(
        pairwise_roc_auc(test[LABEL], best_model(test)), abs=0.001
    )


def test_tuning_auc_is_exact_when_outliers_compress_scores(spark, tmp_path):
    rng = random.Random(3)
    labels = [int(rng.random() < 0.2) for _ in range(1500)]
    records = [
        record(n, completed_or_not=label, nchapters=rng.randrange(8) + 6 * label)
        for n, label in enumerate(labels)
    ]
    for row in [row for row in records if row[LABEL]][:14]:
        row["nchapters"] = 197757
    data_dir = write_tables(tmp_path, {"learner_records": records})
    train, _ = split_train_test(read_usable_rows(data_dir))
    rows = modelling.tune_logistic_model(spark, data_dir).collect()
    for row in rows:
        fold_aucs = []
        for _, holdout in train.groupby(train.bucket % 3):
            reference = ReferenceLogisticModel(
                train.drop(holdout.index), FEATURES, row.strength, row.l1_share
            )
            fold_aucs.append(pairwise_roc_auc(holdout[LABEL], reference(holdout)))
        assert row.mean_auc == pytest.approx(fmean(fold_aucs))
    assert [(row.strength, row.l1_share) for row in rows if row.is_best] == [(0.1, 0.0)]


def test_fit_warns_when_iteration_limit_is_reached(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(newton, "MAX_STEPS", 1)
    with learners.training_set(spark, awkward_dir) as data:
        with pytest.warns(ConvergenceWarning):
            initial_model = fit_logistic(data, max_iterations=2)
        with pytest.warns(ConvergenceWarning):
            assert refit(data, initial_model) == initial_model


def test_tuning_falls_back_to_strongest_l2_penalty_without_valid_folds(spark, tmp_path):
    records = [record(n, completed_or_not=int(n == 1), nevents=n) for n in range(1, 40)]
    data_dir = write_tables(tmp_path, {"learner_records": records})
    rows = modelling.tune_logistic_model(spark, data_dir).collect()
    assert {(row.mean_auc, row.test_auc) for row in rows} == {(None, None)}
    assert [(row.strength, row.l1_share) for row in rows if row.is_best] == [(0.1, 0.0)]


def test_balancing_strategies_train_on_resampled_data(spark, filled_dir):
    train, test = split_train_test(read_usable_rows(filled_dir))
    unweighted = train.assign(weight=1.0)
    training_sets = {
        "class_weights": train,
        "none": unweighted,
        "downsample": unweighted.loc[
            sampling.downsample_majority(spark, filled_dir).toPandas().row_id
        ],
        "oversample": unweighted.loc[
            sampling.oversample_minority(spark, filled_dir).toPandas().row_id
        ],
    }
    actual = {
        r.strategy: r
        for r in modelling.weighting_vs_resampling(spark, filled_dir).collect()
    }
    assert actual.keys() == training_sets.keys()
    for strategy, rows in training_sets.items():
        assert actual[strategy][1:3] == (len(rows), rows[LABEL].sum())
        assert_metrics_match(actual[strategy], ReferenceLogisticModel(rows), test)
    assert actual["class_weights"].recall_completed >= actual["none"].recall_completed


def test_leakage_ablation_uses_same_rows_for_every_variant(spark, filled_dir):
    rows = read_usable_rows(filled_dir)
    train, test = split_train_test(
        rows[np.isfinite(rows[list(LEAKAGE_COLUMNS)].astype(float)).all(axis=1)]
    )
    variants = {
        "none": [],
        "all": LEAKAGE_COLUMNS,
        **{name: [name] for name in LEAKAGE_COLUMNS},
    }
    actual = {
        row.added: row
        for row in modelling.leakage_ablation(spark, filled_dir).collect()
    }
    assert actual.keys() == variants.keys()
    for name, added_cols in variants.items():
        assert_metrics_match(
            actual[name], ReferenceLogisticModel(train, [*FEATURES, *added_cols]), test
        )
        assert actual[name].n_train == len(train)
        assert actual[name].auc_gain == actual[name].roc_auc - actual["none"].roc_auc


def test_feature_ablation_drops_one_feature_at_a_time(spark, awkward_dir):
    train, test = split_train_test(read_usable_rows(awkward_dir))
    rows = modelling.feature_ablation(spark, awkward_dir).collect()
    assert sorted(row.removed for row in rows) == sorted(["none", *FEATURES])
    for row in rows:
        assert_metrics_match(
            row,
            ReferenceLogisticModel(train, [n for n in FEATURES if n != row.removed]),
            test,
        )
