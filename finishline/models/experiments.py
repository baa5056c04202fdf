"""Model comparison experiments. Candidate models share passes over the training and test sets."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, try_divide, when

from finishline.functions.scores import HEADLINE_METRICS
from finishline.models.logistic import LogisticModel, Penalty, fit_logistic
from finishline.models.training_set import TrainingSet
from finishline.models.trees import fit_boosted_trees, fit_forest
from finishline.models.variants import Variant, fit_variants, refit
from finishline.operators.balancing import mark_downsample
from finishline.operators.evaluation import (
    compute_roc_auc_from_scores,
    compute_classification_metrics,
)
from finishline.operators.outcomes import class_counts
from finishline.runtime import materialise, run_in_parallel, create_small_dataframe

PENALTY_GRID = tuple(Penalty(*pair) for pair in product((0.001, 0.01, 0.1), (0.0, 0.5)))

_TUNING_SCHEMA = (
    "strength double, l1_share double, n_train long, mean_auc double, is_best boolean, "
    "test_auc double"
)


def held_out_metrics(data: TrainingSet, model: LogisticModel) -> DataFrame:
    """Return one materialised row of :func:`compute_classification_metrics` for the test set."""
    scored_df = data.test.select(data.label, model.probability().alias("score"))
    return materialise(compute_classification_metrics(scored_df, data.label))


def compare_families(data: TrainingSet, key: str) -> DataFrame:
    """Compare the three model families and an always-dropout baseline on the same test set."""
    fit_fns = [
        fit_logistic,
        partial(fit_forest, key=key),
        partial(fit_boosted_trees, key=key),
    ]
    logistic, forest, boosted = run_in_parallel(
        data.rows.sparkSession, lambda fit: fit(data), fit_fns
    )
    test_df = forest.with_probability(
        boosted.with_probability(data.test, "boosted"), "forest"
    )
    scores = {
        "logistic": logistic.probability(),
        "random_forest": col("forest"),
        "boosted_trees": col("boosted"),
        "always_dropout": lit(0.0),
    }
    rank_window = Window.orderBy(desc("roc_auc"), "name")
    return _evaluate_scores(test_df, data.label, scores).select(
        col("name").alias("model_name"),
        _train_size(data),
        "n_test",
        *HEADLINE_METRICS,
        "recall_completed",
        (row_number().over(rank_window) == 1).alias("is_best"),
    )


def compare_balancing(data: TrainingSet, key: str) -> DataFrame:
    """Compare class weights, no balancing, downsampling and oversampling on the original test set.

    Resampling is expressed as integer sample weights, so no resampled table is built.
    """
    data.require_both_classes()
    label, counts = data.label, data.train_counts
    sample_counts = {
        "class_weights": lit(1),
        "none": lit(1),
        "downsample": col("drawn").cast("int"),
        "oversample": counts.copies(label),
    }
    train_df = mark_downsample(data.train, label, key, counts).withColumns(
        sample_counts
    )
    variants = {name: Variant(weight=name) for name in sample_counts} | {
        "class_weights": Variant()
    }
    sizes_df = (
        train_df.unpivot(label, list(sample_counts), "name", "copies")
        .groupBy("name")
        .agg(
            F.sum("copies").alias("n_train"),
            F.sum(col("copies") * col(label)).alias("n_train_completed"),
        )
    )
    metrics_df = _evaluate_variants(replace(data, rows=train_df), variants, data.test)
    return (
        materialise(sizes_df)
        .join(metrics_df, "name")
        .withColumnRenamed("name", "strategy")
    )


def compare_added_features(data: TrainingSet, suspects: Sequence[str]) -> DataFrame:
    """Compare test metrics with none, each one and all of the ``suspects`` included as features."""
    additions = {"none": (), **{name: (name,) for name in suspects}, "all": suspects}
    variants = {
        name: Variant(
            without=tuple(feature for feature in suspects if feature not in added)
        )
        for name, added in additions.items()
    }
    return _gains_over_baseline(data, variants).withColumnRenamed("name", "added")


def ablate_features(data: TrainingSet) -> DataFrame:
    """Compare test metrics of the full model with refits that each drop one feature."""
    variants = {
        "none": Variant(),
        **{name: Variant(without=(name,)) for name in data.features},
    }
    return _gains_over_baseline(data, variants).withColumnRenamed("name", "removed")


def tune_penalty(
    data: TrainingSet, grid: Sequence[Penalty] = PENALTY_GRID, n_folds: int = 3
) -> DataFrame:
    """Select a penalty by cross-validated ROC AUC on the training set, then refit and test it.

    Folds are derived from the split's ``bucket``. A fold is skipped if its training or validation
    set lacks a class, which MLlib's ``CrossValidator`` cannot do. Ties are broken by higher
    penalty strength, then by lower L1 ratio.
    """
    data.require_both_classes()
    train_df = data.train.withColumn("fold", coalesce(col("bucket") % n_folds, lit(0)))
    weight_col_by_fold = {
        fold: f"without_fold_{fold}" for fold in _usable_folds(train_df, data)
    }
    weights = {
        name: when(col("fold") == fold, 0.0).otherwise(col("class_weight"))
        for fold, name in weight_col_by_fold.items()
    }
    variants = [Variant(name, penalty) for name, penalty in product(weights, grid)]
    fitted = fit_variants(replace(data, rows=train_df.withColumns(weights)), variants)
    models = {
        penalty: {
            fold: fitted[Variant(name, penalty)]
            for fold, name in weight_col_by_fold.items()
        }
        for penalty in grid
    }
    validation_df = train_df.filter(col("fold").isin(*weight_col_by_fold))
    mean_auc = (
        _mean_auc_by_penalty(validation_df, data, models)
        if weight_col_by_fold
        else dict.fromkeys(grid)
    )

    best_penalty = max(
        grid, key=lambda p: (mean_auc[p] or 0.0, p.strength, -p.l1_share)
    )
    warm_start = next(iter(models[best_penalty].values()), None)
    best_model = (
        refit(data, warm_start, best_penalty)
        if warm_start
        else fit_logistic(data, best_penalty)
    )
    test_auc = {best_penalty: held_out_metrics(data, best_model).first()["roc_auc"]}
    rows = [
        (*p, best_model.n_train, mean_auc[p], p == best_penalty, test_auc.get(p))
        for p in grid
    ]
    return create_small_dataframe(train_df.sparkSession, rows, _TUNING_SCHEMA)


def _mean_auc_by_penalty(
    df: DataFrame,
    data: TrainingSet,
    models: Mapping[Penalty, Mapping[int, LogisticModel]],
) -> dict[Penalty, float]:
    """Return the mean out-of-fold ROC AUC for each penalty.

    Rows are ranked by raw log odds, because an outlier can leave the other scores nearly tied.
    """
    # The JVM does not JIT-compile very long methods. One branch per fold, without null checks,
    # keeps the generated code under the size limit.
    non_null_features = {
        name: coalesce(col(name).cast("double"), lit(0.0)) for name in data.features
    }
    df, score_names = df.withColumns(non_null_features), [
        f"log_odds_{index}" for index in range(len(models))
    ]

    def score_fold(fold: int) -> DataFrame:
        log_odds = (fold_models[fold].log_odds() for fold_models in models.values())
        return df.filter(col("fold") == fold).withColumns(
            dict(zip(score_names, log_odds))
        )

    scored_df = reduce(DataFrame.union, map(score_fold, next(iter(models.values()))))
    scores = [col(name) for name in score_names]
    auc_df = compute_roc_auc_from_scores(
        scored_df, data.label, scores, "fold", data.train_counts.total
    )
    mean_auc = dict(auc_df.groupBy("place").avg("roc_auc").collect())
    # Round so that floating-point summation order cannot break ties between equal AUCs.
    return {penalty: round(mean_auc[index], 12) for index, penalty in enumerate(models)}


def _usable_folds(train_df: DataFrame, data: TrainingSet) -> list[int]:
    """Return the folds that have both classes in both their training and validation sets."""
    fold_counts = train_df.groupBy("fold").agg(*class_counts(data.label)).collect()
    counts = data.train_counts
    return sorted(
        fold
        for fold, dropout, completed in fold_counts
        if 0 < dropout < counts.dropout and 0 < completed < counts.completed
    )


def _gains_over_baseline(
    data: TrainingSet, variants: Mapping[str, Variant]
) -> DataFrame:
    metrics_df = _evaluate_variants(data, variants, data.test)
    baseline_auc = metrics_df.filter(col("name") == "none").select("roc_auc").scalar()
    auc_gain = (col("roc_auc") - baseline_auc).alias("auc_gain")
    return metrics_df.select(
        "name", _train_size(data), "n_test", *HEADLINE_METRICS, auc_gain
    )


def _evaluate_variants(
    data: TrainingSet, variants: Mapping[str, Variant], test_df: DataFrame
) -> DataFrame:
    models = fit_variants(data, variants.values())
    scores = {name: models[variant].probability() for name, variant in variants.items()}
    return _evaluate_scores(test_df, data.label, scores)


def _evaluate_scores(
    test_df: DataFrame, label: str, scores: Mapping[str, Column]
) -> DataFrame:
    """Return one materialised metrics row per named score. Metrics are null for empty input."""
    wide_df = test_df.select(
        label, *(score.alias(name) for name, score in scores.items())
    )
    scored_df = wide_df.unpivot(label, list(scores), "name", "score")
    names_df = create_small_dataframe(test_df.sparkSession, zip(scores), "name string")
    metrics_df = names_df.join(
        compute_classification_metrics(scored_df, label, by=["name"]), "name", "left"
    )
    return materialise(
        metrics_df.select(
            "name",
            coalesce("n_rows", lit(0)).alias("n_test"),
            *HEADLINE_METRICS,
            try_divide("tp", col("tp") + col("fn")).alias("recall_completed"),
        )
    )


def _train_size(data: TrainingSet) -> Column:
    return lit(data.train_counts.total).cast("bigint").alias("n_train")
