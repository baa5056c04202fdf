"""Jobs that train, apply, evaluate and compare completion models."""

import re
import warnings
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, when

from finishline import learners
from finishline.errors import ConvergenceWarning, FinishlineError
from finishline.functions.scores import HEADLINE_METRICS, predict_label, is_binary
from finishline.learners import LEAKAGE_COLUMNS, FEATURES, LABEL, SPLIT, training_set
from finishline.models import experiments
from finishline.models.backtest import quarterly_backtest
from finishline.models.descent import descent_trace
from finishline.models.logistic import LogisticModel, fit_logistic
from finishline.models.per_group import fit_per_group, predict_per_group
from finishline.models.portable import fit_pipeline, predict_with_pipeline
from finishline.models.saved import CompletionModel, load_model
from finishline.models.settings import TrainingSettings
from finishline.models.training_set import TrainingSet, prepare_training_set, prepared
from finishline.models.trees import (
    FIT_BY_NAME,
    TreeModel,
    fit_boosted_trees,
    fit_forest,
)
from finishline.operators.activity import COUNTERS, with_early_activity
from finishline.operators.features import FeatureRules, add_features
from finishline.operators.splitting import TRAIN, HashSplit
from finishline.runtime import cached, run_in_parallel
from finishline.sources.folders import join_path, resolve_output_folder
from finishline.sources.schemas import ENROLMENT_KEY
from finishline.sources.tables import read_table, write_table

EXAMPLE_RUNS = {
    "default": TrainingSettings(),
    "resplit": TrainingSettings(seed=7, train_percent=70),
    "sparse": TrainingSettings(strength=0.1, l1_share=0.5, max_iterations=200),
}

_SCORED_COLUMNS = ("row_id", *ENROLMENT_KEY, LABEL, "side")


def train_completion_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Fit the class-weighted logistic regression and save it with its scaling and settings.

    Returns the saved model, with one row per feature and one for the intercept. Coefficients apply
    to standardised features. Fails unless the training set contains both classes.
    """
    split_df = learners.split_from_settings(settings)(
        learners.read_features(spark, data_dir)
    )
    with prepared(split_df, LABEL, FEATURES, LEAKAGE_COLUMNS) as data:
        model = settings.fit(data)
    folder = resolve_output_folder(spark, output_dir)
    settings.save(spark, folder)
    return model.save(spark, folder).drop("position")


def training_experiments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Mapping[str, TrainingSettings] = EXAMPLE_RUNS,
) -> DataFrame:
    """Train and save one model per run configuration, and log the runs for comparison.

    Returns one row per run and term, with the run's test metrics. Each model is saved with its
    settings to ``runs/NAME``, and ``experiment_log`` has one row per run. Features are computed
    only once. Nothing is written if any run's training set is missing a class.
    """
    if not runs or not all(re.fullmatch(r"[^\W_][\w.-]*", name) for name in runs):
        raise FinishlineError(
            "experiments need runs whose names can be those of folders"
        )
    folder = resolve_output_folder(spark, output_dir)

    def train_and_evaluate(settings: TrainingSettings) -> tuple[LogisticModel, Row]:
        data = prepare_training_set(
            learners.split_from_settings(settings)(features),
            LABEL,
            FEATURES,
            LEAKAGE_COLUMNS,
        )
        model = settings.fit(data)
        metrics = experiments.held_out_metrics(data, model)
        return model, metrics.select("n_rows", *HEADLINE_METRICS).first()

    with cached(
        learners.read_features(spark, data_dir).select("row_id", LABEL, *FEATURES)
    ) as features:
        results = run_in_parallel(spark, train_and_evaluate, runs.values())

    term_dfs, log_dfs = [], []
    for (name, settings), (model, (n_test, *metrics)) in zip(runs.items(), results):
        metric_cols = {
            "n_train": lit(model.n_train).cast("bigint"),
            "n_test": lit(n_test).cast("bigint"),
            **{
                key: lit(value).cast("double")
                for key, value in zip(HEADLINE_METRICS, metrics)
            },
        }
        run_name = lit(name).alias("run_name")
        run_dir = join_path(folder, f"runs/{name}")
        settings_df = settings.save(spark, run_dir)
        model_df = model.save(spark, run_dir)
        log_dfs.append(settings_df.select(run_name, "*").withColumns(metric_cols))
        term_dfs.append(
            model_df.select(run_name, "term", "coefficient").withColumns(metric_cols)
        )
    write_table(reduce(DataFrame.union, log_dfs).coalesce(1), folder, "experiment_log")
    return reduce(DataFrame.union, term_dfs)


def mllib_model_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the model in MLlib's native format, then reload it and score the test set."""
    path = join_path(resolve_output_folder(spark, output_dir), "mllib_model")
    with training_set(spark, data_dir, "row_id") as data:
        fit_pipeline(data).write().overwrite().save(path)
    scored = predict_with_pipeline(PipelineModel.load(path), data.test)
    return scored.select("row_id", LABEL, "probability", "prediction")


def saved_model(
    spark: SparkSession, data_dir: str, model_dir: str | None, output_dir: str
) -> CompletionModel:
    """Load the model from ``model_dir`` if given. Otherwise use ``output_dir``, training if needed."""
    if model_dir is None and not LogisticModel.is_saved(spark, output_dir):
        train_completion_model(spark, data_dir, output_dir)
    return load_model(spark, model_dir or output_dir)


def batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write the saved model's completion probability for every valid record, labelled or not.

    ``side`` shows which records were used for training. Without ``model_dir``, the model is loaded
    from the output folder, after being trained and saved there if it is missing.
    """
    folder = resolve_output_folder(spark, output_dir)
    model = saved_model(spark, data_dir, model_dir, folder)
    split = learners.split_from_settings(
        TrainingSettings.load(spark, model_dir or folder)
    )
    scored = model.predict(_read_records_to_score(spark, data_dir, split))
    return write_table(
        scored.select(*_SCORED_COLUMNS, "probability", "prediction"),
        folder,
        "predictions",
    )


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and report its test confusion matrix, accuracy, weighted F1 and ROC AUC.

    Test rows are unweighted; class weights are used only for fitting.
    """
    with training_set(spark, data_dir) as data:
        metrics = experiments.held_out_metrics(data, fit_logistic(data))
    return metrics.selectExpr(
        "n_rows AS n_test",
        "tp + fn AS n_completed",
        "tn",
        "fp",
        "fn",
        "tp",
        *HEADLINE_METRICS,
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the absolute value of their standardised coefficients."""
    with training_set(spark, data_dir) as data:
        return fit_logistic(data).importances(spark)


def logistic_descent_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the loss and coefficients over ten iterations of full-batch gradient descent.

    The steps are fixed, so the trace is reproducible on any cluster and can validate a new one.
    """
    with training_set(spark, data_dir) as data:
        return descent_trace(data)


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted random forest and score the test set.

    Trees can capture thresholds and interactions that the logistic model cannot express.
    """
    return _predict_test_rows(spark, data_dir, fit_forest)


def boosted_trees_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-weighted gradient-boosted trees and score the test set."""
    return _predict_test_rows(spark, data_dir, fit_boosted_trees)


def load_or_train_tree_models(
    spark: SparkSession, data_dir: str, model_dir: str | None, output_dir: str
) -> dict[str, TreeModel]:
    """Load both tree models from subfolders of ``model_dir``, which defaults to ``output_dir``.

    Without ``model_dir``, any missing model is trained and saved first.
    """
    folders = {name: join_path(model_dir or output_dir, name) for name in FIT_BY_NAME}
    missing = [name for name in folders if not TreeModel.is_saved(spark, folders[name])]
    if missing and model_dir is None:
        with training_set(spark, data_dir, "row_id") as data:
            fitted = run_in_parallel(
                spark, lambda name: FIT_BY_NAME[name](data, "row_id"), missing
            )
        for name, model in zip(missing, fitted):
            model.save(spark, folders[name])
    return {name: TreeModel.load(spark, folder) for name, folder in folders.items()}


def tree_model_deployment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write both saved tree models' completion probabilities for every valid record.

    The models are stored in the ``random_forest`` and ``boosted_trees`` subfolders, either of which
    can be the ``model_dir`` of a scoring or evaluation job. Without ``model_dir``, they are loaded
    from the output folder, after being trained and saved there if they are missing.
    """
    folder = resolve_output_folder(spark, output_dir)
    records = _read_records_to_score(spark, data_dir, SPLIT)
    for name, model in load_or_train_tree_models(
        spark, data_dir, model_dir, folder
    ).items():
        records = model.with_probability(records, name)
    scored = records.unpivot(
        list(_SCORED_COLUMNS), list(FIT_BY_NAME), "model_name", "probability"
    ).select(
        "model_name",
        *_SCORED_COLUMNS,
        "probability",
        predict_label(col("probability")).alias("prediction"),
    )
    return write_table(scored, folder, "tree_predictions")


def tree_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the features of both saved tree models by split gain.

    The models are loaded or trained as in ``tree_model_deployment``.
    """
    models = load_or_train_tree_models(
        spark, data_dir, model_dir, resolve_output_folder(spark, output_dir)
    )
    importance_dfs = (
        model.importances(spark).select(lit(name).alias("model_name"), "*")
        for name, model in models.items()
    )
    return reduce(DataFrame.union, importance_dfs)


def cohort_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest by quarter, training on records that had ended and testing on new enrolments.

    A random split leaks future data into training, so this is a better estimate of production
    performance. Records without a start date are excluded. A quarter's metrics are null if either
    class has fewer than ten earlier records.
    """
    dated_records = learners.read_features(spark, data_dir).filter(
        col("start_dt").isNotNull()
    )
    train_df = dated_records.withColumn("side", lit(TRAIN))
    backtest_cols = ("row_id", "start_dt", "last_dt")
    with prepared(
        train_df, LABEL, FEATURES, LEAKAGE_COLUMNS, keep=backtest_cols
    ) as data:
        return quarterly_backtest(data, *backtest_cols)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression, random forest and boosted trees to an always-dropout baseline.

    All models use the same split. ``is_best`` marks the highest ROC AUC on the test set.
    """
    with training_set(spark, data_dir, "row_id") as data:
        return experiments.compare_families(data, key="row_id")


def tune_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the penalty by three-fold cross-validation, then refit and evaluate the best model.

    Returns one row per candidate. The test set is held out from tuning and used only for the best.
    """
    with training_set(spark, data_dir, "bucket") as data:
        return experiments.tune_penalty(data)


def weighting_vs_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class weighting with undersampling, oversampling and no balancing.

    Balancing mostly shifts the decision threshold, so compare ``recall_completed`` as well.
    """
    with training_set(spark, data_dir, "row_id") as data:
        return experiments.compare_balancing(data, key="row_id")


def leakage_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each leakage column inflates the test metrics. No models are saved."""
    split_df = SPLIT(learners.read_features(spark, data_dir))
    with prepared(split_df, LABEL, FEATURES + LEAKAGE_COLUMNS, barred=()) as data:
        return experiments.compare_added_features(data, suspects=LEAKAGE_COLUMNS)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in test metrics when each feature is removed.

    Coefficients can obscure this when features are correlated.
    """
    with training_set(spark, data_dir) as data:
        return experiments.ablate_features(data)


def per_course_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set with per-course models, falling back to the overall model.

    A course needs at least ten training rows per class to get its own model. All models are saved
    to the output folder.
    """
    folder = resolve_output_folder(spark, output_dir)
    with training_set(spark, data_dir, "row_id", "course_id") as data:
        overall_model = fit_logistic(data)
        fitted = fit_per_group(data, "course_id", "row_id", overall_model)
        course_models = write_table(fitted, folder, "course_models")
    overall_model.save(spark, folder)
    if n_unconverged := course_models.filter(~col("converged")).count():
        message = f"{n_unconverged} course model(s) did not converge; see the table course_models"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    model_used = (
        when(col("has_own_model"), "course").otherwise("overall").alias("model_used")
    )
    scored = predict_per_group(
        data.test, course_models, "course_id", "row_id", overall_model
    )
    return scored.select(
        "row_id", "course_id", LABEL, model_used, "probability", "prediction"
    )


def early_completion_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Predict completion from the first ``days`` days of events, to allow early intervention.

    The log may cover too few learners to include both classes, in which case predictions are null.
    """
    records = learners.read_features(spark, data_dir).filter(is_binary(LABEL))
    early_activity = with_early_activity(
        records.select("row_id", *ENROLMENT_KEY, LABEL, "start_dt"),
        read_table(spark, data_dir, "activity_events"),
        days,
    )
    log_features = {f"log_{name}": name for name in COUNTERS}
    features = SPLIT(add_features(early_activity, FeatureRules(logs=log_features)))
    data = prepare_training_set(
        write_table(features, output_dir, "early_features"),
        LABEL,
        list(log_features),
        LEAKAGE_COLUMNS,
    )
    probability = (
        fit_logistic(data).probability() if data.train_counts.has_both else lit(None)
    )
    return data.test.select(
        "row_id",
        LABEL,
        col("nevents").alias("n_early_events"),
        probability.cast("double").alias("probability"),
    ).withColumn("prediction", predict_label(col("probability")))


def _predict_test_rows(
    spark: SparkSession, data_dir: str, fit: Callable[[TrainingSet, str], TreeModel]
) -> DataFrame:
    with training_set(spark, data_dir, "row_id") as data:
        scored = fit(data, "row_id").predict(data.test)
    return scored.select("row_id", LABEL, "probability", "prediction")


def _read_records_to_score(
    spark: SparkSession, data_dir: str, split: HashSplit
) -> DataFrame:
    side = when(is_binary(LABEL), col("side")).otherwise("unlabelled")
    return split(learners.read_scorable(spark, data_dir)).withColumn("side", side)
