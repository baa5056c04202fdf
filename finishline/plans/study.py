"""End-to-end completion study: CSV ingestion, model training, evaluation and reporting."""

import logging
import operator
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from finishline.errors import FinishlineError
from finishline.functions.scores import HEADLINE_METRICS
from finishline.learners import (
    LEAKAGE_COLUMNS,
    CLEANING_RULES,
    FEATURES,
    LABEL,
    SPLIT,
    engagement_features,
)
from finishline.models.experiments import held_out_metrics
from finishline.models.logistic import MODEL_TABLE
from finishline.models.settings import TrainingSettings
from finishline.models.training_set import TrainingSet, prepare_training_set
from finishline.operators import evaluation
from finishline.operators.balancing import class_weight_table
from finishline.operators.cleaning import compute_cleaning_counts
from finishline.operators.curves import binned_roc_points, roc_points
from finishline.operators.profiling import profile_columns
from finishline.operators.splitting import RandomSplit, StratifiedSplit
from finishline.plans.preparation import csv_ingest
from finishline.plans.reports import REPORT_COLUMNS, REPORT_TABLES
from finishline.runtime import cached, materialise, run_in_parallel, require_columns
from finishline.sources.folders import resolve_output_folder
from finishline.sources.tables import write_table

log = logging.getLogger(__name__)

SPLITS = {
    "hash": SPLIT,
    "stratified": StratifiedSplit("row_id", [LABEL]),
    "random": RandomSplit(),
}


def completion_study(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    by_header: bool = False,
    split: str = "hash",
    strict_header: bool = False,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Run the study on the CSV files under ``csv_path`` and return its one-row summary.

    The files are parsed once, by ``csv_ingest``, and all later steps read the ingested table.
    The model and report tables from a previous run are overwritten, unless there is no usable
    training data. ``split`` must be ``hash``, ``stratified`` or ``random``.
    """
    if split not in SPLITS:
        raise FinishlineError(
            f"unknown split {split!r}; choose from {', '.join(SPLITS)}"
        )
    folder = resolve_output_folder(spark, output_dir)
    ingested_df = csv_ingest(spark, csv_path, folder, by_header, strict_header)
    records_df = ingested_df.drop("file_name", "malformed")
    log.info("schema of the loaded records:\n%s", records_df.schema.treeString())

    cleaning_counts_df = materialise(
        compute_cleaning_counts(records_df, CLEANING_RULES)
    )
    n_loaded, n_clean = cleaning_counts_df.select("n_raw", "n_kept").first()
    log.info("loaded %d records, of which cleaning kept %d", n_loaded, n_clean)

    splitter = replace(
        SPLITS[split], train_percent=settings.train_percent, seed=settings.seed
    )
    split_df = splitter(engagement_features(records_df))
    require_columns(split_df, REPORT_COLUMNS, "the study")
    with cached(split_df.select("side", *REPORT_COLUMNS)) as features_df:
        data = prepare_training_set(features_df, LABEL, FEATURES, LEAKAGE_COLUMNS)
        data.require_both_classes()
        report_builders = {
            **{
                name: partial(table.build, features_df)
                for name, table in REPORT_TABLES.items()
            },
            "column_profile": partial(profile_columns, records_df),
            "class_weights": partial(class_weight_table, features_df, LABEL),
            "cleaning_report": lambda: cleaning_counts_df,
        }
        training_task = partial(_train_and_evaluate_model, data, settings, folder)
        reporting_task = partial(_write_tables, spark, report_builders, folder)
        model_summary_df, _ = run_in_parallel(
            spark, operator.call, [training_task, reporting_task]
        )

    weight_dropout, weight_completed = data.weighed_counts.weights
    summary_df = model_summary_df.select(
        lit(n_loaded).cast("bigint").alias("n_loaded"),
        lit(n_clean).cast("bigint").alias("n_clean"),
        weight_dropout.alias("weight_dropout"),
        weight_completed.alias("weight_completed"),
        "*",
    )
    return write_table(summary_df, folder, "study_summary")


def _train_and_evaluate_model(
    data: TrainingSet, settings: TrainingSettings, folder: str
) -> DataFrame:
    """Train and evaluate the model, save it with its reports, and return its summary metrics."""
    spark = data.rows.sparkSession
    model = settings.fit(data)
    metrics_df = held_out_metrics(data, model)
    scored = data.test.withColumn("score", model.probability())
    tables = {
        "roc_curve": partial(roc_points, scored, LABEL),
        "roc_curve_binned": partial(binned_roc_points, scored, LABEL),
        "confusion_matrix": partial(evaluation.confusion_table, metrics_df),
        "metrics_summary": partial(evaluation.metric_list, metrics_df),
        "feature_importance": lambda: model.importances(spark).coalesce(1),
        MODEL_TABLE: lambda: model.terms(spark).coalesce(1),
    }
    _write_tables(spark, tables, folder)
    settings.save(spark, folder)
    return metrics_df.select(
        lit(model.n_train).cast("bigint").alias("n_train"),
        col("n_rows").alias("n_test"),
        *HEADLINE_METRICS,
        lit(model.ranked_features()[0]).alias("top_feature"),
    )


def _write_tables(
    spark: SparkSession, tables: Mapping[str, Callable[[], DataFrame]], folder: str
) -> None:
    run_in_parallel(
        spark, lambda name: write_table(tables[name](), folder, name), tables
    )
