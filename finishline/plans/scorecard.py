"""Scoring and evaluation jobs for an existing model.

By default, jobs apply the scorecard (a logistic model with fixed coefficients) to all labelled
records. With ``model_dir``, they apply the saved logistic or tree model to its test set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by

from finishline import learners
from finishline.functions.scores import (
    CONFUSION_COLUMNS,
    HEADLINE_METRICS,
    predict_label,
)
from finishline.learners import LABEL, read_scored
from finishline.models.saved import load_model
from finishline.operators import curves, evaluation
from finishline.operators.keyed import get_top_n_per_key, filter_not_null
from finishline.plans.modelling import saved_model
from finishline.runtime import run_in_parallel
from finishline.sources.folders import resolve_output_folder
from finishline.sources.schemas import ENROLMENT_KEY
from finishline.sources.tables import write_table

SEGMENTS = ("course_id", "motivation_label", "gender")


def _build_confusion_matrix(scored: DataFrame, label: str) -> DataFrame:
    return evaluation.confusion_table(
        evaluation.compute_confusion_counts(scored, label)
    )


def _build_metrics_summary(scored: DataFrame, label: str) -> DataFrame:
    return evaluation.metric_list(
        evaluation.compute_classification_metrics(scored, label)
    )


def _build_segment_metrics(scored: DataFrame, label: str) -> DataFrame:
    metrics_df = evaluation.compute_metrics_by_segment(scored, label, SEGMENTS)
    return metrics_df.select(
        "dimension", "segment", "n_rows", *CONFUSION_COLUMNS, *HEADLINE_METRICS
    )


def _build_score_deciles(scored: DataFrame, label: str) -> DataFrame:
    return curves.compute_score_bands(scored, label, key="row_id").withColumnRenamed(
        "band", "decile"
    )


EVALUATION_REPORTS = {
    "confusion_matrix": _build_confusion_matrix,
    "metrics_summary": _build_metrics_summary,
    "segment_metrics": _build_segment_metrics,
    "roc_curve": curves.roc_points,
    "roc_curve_binned": curves.binned_roc_points,
    "precision_recall_curve": curves.precision_recall_points,
    "threshold_sweep": curves.sweep_thresholds,
    "score_deciles": _build_score_deciles,
}


def linear_score(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the completion probability and predicted label for every valid record.

    A valid record has a binary label, non-negative counts and finite model inputs. The other
    evaluation jobs use the same rows.
    """
    prediction = predict_label(col("score")).alias("prediction")
    scored = read_scored(spark, data_dir, model_dir)
    return scored.select("row_id", *ENROLMENT_KEY, LABEL, "score", prediction)


def confusion_matrix(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the full 2x2 confusion matrix of actual and predicted labels."""
    return EVALUATION_REPORTS["confusion_matrix"](
        read_scored(spark, data_dir, model_dir), LABEL
    )


def metrics_summary(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute accuracy, weighted F1, exact ROC AUC, and per-class precision, recall and F1.

    Accuracy alone is misleading when nearly all learners drop out.
    """
    return EVALUATION_REPORTS["metrics_summary"](
        read_scored(spark, data_dir, model_dir), LABEL
    )


def segment_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute metrics per course, motivation and gender to find underperforming segments."""
    return EVALUATION_REPORTS["segment_metrics"](
        read_scored(spark, data_dir, model_dir), LABEL
    )


def roc_curve(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the exact ROC curve over all records, with a random classifier baseline.

    Returns up to one point per distinct score. For plotting, ``roc_curve_binned`` is sufficient.
    """
    return EVALUATION_REPORTS["roc_curve"](
        read_scored(spark, data_dir, model_dir), LABEL
    )


def roc_curve_binned(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute a binned ROC curve and its AUC, using about 1,000 points regardless of input size."""
    return EVALUATION_REPORTS["roc_curve_binned"](
        read_scored(spark, data_dir, model_dir), LABEL
    )


def precision_recall_curve(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the exact precision-recall curve and average precision for completions.

    Unlike the ROC curve, it shows what fraction of predicted completions are false positives.
    """
    return EVALUATION_REPORTS["precision_recall_curve"](
        read_scored(spark, data_dir, model_dir), LABEL
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate decision thresholds from 0 to 100% and flag the one with the best completion F1.

    The default threshold of 0.5 is seldom optimal for imbalanced classes.
    """
    return EVALUATION_REPORTS["threshold_sweep"](
        read_scored(spark, data_dir, model_dir), LABEL
    )


def score_deciles(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare predicted and observed completion rates by score decile, with gain and lift.

    Decile 1 has the highest scores. A gap between ``mean_score`` and ``completion_rate`` means that
    the scores in that decile are poorly calibrated.
    """
    return EVALUATION_REPORTS["score_deciles"](
        read_scored(spark, data_dir, model_dir), LABEL
    )


def at_risk_learners(
    spark: SparkSession,
    data_dir: str,
    per_course: int = 20,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the lowest-scoring started but unfinished enrolments in each course.

    Only the latest record of each enrolment is used, regardless of its train/test assignment.
    """
    records_df = filter_not_null(learners.read_records(spark, data_dir), ENROLMENT_KEY)
    unfinished_df = records_df.filter(
        (col("viewed") == 1) & (isnull(LABEL) | (col(LABEL) == 0))
    )
    scored = learners.score_records(
        unfinished_df, load_model(spark, model_dir) if model_dir else None
    )
    candidates_df = (
        scored.select(*ENROLMENT_KEY, col("row_id").alias("scored_id"), "score")
        .unionByName(
            records_df.select(*ENROLMENT_KEY, "row_id"), allowMissingColumns=True
        )
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.max("row_id").alias("row_id"),
            F.max("scored_id").alias("scored_id"),
            max_by("score", "scored_id").alias("score"),
        )
        .filter(col("scored_id") == col("row_id"))
    )
    at_risk_df = get_top_n_per_key(
        candidates_df, ["course_id"], ["score", "row_id"], per_course
    )
    return at_risk_df.selectExpr(
        "course_id", "rank AS risk_rank", "learner_id", "row_id", "score"
    )


def saved_model_assessment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write all evaluation reports for a saved model and return its annotated test rows.

    The test set is scored once. Each row gets its confusion matrix ``cell``, ROC point and decile,
    so that any metric can be traced back to individual learners. Without ``model_dir``, the model
    is loaded from the output folder, or trained and saved there first if it is missing.
    """
    folder = resolve_output_folder(spark, output_dir)
    saved_model(spark, data_dir, model_dir, folder)
    model_dir = model_dir or folder
    scored = read_scored(spark, data_dir, model_dir).select(
        "row_id", LABEL, "score", *SEGMENTS
    )
    scored = write_table(scored, folder, "test_scores")
    write_table(
        at_risk_learners(spark, data_dir, model_dir=model_dir),
        folder,
        "at_risk_learners",
    )

    def write_report(name: str) -> DataFrame:
        return write_table(EVALUATION_REPORTS[name](scored, LABEL), folder, name)

    tables = dict(
        zip(
            EVALUATION_REPORTS, run_in_parallel(spark, write_report, EVALUATION_REPORTS)
        )
    )
    roc_auc_df = (
        tables["metrics_summary"]
        .filter(col("metric") == "roc_auc")
        .select("metric_value")
    )
    avg_precision_df = tables["precision_recall_curve"].agg(F.max("average_precision"))
    annotated_df = curves.with_evaluation_columns(
        scored.drop(*SEGMENTS), LABEL, key="row_id"
    )
    return annotated_df.withColumnRenamed("band", "decile").withColumns(
        {"roc_auc": roc_auc_df.scalar(), "average_precision": avg_precision_df.scalar()}
    )
