"""Streaming jobs that score enrolment updates and monitor model performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from finishline import learners
from finishline.functions.scores import accuracy, confusion_counts, predict_label
from finishline.models.saved import CompletionModel, load_model
from finishline.plans.modelling import saved_model
from finishline.sources.folders import resolve_output_folder
from finishline.sources.schemas import ENROLMENT_KEY
from finishline.sources.tables import stream_table
from finishline.streaming.job import StreamJob, append_to, upsert_into
from finishline.streaming.redelivery import deduplicate_stream

UPDATE_COLUMNS = ("update_id", *ENROLMENT_KEY, "changed_at")


def scoring_job(
    updates: DataFrame, model: CompletionModel, output_dir: str
) -> StreamJob:
    """Build a job that appends one prediction per scorable update, labelled or not."""
    scored_df = model.predict(learners.prepare_scorable_records(updates))
    predictions_df = scored_df.select(*UPDATE_COLUMNS, "probability", "prediction")
    return append_to(
        deduplicate_stream(predictions_df, ["update_id"]),
        output_dir,
        "update_predictions",
    )


def score_monitor_job(
    updates: DataFrame, output_dir: str, model: CompletionModel | None = None
) -> StreamJob:
    """Build a job that tracks mean score, confusion matrix counts and accuracy per change date."""
    score = col("score")
    label = col(learners.LABEL)
    valid_df = updates.filter(col("changed_at").isNotNull())
    # Sum as decimals so floating-point rounding does not depend on batch boundaries.
    score_sum = F.sum(score.cast("decimal(10,9)")).cast("double")
    scored_df = learners.score_records(valid_df, model).select(
        "update_id", col("changed_at").cast("date").alias("change_date"), label, score
    )
    daily_metrics_df = (
        deduplicate_stream(scored_df, ["update_id"])
        .groupBy("change_date")
        .agg(
            count("*").alias("n_scored"),
            (score_sum / count("*")).alias("mean_score"),
            *confusion_counts(label, predict_label(score)),
        )
        .withColumn("accuracy", accuracy())
    )
    return upsert_into(daily_metrics_df, ["change_date"], output_dir, "daily_scores")


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming updates with the saved completion model.

    If ``model_dir`` is omitted, the model is loaded from the output folder, or trained and saved
    there if missing. The stream never updates the model.
    """
    folder = resolve_output_folder(spark, output_dir)
    model = saved_model(spark, data_dir, model_dir, folder)
    return scoring_job(
        stream_table(spark, data_dir, "learner_updates"), model, folder
    ).catch_up()


def stream_score_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Track a model's mean score and accuracy per day as updates stream in.

    Uses the model in ``model_dir`` if given, otherwise the scorecard. The mean score needs no
    labels, so it can reveal drift earlier than accuracy.
    """
    updates = stream_table(spark, data_dir, "learner_updates")
    model = load_model(spark, model_dir) if model_dir else None
    return score_monitor_job(
        updates, resolve_output_folder(spark, output_dir), model
    ).catch_up()
