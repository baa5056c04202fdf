"""Jobs for course teams: retention, dropout risk factors, completion forecasts and feature drift."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count_if,
    date_sub,
    datediff,
    floor,
    isnull,
    lit,
    max_by,
    sqrt,
    weekday,
    when,
)

from finishline import learners
from finishline.errors import FinishlineError
from finishline.functions.scores import is_binary
from finishline.learners import FEATURES, LABEL, SPLIT, training_set
from finishline.models.logistic import LogisticModel, Penalty, fit_logistic
from finishline.operators.drift import compute_psi
from finishline.operators.outcomes import build_funnel
from finishline.operators.splitting import TEST
from finishline.plans.modelling import saved_model
from finishline.sources.folders import resolve_output_folder
from finishline.sources.schemas import ENROLMENT_KEY
from finishline.sources.tables import read_table

# The forecast sums probabilities, so avoid strong regularisation that shrinks them to their mean.
FORECAST_PENALTY = Penalty(strength=0.0001)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a retention funnel with completion rates, per course and week since starting.

    Week 0 is a learner's first seven days, and each course has a row for every week up to its last.
    Enrolments are deduplicated to their latest cleaned record; records with a null learner ID count
    individually. If that record's dates are missing, unparseable or reversed, it is excluded.
    """
    span_days = datediff("last_dt", "start_dt")
    records = learners.read_features(spark, data_dir).select(
        "row_id",
        *ENROLMENT_KEY,
        when(isnull("learner_id"), col("row_id")).alias("anonymous"),
        floor(span_days / 7).cast("int").alias("week_no"),
        LABEL,
    )
    latest_records = records.groupBy(*ENROLMENT_KEY, "anonymous").agg(
        *(max_by(name, "row_id").alias(name) for name in ("week_no", LABEL))
    )
    return build_funnel(
        latest_records.filter(col("week_no") >= 0), LABEL, ["course_id"], step="week_no"
    )


def risk_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Find the feature that most lowers each unlabelled record's completion probability.

    ``log_odds`` is that feature's contribution relative to an average learner. Both ``log_odds``
    and ``reason`` are null if no feature has a negative contribution.
    """
    model = saved_model(
        spark, data_dir, model_dir, resolve_output_folder(spark, output_dir)
    )
    if not isinstance(model, LogisticModel):
        raise FinishlineError(
            f"reasons need a logistic model, but {model_dir} holds trees"
        )
    unlabelled = learners.prepare_scorable_records(
        learners.read_records(spark, data_dir).filter(isnull(LABEL))
    )
    min_contribution = col("weakest")
    return (
        model.predict(unlabelled)
        .withColumn("weakest", array_min(model.contributions()))
        .withColumn("weakest", when(min_contribution["log_odds"] < 0, min_contribution))
        .withColumns(
            {
                "reason": min_contribution["feature"],
                "log_odds": min_contribution["log_odds"],
            }
        )
        .select("row_id", *ENROLMENT_KEY, "probability", "reason", "log_odds")
    )


def completion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast completions per course for the scorable, unlabelled records.

    Class weights inflate the probabilities, so this model is fitted without them. Expected and
    actual completions on the test set are included to show how reliable the forecast is.
    """
    with training_set(spark, data_dir) as data:
        unweighted = replace(data, rows=data.rows.withColumn("class_weight", lit(1.0)))
        model = fit_logistic(unweighted, FORECAST_PENALTY)
    is_unlabelled = isnull(LABEL)
    is_test = is_binary(LABEL) & (col("side") == TEST)
    probability = col("probability")
    unlabelled_prob, test_prob = (
        when(condition, probability).otherwise(0.0)
        for condition in (is_unlabelled, is_test)
    )
    scored = model.predict(
        SPLIT(learners.read_scorable(spark, data_dir)).filter(is_unlabelled | is_test)
    )
    return scored.groupBy("course_id").agg(
        count_if(is_unlabelled).alias("n_open"),
        F.sum(unlabelled_prob).alias("expected_completions"),
        sqrt(F.sum(unlabelled_prob * (1 - unlabelled_prob))).alias("completions_std"),
        count_if(is_test).alias("n_test"),
        F.sum(test_prob).alias("test_expected"),
        count_if(col(LABEL) == 1).alias("test_completed"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly feature drift (PSI) of updates against the records, to guide retraining.

    Both datasets get the same cleaning, regardless of label. Updates are grouped by arrival week,
    starting on Monday.
    """
    records = learners.engagement_features(
        learners.read_records(spark, data_dir), need_label=False
    )
    updates = learners.engagement_features(
        read_table(spark, data_dir, "learner_updates"), need_label=False
    )
    received_date = col("received_at").cast("date")
    week_start = date_sub(received_date, weekday(received_date)).alias("week_start")
    distinct_updates = updates.select("update_id", week_start, *FEATURES).distinct()
    return compute_psi(records, distinct_updates, ["week_start"], FEATURES)
