"""Cleaning rules, feature definitions and shared readers for the learner export."""

from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from finishline.functions.dates import day_month_year
from finishline.functions.numbers import is_finite
from finishline.functions.scores import is_binary, linear_margin, round_score, sigmoid
from finishline.models.saved import CompletionModel, load_model
from finishline.models.settings import TrainingSettings
from finishline.models.training_set import TrainingSet, prepared
from finishline.operators.cleaning import CleaningRules, clean
from finishline.operators.features import FeatureRules, add_features, all_finite
from finishline.operators.splitting import TEST, HashSplit
from finishline.runtime import repartition_small_scan
from finishline.sources.schemas import ENROLMENT_KEY
from finishline.sources.tables import read_table

LABEL = "completed_or_not"

# Sentinel value that the export uses for an unknown video play count.
VIDEO_PLACEHOLDER = 197757

CLEANING_RULES = CleaningRules(
    label=LABEL,
    non_negative=("ndays_act", "nevents"),
    placeholders={"nplay_video": (VIDEO_PLACEHOLDER,)},
    defaults={"nplay_video": 0, "nchapters": 0, "nforum_posts": 0},
    numeric_text={"grade": 0.0},
    short_names={
        LABEL: "label",
        "ndays_act": "days",
        "nevents": "events",
        "nplay_video": "video",
        "nchapters": "chapters",
        "nforum_posts": "posts",
    },
)

ENGAGEMENT_FEATURE_RULES = FeatureRules(
    dates={"start_dt": "start_time_di", "last_dt": "last_event_di"},
    parse_date=day_month_year,
    spans={"active_span_days": ("start_dt", "last_dt")},
    rates={
        "video_per_day": ("nplay_video", "ndays_act"),
        "events_per_day": ("nevents", "ndays_act"),
    },
    logs={"log_nevents": "nevents"},
    positive_flags={"forum_active": "nforum_posts"},
    category_flags={"gender_bin": ("gender", "m")},
)

# Completion model inputs, in feature vector order.
FEATURES = (
    "viewed",
    "ndays_act",
    "nchapters",
    "nforum_posts",
    "e_value",
    "v_value",
    "active_span_days",
    "video_per_day",
    "events_per_day",
    "log_nevents",
    "forum_active",
    "gender_bin",
)

# Features that are not imputed during cleaning and may still be missing.
NON_IMPUTED_FEATURES = ("viewed", "e_value", "v_value")

# Columns that are only known after a course ends and would leak the label.
LEAKAGE_COLUMNS = ("grade", "explored", "normalized_pa")

# The measures whose distributions are compared between completers and dropouts.
ACTIVITY_MEASURES = ("ndays_act", "log_nevents", "video_per_day", "active_span_days")

FEATURE_TABLE_COLUMNS = (
    "row_id",
    *ENROLMENT_KEY,
    LABEL,
    "start_dt",
    "last_dt",
    *FEATURES,
)

SPLIT = HashSplit("row_id")

# The scorecard: a logistic model with fixed coefficients, for jobs that need no training.
SCORECARD_INTERCEPT = -7.0
SCORECARD_SLOPES = {"log_nevents": 0.9, "ndays_act": 0.04, "e_value": 4.0}


def engagement_features(records: DataFrame, need_label: bool = True) -> DataFrame:
    """Clean raw records and add all features. Supports batch and streaming DataFrames."""
    return add_features(
        clean(records, CLEANING_RULES, need_label), ENGAGEMENT_FEATURE_RULES
    )


def prepare_scorable_records(records: DataFrame) -> DataFrame:
    """Add features to raw records and keep those a trained model can score, labelled or not."""
    return engagement_features(records, need_label=False).filter(
        all_finite(NON_IMPUTED_FEATURES)
    )


def split_from_settings(settings: TrainingSettings) -> HashSplit:
    return replace(SPLIT, train_percent=settings.train_percent, seed=settings.seed)


def score_records(
    records: DataFrame, model: CompletionModel | None = None
) -> DataFrame:
    """Add the completion probability as ``score``, dropping raw records with missing inputs.

    Uses the scorecard if no model is given. Supports batch and streaming DataFrames.
    """
    if model:
        predictions_df = model.predict(prepare_scorable_records(records))
        return predictions_df.withColumn("score", round_score(col("probability")))
    valid_df = records.filter(
        CLEANING_RULES.accepts(need_label=False) & is_finite(col("e_value"))
    )
    margin = linear_margin(SCORECARD_INTERCEPT, SCORECARD_SLOPES)
    features_df = add_features(
        valid_df, FeatureRules(logs=ENGAGEMENT_FEATURE_RULES.logs)
    )
    return features_df.withColumn("score", round_score(sigmoid(margin)))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw learner export, typed but not cleaned."""
    return read_table(spark, data_dir, "learner_records")


def read_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, labelled records and impute missing values."""
    return clean(read_records(spark, data_dir), CLEANING_RULES)


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned records with all feature columns, keeping rows with missing feature values."""
    return engagement_features(
        repartition_small_scan(read_records(spark, data_dir), by="row_id")
    )


def read_scorable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records that a trained model can score; see :func:`prepare_scorable_records`."""
    return prepare_scorable_records(
        repartition_small_scan(read_records(spark, data_dir), by="row_id")
    )


def read_scored(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Read records labelled 0 or 1 and score them with the scorecard; see :func:`score_records`.

    If ``model_dir`` is given, use that saved model instead and score only its test split, since
    evaluating on training rows would overestimate performance.
    """
    labelled_df = read_records(spark, data_dir).filter(is_binary(LABEL))
    if model_dir is None:
        return score_records(labelled_df)
    split = split_from_settings(TrainingSettings.load(spark, model_dir))
    return score_records(
        split(labelled_df).filter(col("side") == TEST), load_model(spark, model_dir)
    )


def training_set(
    spark: SparkSession, data_dir: str, *keep: str
) -> AbstractContextManager[TrainingSet]:
    """Return a context manager that caches the completion model's train and test sets.

    ``keep`` lists the columns to retain in addition to the label and features.
    """
    return prepared(
        SPLIT(read_features(spark, data_dir)), LABEL, FEATURES, LEAKAGE_COLUMNS, keep
    )
