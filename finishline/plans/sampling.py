"""Jobs that weight, split, sample and rebalance the cleaned records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from finishline import learners
from finishline.functions.scores import is_binary
from finishline.learners import FEATURES, LABEL, SPLIT
from finishline.operators import balancing
from finishline.operators.features import all_finite
from finishline.operators.splitting import TRAIN, StratifiedSplit, hash_sample
from finishline.runtime import cached


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and inverse-frequency weight of each outcome class.

    Completions are rare, so an unweighted model does best by predicting almost none.
    """
    return balancing.class_weight_table(learners.read_cleaned(spark, data_dir), LABEL)


def weighted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned record with its balanced class weight.

    Each class accounts for half of the total weight. Non-binary labels get the dropout weight.
    """
    labels_df = learners.read_cleaned(spark, data_dir).select("row_id", LABEL)
    return balancing.with_class_weights(labels_df, LABEL)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic 80/20 train/test split by hashing ``row_id``.

    Assignments stay stable when the table grows or its files are rewritten.
    """
    return SPLIT(learners.read_cleaned(spark, data_dir).select("row_id", LABEL))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an exact 80/20 split stratified by label, so both sets include the minority class.

    The split is deterministic for the same input, but adding rows can reassign a few existing ones.
    """
    cleaned_df = learners.read_cleaned(spark, data_dir).select(
        "row_id", "course_id", LABEL
    )
    return cleaned_df.transform(StratifiedSplit("row_id", strata=[LABEL]))


def record_sample(spark: SparkSession, data_dir: str, share: float = 0.3) -> DataFrame:
    """Return a reproducible random sample of cleaned records with features, for exploration."""
    sample_df = hash_sample(learners.read_records(spark, data_dir), "row_id", share)
    return learners.engagement_features(sample_df).select(
        "row_id", "course_id", LABEL, *FEATURES
    )


def downsample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set by keeping all completions and sampling as many dropouts.

    This is the cheapest way to balance, but it discards most dropouts. Test rows are excluded.
    """
    with cached(_read_usable_train_rows(spark, data_dir)) as train_df:
        return balancing.downsample(train_df, LABEL, "row_id")


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roughly balance the training set by keeping all dropouts and duplicating completions.

    For algorithms without sample weights. Oversampling follows the split to avoid test leakage.
    """
    oversampled_df = balancing.oversample(
        _read_usable_train_rows(spark, data_dir), LABEL
    )
    return oversampled_df.select("row_id", "copy_no", "course_id", LABEL)


def _read_usable_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned_df = learners.read_cleaned(spark, data_dir)
    usable_df = cleaned_df.filter(
        is_binary(LABEL) & all_finite(learners.NON_IMPUTED_FEATURES)
    )
    return (
        SPLIT(usable_df)
        .filter(col("side") == TRAIN)
        .select("row_id", "course_id", LABEL)
    )
