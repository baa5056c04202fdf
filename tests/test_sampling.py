"""Tests that samples and splits are correctly sized, uniform and independent of file layout."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from finishline.errors import FinishlineError
from finishline.learners import LABEL
from finishline.operators.balancing import downsample, oversample, with_class_weights
from finishline.operators.splitting import RandomSplit
from finishline.plans import preparation_sql, sampling
from finishline.sources.tables import read_table, write_table
from tests.brute_force import split_train_test, read_usable_rows
from tests.comparing import assert_same_rows, run_sql


def split_into_subgroups(rows: pd.DataFrame) -> list[pd.DataFrame]:
    """Return one subgroup per course, per label and per ``row_id`` decile."""
    rows = rows.sort_values("row_id")
    keys = ["course_id", LABEL, np.arange(len(rows)) * 10 // len(rows)]
    return [group for key in keys for _, group in rows.groupby(key, dropna=False)]


def test_invalid_labels_are_weighted_as_dropouts_unless_strict(spark):
    df = spark.range(4).selectExpr("id % 3 AS label")
    assert dict(with_class_weights(df, "label").collect()) == {0: 1, 1: 2, 2: 1}
    with pytest.raises(FinishlineError, match="1 row"):
        with_class_weights(df, "label", strict=True)


def test_stratified_split_proportions_are_exact(spark, any_dir):
    split = sampling.stratified_split(spark, any_dir).toPandas()
    cleaned = run_sql(any_dir, preparation_sql.CLEAN_TABLE).df()
    assert sorted(split.row_id) == sorted(cleaned.row_id)
    for _, stratum in split.groupby(LABEL):
        assert (stratum.side == "train").sum() == round(0.8 * len(stratum))


def test_stratified_split_is_uniform_across_subgroups(spark, sample_dir):
    for group in split_into_subgroups(
        sampling.stratified_split(spark, sample_dir).toPandas()
    ):
        if len(group) >= 100:
            assert (
                abs((group.side == "train").sum() - 0.8 * len(group))
                <= 2 * len(group) ** 0.5
            )


def test_record_sample_is_uniform_subset_of_feature_table(spark, filled_dir):
    sample_df = sampling.record_sample(spark, filled_dir)
    table = run_sql(filled_dir, preparation_sql.FEATURE_TABLE).select(
        *sample_df.columns
    )
    sampled_ids = {row.row_id for row in sample_df.collect()}
    assert_same_rows(
        sample_df.collect(), [row for row in table.fetchall() if row[0] in sampled_ids]
    )
    for group in split_into_subgroups(
        run_sql(filled_dir, preparation_sql.FEATURE_TABLE).df()
    ):
        if len(group) >= 100:
            assert (
                abs(group.row_id.isin(sampled_ids).sum() - 0.3 * len(group))
                <= 2.5 * len(group) ** 0.5
            )


def test_downsampling_keeps_all_completions_and_balances_classes(spark, filled_dir):
    train, _ = split_train_test(read_usable_rows(filled_dir))
    sampled = sampling.downsample_majority(spark, filled_dir).toPandas()
    assert sampled.row_id.is_unique and sampled.row_id.isin(train.index).all()
    assert sampled[LABEL].value_counts().tolist() == [train[LABEL].sum()] * 2

    dropouts = train[train[LABEL] == 0].reset_index()
    for group in split_into_subgroups(dropouts):
        expected = len(group) * train[LABEL].sum() / len(dropouts)
        if expected >= 25:
            assert (
                abs(group.row_id.isin(sampled.row_id).sum() - expected)
                <= 5 * expected**0.5
            )


@pytest.mark.parametrize(
    "job",
    [sampling.stratified_split, sampling.record_sample, sampling.downsample_majority],
)
def test_sampling_is_independent_of_row_order_and_file_layout(
    spark, awkward_dir, tmp_path, job
):
    shuffled_df = read_table(spark, awkward_dir, "learner_records").repartition(7)
    write_table(shuffled_df, str(tmp_path), "learner_records")
    assert_same_rows(
        job(spark, str(tmp_path)).collect(), job(spark, awkward_dir).collect()
    )


@pytest.mark.parametrize(
    "completed, kept, grown", [(0, 0, 10), (8, 10, 10), (3, 6, 13)]
)
def test_resampling_handles_any_class_ratio(spark, completed, kept, grown):
    df = spark.range(10).withColumn("label", (col("id") < completed).cast("int"))
    assert downsample(df, "label", "id").count() == kept
    assert oversample(df, "label").count() == grown


def test_oversampling_replicates_rare_completions_in_blocks(spark):
    df = spark.range(5003).withColumn("label", (col("id") < 2).cast("int"))
    expected = [(key, 1, copy_no) for key in (0, 1) for copy_no in range(1, 2501)]
    expected += [(key, 0, 1) for key in range(2, 5003)]
    assert_same_rows(oversample(df, "label").collect(), expected)


def test_random_split_assigns_each_row_exactly_once(spark):
    split = RandomSplit()(spark.range(2000)).toPandas()
    assert sorted(split.id) == list(range(2000))
    assert (split.side == "train").mean() == pytest.approx(0.8, abs=0.04)
