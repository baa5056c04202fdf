"""Tests that approximate results stay within their stated error bounds of the exact results."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit

from finishline.learners import ACTIVITY_MEASURES, LABEL
from finishline.operators.curves import binned_roc_points
from finishline.plans import events, quality, reports, scorecard, scorecard_sql
from finishline.plans.shared_sql import LABELLED
from finishline.sources.schemas import LEARNER_RECORDS
from tests.brute_force import pairwise_roc_auc
from tests.comparing import run_sql


def test_column_profile_is_exact_except_for_distinct_counts(spark, any_dir):
    records = run_sql(any_dir, "FROM learner_records").fetchall()
    profiles = quality.column_profile(spark, any_dir).orderBy("column_no").collect()
    for index, (profile, field) in enumerate(
        zip(profiles, LEARNER_RECORDS, strict=True)
    ):
        values = [row[index] for row in records if row[index] is not None]
        numbers = [value for value in values if not isinstance(value, str)]
        finite = list(filter(math.isfinite, numbers))
        n_nan = sum(map(math.isnan, numbers))
        assert profile[:-1] == (
            index + 1,
            field.name,
            field.dataType.simpleString(),
            len(records),
            len(records) - len(values),
            n_nan,
            sum(isinstance(value, str) and not value.strip(" ") for value in values),
            min(map(float, finite), default=None),
            max(map(float, finite), default=None),
        )
        n_distinct = len({value for value in values if value == value}) + bool(n_nan)
        assert profile.n_distinct == pytest.approx(n_distinct, rel=0.05, abs=2)


def test_approx_quantiles_have_rank_error_within_one_percent(spark, any_dir):
    list_aggs = ", ".join(f"{name} := list({name})" for name in ACTIVITY_MEASURES)
    sql = f"SELECT course_id, {LABEL}, struct_pack({list_aggs}) FROM {LABELLED} GROUP BY ALL"
    groups = {
        (course, label): values
        for course, label, values in run_sql(any_dir, sql).fetchall()
    }
    estimates = reports.activity_quantiles_approx(spark, any_dir).collect()
    assert len(estimates) == len(groups) * len(ACTIVITY_MEASURES)
    for row in estimates:
        values = np.array(groups[row.course_id, row[LABEL]][row.metric])
        assert row.n_rows == len(values)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            diffs = (values - estimate).round(12)
            assert (diffs == 0).any()
            assert (diffs < 0).mean() - 0.01 <= quantile <= (diffs <= 0).mean() + 0.01


def test_approx_active_learner_counts_are_within_five_percent(spark, any_dir):
    sql = """SELECT course_id, received_at::DATE, list(learner_id) FROM activity_events
        WHERE learner_id IS NOT NULL AND course_id IS NOT NULL GROUP BY ALL"""
    daily_ids = {
        (course, day): ids for course, day, ids in run_sql(any_dir, sql).fetchall()
    }
    estimates = events.active_learners_approx(spark, any_dir).collect()
    assert len(estimates) == len(daily_ids)
    for course, day, n_deliveries, daily_active, weekly_active in estimates:
        week_ids = set().union(
            *(daily_ids.get((course, day - timedelta(n)), []) for n in range(7))
        )
        assert n_deliveries == len(daily_ids[course, day])
        assert daily_active == pytest.approx(
            len(set(daily_ids[course, day])), rel=0.05, abs=2
        )
        assert weekly_active == pytest.approx(len(week_ids), rel=0.05, abs=2)


def assert_matches_exact_curve(curve_df, scored) -> None:
    origin, *points = curve_df.orderBy("point_no").collect()
    assert origin[:4] == (0, None, 0, 0) and points[-1][2:4] == (1, 1)
    assert len(points) == points[-1].point_no <= 1001
    assert (np.diff([point.threshold for point in points]) < 0).all()
    negatives, positives = (
        scored.score[scored[LABEL] == label].to_numpy() for label in (0, 1)
    )
    for point in points:
        rates = [
            (scores >= point.threshold).mean() for scores in (negatives, positives)
        ]
        assert [point.fpr, point.tpr] == pytest.approx(rates)
    assert origin.n_scored == len(scored)
    assert origin.roc_auc == pytest.approx(
        pairwise_roc_auc(scored[LABEL], scored.score), abs=0.002
    )


def test_binned_roc_curve_has_exact_points_and_approximate_auc(spark, filled_dir):
    scored = run_sql(filled_dir, scorecard_sql.LINEAR_SCORE).df()
    assert_matches_exact_curve(scorecard.roc_curve_binned(spark, filled_dir), scored)


def test_binned_roc_curve_handles_tightly_clustered_scores(spark):
    scored_df = spark.range(20_000).select(
        ((col("id") > 15_000) & (col("id") % 9 == 0)).cast("int").alias(LABEL),
        (greatest("id", lit(7000)) * 1e-9).alias("score"),
    )
    assert_matches_exact_curve(
        binned_roc_points(scored_df, LABEL), scored_df.toPandas()
    )
    assert binned_roc_points(scored_df.where(col(LABEL) == 0), LABEL).isEmpty()
