"""Tests on small datasets with hand-calculated expected results."""

import hashlib
import math
from datetime import date, datetime

import pytest

from finishline.learners import LABEL
from finishline.operators import correlation, curves, distributions, evaluation
from finishline.operators.drift import compute_psi
from finishline.plans import events, outlook, reports, sampling, scorecard
from finishline.runtime import create_small_dataframe
from tests.awkward import event, record, write_tables
from tests.comparing import assert_same_rows


@pytest.fixture
def scored(spark):
    def create_scored_df(*pairs: tuple[float, int]):
        rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
        return create_small_dataframe(
            spark, rows, f"row_id long, score double, {LABEL} int"
        )

    return create_scored_df


@pytest.fixture
def records_dir(tmp_path):
    return lambda rows: write_tables(tmp_path, {"learner_records": rows})


def test_roc_curve_drops_only_points_between_equal_steps(scored):
    scored_df = scored(
        (0.9, 1), (0.8, 1), (0.7, 1), (0.6, 0), (0.6, 0), (0.5, 0), (0.4, 0)
    )
    points = (
        curves.roc_points(scored_df, LABEL).select("threshold", "fp", "tp").collect()
    )
    assert_same_rows(
        points, [(None, 0, 0), (0.9, 0, 1), (0.7, 0, 3), (0.6, 2, 3), (0.4, 4, 3)]
    )


def test_precision_recall_curve_groups_tied_scores(scored):
    scored_df = scored((0.9, 0), (0.8, 1), (0.5, 1), (0.5, 1), (0.5, 0), (0.1, 0))
    avg_precision = (1 / 2 + 3 / 5 + 3 / 5) / 3
    expected = [
        (0.8, 1, 1, 1 / 2, 1 / 3, avg_precision),
        (0.5, 3, 2, 3 / 5, 1.0, avg_precision),
    ]
    assert_same_rows(
        curves.precision_recall_points(scored_df, LABEL).collect(), expected
    )


def test_threshold_sweep_breaks_ties_by_lowest_threshold(scored):
    sweep = curves.sweep_thresholds(scored((0.29, 0), (0.57, 1)), LABEL).collect()
    assert [row.threshold_pct for row in sweep if row.is_best] == [29]
    assert sorted(row.threshold_pct for row in sweep if row.f1 == 1) == list(
        range(29, 57)
    )


def test_deciles_with_fewer_than_ten_rows(scored):
    scored_df = scored((0.5, 0), (0.5, 1), (0.9, 1), (0.1, 0))
    bands_df = curves.compute_score_bands(scored_df, LABEL, "row_id").select(
        "band", "cumulative_gain", "lift"
    )
    assert_same_rows(
        bands_df.collect(), [(1, 0.5, 2.0), (3, 0.5, 0.0), (6, 1.0, 2.0), (8, 1.0, 0.0)]
    )


def test_histogram_assigns_inner_edge_values_to_upper_bin(scored):
    scored_df = scored((0.0, 0), (0.3, 0), (0.29, 0), (4.0, 0), (7.0, 1))
    bins_df = distributions.compute_class_histograms(
        scored_df, LABEL, ["score"]
    ).filter("n_rows > 0")
    expected = [(0, n, n / 10, 2.5) for n in (0, 2, 3, 39)] + [(1, 20, 7.0, 40.0)]
    assert_same_rows(
        bins_df.select(LABEL, "bin_no", "bin_low", "density").collect(), expected
    )


def test_courses_with_equal_rates_share_a_rank(spark, records_dir):
    labels = {"a": [1, 0], "b": [1, 1, 0, 0], "c": [0], None: [1], "odd": [2]}
    rows = [
        record(course_id=c, completed_or_not=label)
        for c in labels
        for label in labels[c]
    ]
    pivot_df = reports.course_pivot(spark, records_dir(rows)).select(
        "course_id", "rate_rank"
    )
    assert dict(pivot_df.collect()) == {None: 1, "a": 2, "b": 2, "c": 4, "odd": None}


def test_ingestion_peak_breaks_ties_by_earliest_window(spark, tmp_path):
    timestamps = [
        datetime(2024, 3, 4, 9, m, s)
        for m, s in [(0, 59), (1, 5), (1, 5), (3, 0), (3, 0)]
    ]
    data_dir = write_tables(
        tmp_path, {"activity_events": [*map(event, range(5), timestamps)]}
    )
    expected = [
        ("web", 1, timestamps[1], 2, 5 / 122, 2 * 122 / 5),
        ("web", 60, datetime(2024, 3, 4, 9, 1), 2, 5 / 4, 8 / 5),
        ("web", 3600, datetime(2024, 3, 4, 9), 5, 5.0, 1.0),
    ]
    assert_same_rows(events.ingestion_peak(spark, data_dir).collect(), expected)


def test_at_risk_learners_uses_only_latest_record(spark, records_dir):
    rows = [
        record(1, learner_id=1, e_value=0.0),
        record(2, learner_id=1, completed_or_not=1),
        record(3, learner_id=2, e_value=0.0),
        record(4, learner_id=2, e_value=0.9, completed_or_not=None),
        record(6, learner_id=3),
        record(5, learner_id=4),
        record(7, learner_id=5, viewed=0),
    ]
    at_risk_df = scorecard.at_risk_learners(spark, records_dir(rows)).select(
        "risk_rank", "row_id"
    )
    assert dict(at_risk_df.collect()) == {1: 5, 2: 6, 3: 4}


def test_split_bucket_uses_md5_of_seed_and_row_id(spark, records_dir):
    row_ids = [-3, 0, 1, 2**62, *range(10, 40)]
    split_df = sampling.train_test_split(spark, records_dir([*map(record, row_ids)]))
    buckets = {
        n: int(hashlib.md5(b"42:%d" % n).hexdigest()[:8], 16) % 100 for n in row_ids
    }
    expected = [
        (n, bucket, "train" if bucket < 80 else "test") for n, bucket in buckets.items()
    ]
    assert_same_rows(split_df.select("row_id", "bucket", "side").collect(), expected)


def test_retention_fills_missing_weeks_and_deduplicates_enrolments(spark, records_dir):
    rows = [
        record(1, learner_id=1, last_event_di="9/3/24"),
        record(2, learner_id=1, last_event_di="22/3/24", completed_or_not=1),
        record(3, learner_id=None, last_event_di="7/3/24"),
        record(4, learner_id=None, last_event_di="1/3/24"),
        record(5, learner_id=2, last_event_di="1/2/24"),
    ]
    expected = [("course", 0, 2, 3, 1.0, 1 / 3)]
    expected += [("course", week, int(week == 3), 1, 1 / 3, 1.0) for week in (1, 2, 3)]
    assert_same_rows(
        outlook.weekly_retention(spark, records_dir(rows)).collect(), expected
    )


def test_psi_detects_binary_feature_drift_in_both_directions(spark):
    schema = "week date, ones int, zeros int, steady int"
    week = date(2025, 1, 6)
    baseline_df = create_small_dataframe(
        spark, [(week, 1, 0, 1)] * 95 + [(week, 0, 1, 0)] * 5, schema
    )
    current_df = create_small_dataframe(
        spark, [(week, 0, 1, 1)] * 19 + [(week, 0, 1, 0)], schema
    )
    psi_df = compute_psi(baseline_df, current_df, ["week"], ["ones", "zeros", "steady"])
    flipped_psi = 0.95 * math.log(1 / 0.05) + (0.95 - 1e-4) * math.log(0.95 / 1e-4)
    expected = {"ones": flipped_psi, "zeros": flipped_psi, "steady": 0}
    assert dict(psi_df.select("feature", "psi").collect()) == pytest.approx(expected)


@pytest.mark.parametrize("huge", [1e200, 1.7e308])
def test_statistics_do_not_overflow_on_extreme_outlier(scored, huge):
    scored_df = scored((huge, 1), (0.5, 1), (0.25, 0), (0.5, 0)).repartition(2)
    # The other scores are negligible relative to the outlier, so this is the
    # correlation of [1, 0, 0, 0] with [1, 1, 0, 0].
    expected = pytest.approx(1 / math.sqrt(3))
    correlations_df = correlation.compute_pairwise_correlations(
        scored_df, ["score", LABEL]
    )
    assert correlations_df.filter("column_a < column_b").first().correlation == expected
    assert (
        correlation.compute_label_correlations(scored_df, LABEL, ["score"], [])
        .first()
        .correlation
        == expected
    )
    assert (
        correlation.compute_univariate_metrics(scored_df, LABEL, ["score"])
        .first()
        .correlation
        == expected
    )
    summary = (
        distributions.compute_class_summaries(scored_df, LABEL, ["score"])
        .filter(f"{LABEL} = 1")
        .first()
    )
    assert (summary.mean_value, summary.std_value) == pytest.approx(
        (huge / 2, huge / math.sqrt(2))
    )


def test_subtotals_count_distinct_learners_and_preserve_null_groups(spark, records_dir):
    columns = ("learner_id", "course_id", "motivation_label", "completed_or_not")
    enrolments = [
        *[(1, "a", "fun", 0)] * 2,
        (1, "a", None, 1),
        (1, None, "fun", 1),
        (2, "a", None, 2),
        (None, None, None, 0),
    ]
    records = [record(n, **dict(zip(columns, row))) for n, row in enumerate(enrolments)]
    assert_same_rows(
        reports.course_motivation_totals(spark, records_dir(records)).collect(),
        [
            ("course_motivation", "a", "fun", 2, 2, 0, 1, 0.0),
            ("course_motivation", "a", None, 2, 0, 1, 2, 1.0),
            ("course_motivation", None, "fun", 1, 0, 1, 1, 1.0),
            ("course_motivation", None, None, 1, 1, 0, 0, 0.0),
            ("course", "a", None, 4, 2, 1, 2, 1 / 3),
            ("course", None, None, 2, 1, 1, 1, 0.5),
            ("motivation", None, "fun", 3, 2, 1, 1, 1 / 3),
            ("motivation", None, None, 3, 1, 1, 2, 0.5),
            ("all", None, None, 6, 3, 2, 2, 0.4),
        ],
    )


def test_segment_metrics_count_duplicates_and_separate_nulls_and_dimensions(spark):
    # The second score is above the threshold but ties with the third at nine decimal places.
    rows = [
        *[("x", None, 1, 0.9)] * 2,
        ("x", "x", 1, 0.5 + 1e-12),
        *[("x", None, 0, 0.5)] * 3,
        (None, "x", 0, 0.7),
        (None, None, 2, 0.1),
        ("", None, 1, None),
    ]
    scored_df = create_small_dataframe(
        spark, rows, "a string, b string, label int, score double"
    )
    metrics_df = evaluation.compute_metrics_by_segment(scored_df, "label", ["a", "b"])
    assert_same_rows(
        metrics_df.select(
            "dimension", "segment", "tp", "fp", "fn", "tn", "roc_auc"
        ).collect(),
        [
            ("a", "x", 3, 0, 0, 3, 7.5 / 9),
            ("a", None, 0, 1, 0, 0, None),
            ("a", "", 0, 0, 0, 0, None),
            ("b", "x", 1, 1, 0, 0, 0.0),
            ("b", None, 2, 0, 0, 3, 1.0),
        ],
    )
