"""Tests that each exact job matches its reference SQL on typical, edge-case and empty tables."""

import pytest

from finishline.plans import (
    enrolments,
    enrolments_sql,
    events,
    events_sql,
    outlook,
    outlook_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    sampling,
    sampling_sql,
    scorecard,
    scorecard_sql,
)
from finishline.streaming import events as live_events
from finishline.streaming import events_sql as live_events_sql
from finishline.streaming import (
    ingest,
    ingest_sql,
    scoring,
    scoring_sql,
    updates,
    updates_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_JOB = {
    preparation.clean_table: preparation_sql.CLEAN_TABLE,
    preparation.feature_table: preparation_sql.FEATURE_TABLE,
    preparation.training_set_export: preparation_sql.TRAINING_SET,
    quality.cleaning_report: quality_sql.CLEANING_REPORT,
    quality.rejected_records: quality_sql.REJECTED_RECORDS,
    quality.repeated_enrolments: quality_sql.REPEATED_ENROLMENTS,
    quality.date_parse_audit: quality_sql.DATE_PARSE_AUDIT,
    quality.skipped_rows_report: quality_sql.SKIPPED_ROWS,
    quality.placeholder_value_scan: quality_sql.LARGEST_COUNTS,
    quality.leakage_report: quality_sql.LEAKAGE_REPORT,
    quality.csv_schema_inference: quality_sql.CSV_COLUMN_TYPES,
    quality.csv_file_audit: quality_sql.CSV_FILE_AUDIT,
    sampling.class_weights: sampling_sql.CLASS_WEIGHTS,
    sampling.weighted_rows: sampling_sql.WEIGHTED_ROWS,
    sampling.train_test_split: sampling_sql.TRAIN_TEST_SPLIT,
    sampling.oversample_minority: sampling_sql.OVERSAMPLED_ROWS,
    reports.label_distribution: reports_sql.LABEL_DISTRIBUTION,
    reports.motivation_pivot: reports_sql.MOTIVATION_PIVOT,
    reports.course_pivot: reports_sql.COURSE_PIVOT,
    reports.motivation_by_label: reports_sql.MOTIVATION_BY_LABEL,
    reports.course_by_label: reports_sql.COURSE_BY_LABEL,
    reports.course_motivation_totals: reports_sql.COURSE_MOTIVATION_TOTALS,
    reports.correlation_matrix: reports_sql.CORRELATION_MATRIX,
    reports.course_feature_correlations: reports_sql.COURSE_FEATURE_CORRELATIONS,
    reports.activity_histogram: reports_sql.ACTIVITY_HISTOGRAM,
    reports.activity_summary: reports_sql.ACTIVITY_SUMMARY,
    reports.report_tables_export: reports_sql.REPORT_TABLE_TOTALS,
    reports.keyed_word_counts: reports_sql.WORD_COUNTS,
    scorecard.linear_score: scorecard_sql.LINEAR_SCORE,
    scorecard.confusion_matrix: scorecard_sql.CONFUSION_MATRIX,
    scorecard.metrics_summary: scorecard_sql.METRICS_SUMMARY,
    scorecard.segment_metrics: scorecard_sql.SEGMENT_METRICS,
    scorecard.roc_curve: scorecard_sql.ROC_CURVE,
    scorecard.precision_recall_curve: scorecard_sql.PRECISION_RECALL_CURVE,
    scorecard.threshold_sweep: scorecard_sql.THRESHOLD_SWEEP,
    scorecard.score_deciles: scorecard_sql.SCORE_DECILES,
    scorecard.at_risk_learners: scorecard_sql.AT_RISK_LEARNERS,
    outlook.weekly_retention: outlook_sql.WEEKLY_RETENTION,
    outlook.feature_drift: outlook_sql.FEATURE_DRIFT,
    events.ingestion_rate: events_sql.INGESTION_RATE,
    events.ingestion_peak: events_sql.INGESTION_PEAK,
    events.activity_counters: events_sql.ENROLMENT_COUNTERS_AND_RATES,
    events.daily_activity_by_outcome: events_sql.DAILY_ACTIVITY_BY_OUTCOME,
    enrolments.merge_record_updates: enrolments_sql.MERGED_ENROLMENTS,
    ingest.stream_message_ingest: ingest_sql.MESSAGE_STATUSES,
    live_events.stream_ingestion_rate: live_events_sql.MINUTE_RATES,
    live_events.stream_event_windows: live_events_sql.CLOSED_HOURS,
    live_events.stream_activity_counters: live_events_sql.ENROLMENT_COUNTERS,
    updates.stream_record_upsert: updates_sql.CURRENT_ENROLMENTS,
    updates.stream_course_outcomes: updates_sql.COURSE_OUTCOMES,
    scoring.stream_score_monitor: scoring_sql.DAILY_SCORES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, any_dir, job):
    assert_matches_sql(job(spark, any_dir), any_dir, SQL_BY_JOB[job])
