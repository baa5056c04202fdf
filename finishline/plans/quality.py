"""Data quality jobs that surface problems before the data is analysed."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from finishline import learners
from finishline.learners import LEAKAGE_COLUMNS, CLEANING_RULES, FEATURES, LABEL, SPLIT
from finishline.operators import cleaning, csv_audit, profiling
from finishline.operators.correlation import compute_univariate_metrics
from finishline.operators.keyed import filter_not_null
from finishline.runtime import rebalance_scan
from finishline.sources.csv_export import read_export_lines, parse_record_fields
from finishline.sources.folders import resolve_output_folder
from finishline.sources.schemas import ENROLMENT_KEY, LEARNER_RECORDS
from finishline.sources.tables import write_table

log = logging.getLogger(__name__)

COUNT_COLUMNS = ("ndays_act", "nevents", "nplay_video", "nchapters", "nforum_posts")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's type, missing values, range and approximate distinct count.

    Run this first on a new export to catch type changes or unexpectedly empty columns.
    """
    return profiling.profile_columns(learners.read_records(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows before and after cleaning, and how many each rule drops or repairs.

    A dropped row may violate several rules, so only ``n_dropped`` and ``n_kept`` sum to the total.
    """
    return cleaning.compute_cleaning_counts(
        learners.read_records(spark, data_dir), CLEANING_RULES
    )


def rejected_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the records that cleaning drops, along with their rejection reasons.

    The written table keeps all columns so that the records can be fixed at the source. The returned
    DataFrame shows the columns that the rules check.
    """
    rejected = cleaning.get_rejected_rows(
        learners.read_records(spark, data_dir), CLEANING_RULES
    )
    stored = write_table(rejected, output_dir, "rejected_records")
    return stored.select(
        "row_id", *ENROLMENT_KEY, LABEL, *CLEANING_RULES.non_negative, "reasons"
    )


def repeated_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrolments with duplicate records, and report whether those records conflict.

    The export should have one record per learner and course. Cleaning does not deduplicate, so
    duplicates carry extra weight in training and can appear in both the training and test sets.
    """
    records = filter_not_null(learners.read_records(spark, data_dir), ENROLMENT_KEY)
    return profiling.find_duplicate_keys(records, ENROLMENT_KEY, "row_id", LABEL)


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparseable or reversed dates that distort the activity span, per course.

    These dates raise no error. They silently make the span 0 or negative.
    """
    return profiling.count_date_issues(
        learners.read_cleaned(spark, data_dir),
        by=["course_id"],
        start="start_time_di",
        last="last_event_di",
        parse=learners.ENGAGEMENT_FEATURE_RULES.parse_date,
    )


def skipped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned rows that the model skips due to missing features, per split and label.

    These rows still count towards the class weights, so uneven exclusions skew the class balance.
    """
    split_df = SPLIT(learners.read_cleaned(spark, data_dir))
    return profiling.count_incomplete_rows(
        split_df, ["side", LABEL], learners.NON_IMPUTED_FEATURES
    )


def placeholder_value_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten largest values of each raw count column to expose sentinels and outliers."""
    records = learners.read_records(spark, data_dir)
    largest_values = profiling.find_largest_values(
        records, COUNT_COLUMNS, group="course_id"
    )
    return largest_values.withColumnRenamed("n_groups", "n_courses")


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each feature and leakage column predicts the label on its own.

    A ROC AUC near 0 or 1 suggests that the column is populated after the outcome is known.
    """
    metrics = compute_univariate_metrics(
        learners.read_features(spark, data_dir), LABEL, FEATURES + LEAKAGE_COLUMNS
    )
    is_leakage_column = col("column_name").isin(*LEAKAGE_COLUMNS).alias("denied")
    return metrics.select(
        "column_name", is_leakage_column, "n_rows", "correlation", "roc_auc"
    )


def csv_schema_inference(spark: SparkSession, csv_path: str) -> DataFrame:
    """Infer each CSV column's type, and count the values that force a numeric column to string.

    Reads CSV files or a folder's ``export_lines`` table. A single non-numeric value makes
    ``inferSchema`` fall back to string, which is why the other jobs use an explicit schema.
    """
    records = parse_record_fields(
        rebalance_scan(read_export_lines(spark, csv_path).select("line_text"))
    )
    return csv_audit.infer_types(records, LEARNER_RECORDS.names)


def csv_file_audit(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Count blank, header, malformed and duplicate lines per file, and quarantine malformed lines.

    Scans the CSV files, or a folder's ``export_lines`` table, once. A line is a duplicate if its
    text appears earlier in the same file or in a file whose name sorts earlier, which exposes
    redelivered files. Headers with different or reordered columns go to ``unexpected_headers``.
    """
    folder = resolve_output_folder(spark, output_dir)
    classified = csv_audit.classify_lines(
        read_export_lines(spark, csv_path), LEARNER_RECORDS
    )
    classified = write_table(classified, None, "classified_lines")
    invalid_lines = csv_audit.find_invalid_lines(classified)

    def quarantine(condition: Column, table_name: str) -> DataFrame:
        lines = invalid_lines.filter(condition).select(
            "file_name", "line_no", "line_text"
        )
        return write_table(lines, folder, table_name)

    if bad_header := quarantine(col("unexpected_header"), "unexpected_headers").first():
        log.warning("%s has an unexpected header in line %d: %s", *bad_header)
    malformed = quarantine(col("kind") == "malformed", "malformed_lines")
    return csv_audit.audit_files(classified, malformed)
