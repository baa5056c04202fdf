"""DuckDB reference queries for the data quality jobs."""

from finishline.plans.shared_sql import (
    CLEANED,
    DECIMAL_PATTERN,
    FEATURE_NAMES,
    FEATURED,
    INTEGER_PATTERN,
    IS_VALID,
    LABELLED,
    SIDE,
    SPLIT_LINES,
    parse_decimal_sql,
    unpivot_sql,
    pearson_sql,
)
from finishline.sources.schemas import LEARNER_RECORDS

CLEANING_REPORT = f"""
SELECT count(*) AS n_raw,
    count(*) FILTER (completed_or_not IS NULL) AS n_null_label,
    count(*) FILTER (ndays_act IS NULL) AS n_null_days,
    count(*) FILTER (ndays_act < 0) AS n_negative_days,
    count(*) FILTER (nevents IS NULL) AS n_null_events,
    count(*) FILTER (nevents < 0) AS n_negative_events,
    count(*) FILTER (NOT kept) AS n_dropped,
    count(*) FILTER (kept) AS n_kept,
    count(*) FILTER (kept AND nplay_video = 197757) AS n_placeholder_video,
    count(*) FILTER (kept AND nplay_video IS NULL) AS n_null_video,
    count(*) FILTER (kept AND nchapters IS NULL) AS n_null_chapters,
    count(*) FILTER (kept AND nforum_posts IS NULL) AS n_null_posts,
    count(*) FILTER (kept AND {parse_decimal_sql("grade")} IS NULL) AS n_defaulted_grade,
    count(*) FILTER (kept AND completed_or_not NOT IN (0, 1)) AS n_odd_label
FROM (SELECT *, {IS_VALID} AS kept FROM learner_records)"""

REJECTED_RECORDS = f"""
SELECT row_id, learner_id, course_id, completed_or_not, ndays_act, nevents,
    concat_ws(',',
        if(completed_or_not IS NULL, 'null_label', NULL),
        if(ndays_act IS NULL, 'null_days', NULL),
        if(ndays_act < 0, 'negative_days', NULL),
        if(nevents IS NULL, 'null_events', NULL),
        if(nevents < 0, 'negative_events', NULL)) AS reasons
FROM learner_records WHERE NOT {IS_VALID}"""

REPEATED_ENROLMENTS = """
WITH versions AS (
    SELECT learner_id, course_id, count(*) AS n_versions
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM learner_records) GROUP BY ALL)
SELECT learner_id, course_id, count(*) AS n_rows, n_versions,
    count(DISTINCT completed_or_not) > 1 AS label_conflict,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM learner_records JOIN versions USING (learner_id, course_id)
GROUP BY ALL HAVING count(*) > 1"""

DATE_PARSE_AUDIT = f"""
SELECT course_id, count(*) AS n_rows,
    count(*) FILTER (coalesce(start_time_di, '') = '') AS n_start_missing,
    count(*) FILTER (start_time_di <> '' AND start_dt IS NULL) AS n_start_unreadable,
    count(*) FILTER (coalesce(last_event_di, '') = '') AS n_last_missing,
    count(*) FILTER (last_event_di <> '' AND last_dt IS NULL) AS n_last_unreadable,
    count(*) FILTER (start_dt IS NULL OR last_dt IS NULL) AS n_span_defaulted,
    count(*) FILTER (active_span_days < 0) AS n_span_negative
FROM {FEATURED} GROUP BY course_id"""

SKIPPED_ROWS = f"""
SELECT {SIDE} AS side, completed_or_not, count(*) AS n_rows,
    count(*) FILTER (viewed IS NULL) AS n_bad_viewed,
    count(*) FILTER (isfinite(e_value) IS NOT TRUE) AS n_bad_e_value,
    count(*) FILTER (isfinite(v_value) IS NOT TRUE) AS n_bad_v_value,
    count(*) FILTER (viewed IS NULL OR (isfinite(e_value) AND isfinite(v_value)) IS NOT TRUE)
        AS n_skipped,
    n_rows - n_skipped AS n_complete,
    n_skipped / n_rows AS skipped_share
FROM {CLEANED} GROUP BY 1, 2"""

LARGEST_COUNTS = """
SELECT column_name, (row_number() OVER falling)::INT AS value_rank, count_value,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    count(DISTINCT course_id) AS n_courses,
    lead(count_value) OVER falling AS next_lower
FROM (UNPIVOT learner_records ON ndays_act, nevents, nplay_video, nchapters, nforum_posts
    INTO NAME column_name VALUE count_value)
GROUP BY column_name, count_value
WINDOW falling AS (PARTITION BY column_name ORDER BY count_value DESC)
QUALIFY value_rank <= 10"""

_CANDIDATE_COLUMNS = f"{FEATURE_NAMES}, grade, explored, normalized_pa"

LEAKAGE_REPORT = f"""
WITH ranked AS (
    SELECT name, x, if(x IS NULL, NULL, completed_or_not) AS y,
        rank() OVER (PARTITION BY name ORDER BY x NULLS LAST)
            + (count(*) OVER (PARTITION BY name, x) - 1) / 2 AS mid_rank
    FROM {unpivot_sql(LABELLED, "completed_or_not", _CANDIDATE_COLUMNS)})
SELECT name AS column_name, name IN ('grade', 'explored', 'normalized_pa') AS denied,
    count(x) AS n_rows, {pearson_sql("x", "y")} AS correlation,
    (sum(mid_rank * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc
FROM ranked GROUP BY name"""

CSV_COLUMN_TYPES = f"""
WITH names AS (
    SELECT unnest(range(1, 20))::INT AS column_no, unnest({LEARNER_RECORDS.names}) AS column_name),
texts AS (
    SELECT unnest(range(1, 20)) AS column_no, unnest(list_resize(fields, 19)) AS field
    FROM {SPLIT_LINES} WHERE kind IN ('malformed', 'wellformed')),
kinds AS (
    SELECT column_no, try_cast(field AS INT) IS NULL AS wide,
        CASE WHEN field IS NULL THEN 'empty'
            WHEN regexp_full_match(field, {INTEGER_PATTERN})
                AND try_cast(field AS BIGINT) IS NOT NULL THEN 'integer'
            WHEN regexp_full_match(field, {DECIMAL_PATTERN})
                OR trim(field, ' ') = 'NaN' THEN 'decimal'
            ELSE 'text' END AS kind
    FROM texts)
SELECT column_no, column_name,
    CASE WHEN bool_or(kind = 'text') OR bool_and(kind = 'empty') IS NOT FALSE THEN 'string'
        WHEN bool_or(kind = 'decimal') THEN 'double'
        WHEN bool_or(kind = 'integer' AND wide) THEN 'bigint'
        ELSE 'int' END AS inferred_type,
    count(*) FILTER (kind = 'empty') AS n_empty,
    count(*) FILTER (kind = 'integer') AS n_integer,
    count(*) FILTER (kind = 'decimal') AS n_decimal,
    count(*) FILTER (kind = 'text') AS n_text
FROM names LEFT JOIN kinds USING (column_no) GROUP BY column_no, column_name"""

CSV_FILE_AUDIT = f"""
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (kind = 'blank') AS n_blank,
    count(*) FILTER (kind = 'header') AS n_header,
    count(*) FILTER (kind = 'malformed') AS n_malformed,
    count(*) FILTER (kind = 'wellformed') AS n_wellformed,
    count(*) FILTER (kind = 'wellformed' AND copy_no > 1) AS n_repeated,
    min(line_no) FILTER (kind = 'malformed') AS first_malformed_line
FROM (SELECT *, row_number() OVER (PARTITION BY line_text ORDER BY file_name, line_no) AS copy_no
    FROM {SPLIT_LINES})
GROUP BY file_name"""
