"""DuckDB reference queries for the descriptive reporting jobs."""

from finishline.plans.shared_sql import (
    CLEANED,
    COMPLETION_RATE,
    FEATURE_NAMES,
    FEATURED,
    LABELLED,
    OUTCOME_COUNTS,
    unpivot_sql,
    pearson_sql,
)

LABEL_DISTRIBUTION = f"""
SELECT completed_or_not,
    CASE completed_or_not WHEN 0 THEN 'Dropout' WHEN 1 THEN 'Completed' ELSE 'Other' END AS outcome,
    count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM {CLEANED} GROUP BY completed_or_not ORDER BY completed_or_not"""

MOTIVATION_PIVOT = f"""
SELECT motivation_label, {OUTCOME_COUNTS}, {COMPLETION_RATE}
FROM {CLEANED} GROUP BY motivation_label"""

COURSE_PIVOT = f"""
SELECT *,
    if(completion_rate IS NULL, NULL, rank() OVER (ORDER BY completion_rate DESC NULLS LAST))::INT
        AS rate_rank
FROM (SELECT course_id, {OUTCOME_COUNTS}, {COMPLETION_RATE} FROM {CLEANED} GROUP BY course_id)"""

MOTIVATION_BY_LABEL = f"""
SELECT motivation_label, completed_or_not, count(*) AS n_rows FROM {CLEANED} GROUP BY ALL"""

COURSE_BY_LABEL = f"""
SELECT course_id, completed_or_not, count(*) AS n_rows FROM {CLEANED} GROUP BY ALL"""

COURSE_MOTIVATION_TOTALS = f"""
SELECT ['course_motivation', 'course', 'motivation', 'all'][
        1 + grouping(course_id, motivation_label)] AS grouped_by,
    course_id, motivation_label, count(*) AS n_rows, {OUTCOME_COUNTS},
    count(DISTINCT learner_id) AS n_learners, {COMPLETION_RATE}
FROM {CLEANED} GROUP BY CUBE (course_id, motivation_label)"""

_VARIABLES = f"{FEATURE_NAMES}, completed_or_not"
_VARIABLE_LIST = [name.strip() for name in _VARIABLES.split(",")]

CORRELATION_MATRIX = f"""
WITH long AS (SELECT * FROM {unpivot_sql(FEATURED, "row_id", _VARIABLES)} WHERE x IS NOT NULL),
measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n, {pearson_sql("a.x", "b.x")} AS r
    FROM long AS a JOIN long AS b USING (row_id) GROUP BY a.name, b.name),
cells AS (
    SELECT column_a, unnest({_VARIABLE_LIST}) AS column_b
    FROM (SELECT unnest({_VARIABLE_LIST}) AS column_a))
SELECT column_a, column_b, coalesce(n, 0) AS n_pairs, r AS correlation
FROM cells LEFT JOIN measured USING (column_a, column_b)"""

COURSE_FEATURE_CORRELATIONS = f"""
SELECT course_id, name AS feature, count(x) AS n_rows,
    avg(x) FILTER (completed_or_not = 0) AS mean_dropout,
    avg(x) FILTER (completed_or_not = 1) AS mean_completed,
    {pearson_sql("x", "if(x IS NULL, NULL, completed_or_not)")} AS correlation
FROM {unpivot_sql(LABELLED, "course_id, completed_or_not", FEATURE_NAMES)}
GROUP BY course_id, name"""

_MEASURES = "ndays_act, log_nevents, video_per_day, active_span_days"

ACTIVITY_HISTOGRAM = f"""
WITH long AS {unpivot_sql(LABELLED, "completed_or_not", _MEASURES)},
ranges AS (
    SELECT name, completed_or_not, count(*) AS total,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        (max(x) + if(min(x) = max(x), 0.5, 0) - lo) / 40 AS width
    FROM long GROUP BY name, completed_or_not),
filled AS (
    SELECT name, completed_or_not, least(floor((x - lo) / width + 1e-9), 39)::INT AS bin_no,
        count(*) AS n
    FROM long JOIN ranges USING (name, completed_or_not) GROUP BY ALL)
SELECT name AS metric, completed_or_not, bin_no,
    round(lo + bin_no * width, 9) AS bin_low, round(lo + bin_no * width + width, 9) AS bin_high,
    coalesce(n, 0) AS n_rows, n_rows / (total * width) AS density
FROM (SELECT *, unnest(range(40))::INT AS bin_no FROM ranges)
LEFT JOIN filled USING (name, completed_or_not, bin_no)"""

ACTIVITY_SUMMARY = f"""
SELECT name AS feature, completed_or_not, count(x) AS n_rows, avg(x) AS mean_value,
    stddev_samp(x) AS std_value, min(x) AS min_value,
    list(x ORDER BY x NULLS LAST)[ceil(0.25 * count(x))::BIGINT] AS p25,
    list(x ORDER BY x NULLS LAST)[ceil(0.50 * count(x))::BIGINT] AS p50,
    list(x ORDER BY x NULLS LAST)[ceil(0.75 * count(x))::BIGINT] AS p75,
    max(x) AS max_value
FROM {unpivot_sql(LABELLED, "completed_or_not", FEATURE_NAMES)}
GROUP BY name, completed_or_not"""

REPORT_TABLE_TOTALS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS n_rows,
        coalesce(sum({count_expr}), 0)::BIGINT AS n_counted FROM ({query})"""
    for name, count_expr, query in (
        ("label_distribution", "n_rows", LABEL_DISTRIBUTION),
        ("motivation_pivot", "dropout + completed", MOTIVATION_PIVOT),
        ("course_pivot", "dropout + completed", COURSE_PIVOT),
        ("correlation_matrix", "n_pairs", CORRELATION_MATRIX),
        ("activity_histogram", "n_rows", ACTIVITY_HISTOGRAM),
    )
)

WORD_COUNTS = r"""
SELECT lang, word, count(*) AS n_occurrences
FROM (SELECT lang, unnest(regexp_extract_all(text, '[^ \t\n\r]+')) AS word FROM documents)
GROUP BY lang, word"""
