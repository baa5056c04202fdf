"""DuckDB reference queries for the outlook jobs that do not need a trained model."""

from finishline.plans.shared_sql import FEATURE_NAMES, FEATURED, unpivot_sql

WEEKLY_RETENTION = f"""
WITH newest AS (
    FROM {FEATURED}
    QUALIFY learner_id IS NULL OR row_id = max(row_id) OVER (PARTITION BY learner_id, course_id)),
weeks AS (
    SELECT course_id, completed_or_not, active_span_days // 7 AS last_week,
        unnest(range(active_span_days // 7 + 1))::INT AS week_no
    FROM newest WHERE last_dt >= start_dt)
SELECT course_id, week_no, count(*) FILTER (week_no = last_week) AS n_stopped,
    count(*) AS n_reached,
    count(*) / max(count(*)) OVER (PARTITION BY course_id) AS reached_share,
    avg(completed_or_not) FILTER (completed_or_not IN (0, 1)) AS completion_rate
FROM weeks GROUP BY 1, 2"""

# Cleaning drops unlabelled rows, so both datasets are given a dummy label first.
FEATURE_DRIFT = f"""
WITH both_sides AS (
    SELECT * REPLACE (0 AS completed_or_not) FROM (
        FROM learner_records
        UNION ALL BY NAME
        SELECT DISTINCT *, date_trunc('week', received_at)::DATE AS week_start
        FROM learner_updates)),
long AS (
    WITH learner_records AS (FROM both_sides)
    FROM {unpivot_sql(FEATURED, "week_start", FEATURE_NAMES)} WHERE x IS NOT NULL),
edges AS (
    SELECT name, [sorted[ceil(len(sorted) * tenth / 10)::BIGINT] FOR tenth IN range(1, 10)] AS cuts
    FROM (SELECT name, list(x ORDER BY x) AS sorted FROM long WHERE week_start IS NULL GROUP BY 1)),
binned AS (
    SELECT week_start, name, count(*) AS n_rows,
        histogram(greatest(
            len([cut FOR cut IN cuts IF x > cut]),
            len([cut FOR cut IN cuts IF x >= cut]) - 1)) AS bins
    FROM long JOIN edges USING (name) GROUP BY 1, 2),
shares AS (
    SELECT *, greatest(coalesce(bins[bin_no], 0) / n_rows, 1e-4) AS share
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM binned))
SELECT later.week_start, name AS feature, later.n_rows,
    sum((later.share - was.share) * ln(later.share / was.share)) AS psi
FROM shares AS later JOIN shares AS was USING (name, bin_no)
WHERE later.week_start IS NOT NULL AND was.week_start IS NULL GROUP BY 1, 2, 3"""
