"""DuckDB reference queries for the scorecard jobs."""

from finishline.plans.shared_sql import CONFUSION_CELLS, OUTCOME_COUNTS, SCORE

SCORED = f"""(
    SELECT *, {SCORE} AS score FROM learner_records
    WHERE completed_or_not IN (0, 1) AND ndays_act >= 0 AND nevents >= 0 AND isfinite(e_value))"""

_METRICS = f"""count(*) AS n_rows, {CONFUSION_CELLS},
    (tp + tn) / nullif(n_rows, 0) AS accuracy,
    coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) AS f1_dropout,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_completed,
    (f1_dropout * (tn + fp) + f1_completed * (tp + fn)) / nullif(n_rows, 0) AS weighted_f1,
    (sum(mid_rank * completed_or_not) - (tp + fn) * (tp + fn + 1) / 2)
        / nullif((tp + fn) * (tn + fp), 0) AS roc_auc"""

_CUMULATIVE_COUNTS = f"""(
    SELECT *,
        (sum(completed) OVER (ORDER BY score DESC))::BIGINT AS tp,
        (sum(dropout) OVER (ORDER BY score DESC))::BIGINT AS fp
    FROM (SELECT score, {OUTCOME_COUNTS} FROM {SCORED} GROUP BY score))"""

LINEAR_SCORE = f"""
SELECT row_id, learner_id, course_id, completed_or_not, score, (score > 0.5)::INT AS prediction
FROM {SCORED}"""

CONFUSION_MATRIX = f"""
SELECT actual, predicted, count(score) AS n_rows,
    count(score) / nullif(sum(count(score)) OVER (PARTITION BY actual), 0) AS share_of_actual
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (actual, predicted)
LEFT JOIN {SCORED} ON actual = completed_or_not AND predicted = (score > 0.5)::INT
GROUP BY actual, predicted"""

METRICS_SUMMARY = f"""
WITH ranked AS (
    SELECT *,
        rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM {SCORED}),
metrics AS (
    SELECT {_METRICS},
        coalesce(tn / nullif(tn + fn, 0), 0) AS precision_dropout,
        coalesce(tn / nullif(tn + fp, 0), 0) AS recall_dropout,
        coalesce(tp / nullif(tp + fp, 0), 0) AS precision_completed,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall_completed
    FROM ranked)
SELECT metric, if(n_rows > 0, measured, NULL) AS metric_value
FROM metrics UNPIVOT INCLUDE NULLS (measured FOR metric IN (
    accuracy, weighted_f1, roc_auc, precision_dropout, recall_dropout, f1_dropout,
    precision_completed, recall_completed, f1_completed))"""

SEGMENT_METRICS = f"""
WITH segments AS (
    SELECT completed_or_not, score,
        unnest(['course_id', 'motivation_label', 'gender']) AS dimension,
        unnest([course_id, motivation_label, gender]) AS segment
    FROM {SCORED}),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY dimension, segment ORDER BY score)
        + (count(*) OVER (PARTITION BY dimension, segment, score) - 1) / 2 AS mid_rank
    FROM segments)
SELECT * EXCLUDE (f1_dropout, f1_completed)
FROM (SELECT dimension, segment, {_METRICS} FROM ranked GROUP BY dimension, segment)"""

ROC_CURVE = f"""
WITH points AS (
    (SELECT score AS threshold, fp, tp FROM {_CUMULATIVE_COUNTS}
    WINDOW falling AS (ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1
        OR lead(completed) OVER falling IS DISTINCT FROM completed
        OR lead(dropout) OVER falling IS DISTINCT FROM dropout)
    UNION ALL SELECT NULL, 0, 0)
SELECT *, fp / nullif(max(fp) OVER (), 0) AS fpr, tp / nullif(max(tp) OVER (), 0) AS tpr,
    fpr AS baseline_tpr
FROM points"""

PRECISION_RECALL_CURVE = f"""
SELECT score AS threshold, tp, fp, tp / (tp + fp) AS precision_value,
    tp / sum(completed) OVER () AS recall_value,
    sum(completed * tp / (tp + fp)) OVER () / sum(completed) OVER () AS average_precision
FROM {_CUMULATIVE_COUNTS} WHERE completed > 0"""

THRESHOLD_SWEEP = f"""
WITH cells AS (
    SELECT threshold_pct::INT AS threshold_pct,
        count(*) FILTER (completed_or_not = 1) AS tp, count(*) FILTER (completed_or_not = 0) AS fp,
        (SELECT count(*) FROM {SCORED} WHERE completed_or_not = 1) - tp AS fn,
        (SELECT count(*) FROM {SCORED} WHERE completed_or_not = 0) - fp AS tn
    FROM range(101) AS thresholds (threshold_pct)
    LEFT JOIN {SCORED} ON score > threshold_pct / 100 GROUP BY threshold_pct),
metrics AS (
    SELECT *,
        coalesce(tp / nullif(tp + fp, 0), 0) AS precision_value,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall_value,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM cells)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold_pct) = 1 AS is_best FROM metrics"""

SCORE_DECILES = f"""
WITH placed AS (
    SELECT *,
        (1 + 10 * (row_number() OVER (ORDER BY score DESC, row_id) - 1) // count(*) OVER ())::INT
            AS decile
    FROM {SCORED}),
deciles AS (
    SELECT decile, count(*) AS n_rows, sum(completed_or_not)::BIGINT AS n_completed,
        min(score) AS min_score, avg(score) AS mean_score, max(score) AS max_score,
        avg(completed_or_not) AS completion_rate
    FROM placed GROUP BY decile)
SELECT *,
    sum(n_completed) OVER (ORDER BY decile) / nullif(sum(n_completed) OVER (), 0)
        AS cumulative_gain,
    completion_rate / nullif(sum(n_completed) OVER () / sum(n_rows) OVER (), 0) AS lift
FROM deciles"""

AT_RISK_LEARNERS = f"""
WITH newest AS (
    SELECT * FROM learner_records WHERE learner_id IS NOT NULL AND course_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY learner_id, course_id)),
candidates AS (
    SELECT *, {SCORE} AS score FROM newest
    WHERE viewed = 1 AND coalesce(completed_or_not, 0) = 0
        AND ndays_act >= 0 AND nevents >= 0 AND isfinite(e_value))
SELECT course_id,
    (row_number() OVER (PARTITION BY course_id ORDER BY score, row_id))::INT AS risk_rank,
    learner_id, row_id, score
FROM candidates QUALIFY risk_rank <= 20"""
