"""DuckDB reference queries for the weighting and splitting jobs with fully specified output."""

from finishline.plans.shared_sql import BUCKET, CLEANED, SIDE, USABLE

CLASS_WEIGHTS = f"""
WITH kept AS {CLEANED},
counts AS (
    SELECT label AS completed_or_not,
        (SELECT count(*) FROM kept WHERE kept.completed_or_not = label) AS n_rows,
        (SELECT count(*) FROM kept) AS n_total
    FROM (VALUES (0), (1)) AS classes (label))
SELECT *, n_total / nullif(2 * n_rows, 0) AS class_weight FROM counts"""

WEIGHTED_ROWS = f"""
SELECT row_id, completed_or_not,
    count(*) OVER () / 2 / nullif(if(completed_or_not = 1,
        count(*) FILTER (completed_or_not = 1) OVER (),
        count(*) FILTER (completed_or_not = 0) OVER ()), 0) AS class_weight
FROM {CLEANED}"""

TRAIN_TEST_SPLIT = f"""
SELECT row_id, completed_or_not, {BUCKET} AS bucket, {SIDE} AS side FROM {CLEANED}"""

OVERSAMPLED_ROWS = f"""
WITH train AS (
    SELECT *, sum(1 - completed_or_not) OVER () AS n0, sum(completed_or_not) OVER () AS n1
    FROM {USABLE} WHERE side = 'train')
SELECT row_id,
    unnest(generate_series(1, if(completed_or_not = 1, greatest(n0 // n1, 1), 1)::INT))::INT
        AS copy_no,
    course_id, completed_or_not
FROM train"""
