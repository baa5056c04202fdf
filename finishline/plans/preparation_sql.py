"""DuckDB reference queries for the preparation jobs."""

from finishline.plans.shared_sql import CLEANED, FEATURE_NAMES, FEATURED, USABLE

CLEAN_TABLE = f"SELECT * FROM {CLEANED}"

FEATURE_TABLE = f"""
SELECT row_id, learner_id, course_id, completed_or_not, start_dt, last_dt, {FEATURE_NAMES}
FROM {FEATURED}"""

_Z_SCORES = ",\n".join(
    f"""coalesce(({name} - avg({name}) FILTER (side = 'train') OVER ())
        / nullif(stddev_samp({name}) FILTER (side = 'train') OVER (), 0), 0) AS z_{name}"""
    for name in map(str.strip, FEATURE_NAMES.split(","))
)

TRAINING_SET = f"""
WITH weights AS (
    SELECT completed_or_not, sum(count(*)) OVER () / (2 * count(*)) AS class_weight
    FROM {CLEANED} GROUP BY completed_or_not)
SELECT row_id, side, completed_or_not, class_weight, {_Z_SCORES}
FROM {USABLE} JOIN weights USING (completed_or_not)"""
