"""DuckDB reference queries for the change feed merge."""

LATEST_UPDATES = """
SELECT learner_id, course_id, * EXCLUDE (learner_id, course_id, received_at) FROM learner_updates
WHERE learner_id IS NOT NULL AND course_id IS NOT NULL AND changed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY learner_id, course_id ORDER BY changed_at DESC, update_id DESC) = 1"""

MERGED_ENROLMENTS = f"""
WITH stored AS (
    SELECT * EXCLUDE (row_id) FROM learner_records
    WHERE learner_id IS NOT NULL AND course_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY learner_id, course_id)),
winners AS ({LATEST_UPDATES}),
merged AS (
    SELECT 'updated' AS merge_result, * FROM winners SEMI JOIN stored USING (learner_id, course_id)
    UNION ALL BY NAME
    SELECT 'inserted' AS merge_result, * FROM winners ANTI JOIN stored USING (learner_id, course_id)
    UNION ALL BY NAME
    SELECT 'unchanged' AS merge_result, *
    FROM stored ANTI JOIN winners USING (learner_id, course_id))
SELECT learner_id, course_id, * EXCLUDE (learner_id, course_id) FROM merged"""
