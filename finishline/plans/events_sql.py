"""DuckDB reference queries for the event log jobs."""

DISTINCT_EVENTS = """(
    SELECT DISTINCT *, event_time::DATE AS activity_date FROM activity_events
    WHERE learner_id IS NOT NULL AND course_id IS NOT NULL AND event_time IS NOT NULL)"""

INGESTION_RATE = """
SELECT *,
    sum(n_events) OVER whole
        / (1 + date_diff('second', min(window_start) OVER whole, max(window_start) OVER whole))
        AS avg_per_second,
    greatest(n_events - avg_per_second, 0) AS excess
FROM (SELECT topic, date_trunc('second', received_at) AS window_start, count(*) AS n_events
    FROM activity_events GROUP BY ALL)
WINDOW whole AS (PARTITION BY topic)"""

INGESTION_PEAK = """
WITH windows AS (
    SELECT topic, window_seconds, date_trunc(unit, received_at) AS window_start, count(*) AS n
    FROM (SELECT *, unnest([1, 60, 3600]) AS window_seconds,
            unnest(['second', 'minute', 'hour']) AS unit
        FROM activity_events)
    GROUP BY ALL)
SELECT topic, window_seconds, first(window_start ORDER BY n DESC, window_start) AS peak_start,
    max(n) AS peak_events,
    sum(n) / (1 + date_diff('second', min(window_start), max(window_start)) / window_seconds)
        AS avg_events,
    peak_events / avg_events AS peak_ratio
FROM windows GROUP BY topic, window_seconds"""

ENROLMENT_COUNTERS = f"""
SELECT learner_id, course_id, count(*) AS nevents, count(DISTINCT activity_date) AS ndays_act,
    count(*) FILTER (event_type = 'video_play') AS nplay_video,
    count(*) FILTER (event_type = 'forum_post') AS nforum_posts,
    count(DISTINCT chapter_no) AS nchapters,
    min(activity_date) AS start_dt, max(activity_date) AS last_dt
FROM {DISTINCT_EVENTS} GROUP BY learner_id, course_id"""

ENROLMENT_COUNTERS_AND_RATES = f"""
SELECT *, (last_dt - start_dt)::INT AS active_span_days, nplay_video / ndays_act AS video_per_day,
    nevents / ndays_act AS events_per_day, ln(1 + nevents) AS log_nevents
FROM ({ENROLMENT_COUNTERS})"""

DAILY_ACTIVITY_BY_OUTCOME = f"""
WITH newest AS (
    SELECT learner_id, course_id, completed_or_not FROM learner_records
    QUALIFY row_id = max(row_id) OVER (PARTITION BY learner_id, course_id))
SELECT course_id, activity_date,
    CASE completed_or_not WHEN 1 THEN 'Completed' WHEN 0 THEN 'Dropout' ELSE 'Unknown' END
        AS outcome,
    count(*) AS n_events, count(*) FILTER (event_type = 'video_play') AS n_video_plays,
    count(DISTINCT learner_id) AS n_learners, n_events / n_learners AS events_per_learner
FROM {DISTINCT_EVENTS} LEFT JOIN newest USING (learner_id, course_id)
GROUP BY 1, 2, 3"""
