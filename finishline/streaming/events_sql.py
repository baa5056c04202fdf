"""DuckDB reference queries for the event streams' output after all input is processed."""

from finishline.plans import events_sql

MINUTE_RATES = """
SELECT topic, date_trunc('minute', moment) AS window_start, sum(n)::BIGINT AS n_events,
    sum(n) / 60 AS avg_per_second, first(moment ORDER BY n DESC, moment) AS peak_second,
    max(n) AS peak_events
FROM (SELECT topic, date_trunc('second', received_at) AS moment, count(*) AS n
    FROM activity_events GROUP BY ALL)
GROUP BY 1, 2"""

# Includes all late events, matching a stream that reads the whole log in one batch.
CLOSED_HOURS = """
WITH plausible AS (SELECT * FROM activity_events WHERE event_time <= received_at)
SELECT topic, date_trunc('hour', event_time) AS window_start, count(DISTINCT event_id) AS n_events
FROM plausible
WHERE date_trunc('hour', event_time) + INTERVAL 2 HOUR <= (SELECT max(event_time) FROM plausible)
GROUP BY 1, 2"""

ENROLMENT_COUNTERS = events_sql.ENROLMENT_COUNTERS
