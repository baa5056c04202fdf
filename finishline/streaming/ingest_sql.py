"""DuckDB reference query for the message ingestion output after all input is processed."""

from finishline.sources.schemas import LEARNER_RECORDS

_JSON_TYPES = {
    "int": "'BIGINT', 'UBIGINT'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "string": "'VARCHAR'",
}

_IS_MISTYPED = "\nOR ".join(
    f"""json_type(body, '{name}') <> 'NULL' AND (try_cast(body ->> '{name}' AS {sql_type}) IS NULL
        OR json_type(body, '{name}') NOT IN ({_JSON_TYPES[sql_type]}))"""
    for name, sql_type in (
        (field.name, field.dataType.simpleString()) for field in LEARNER_RECORDS
    )
)

MESSAGE_STATUSES = f"""
WITH parsed AS (
    SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS body FROM topic_messages),
judged AS (
    SELECT *,
        CASE WHEN coalesce(trim(payload, ' '), '') = '' THEN 'empty'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN {_IS_MISTYPED} THEN 'mistyped'
            WHEN (body ->> 'completed_or_not') IS NOT NULL
                AND try_cast(body ->> 'ndays_act' AS BIGINT) >= 0
                AND try_cast(body ->> 'nevents' AS BIGINT) >= 0 THEN 'ok'
            ELSE 'invalid' END AS status,
        if(status = 'ok', body, NULL) AS good
    FROM parsed)
SELECT topic, partition_no, offset_no, status,
    (good ->> 'row_id')::BIGINT AS row_id,
    (good ->> 'learner_id')::BIGINT AS learner_id,
    good ->> 'course_id' AS course_id,
    (good ->> 'completed_or_not')::INT AS completed_or_not,
    (good ->> 'ndays_act')::BIGINT AS ndays_act,
    (good ->> 'nevents')::BIGINT AS nevents
FROM judged"""
