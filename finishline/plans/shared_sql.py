"""DuckDB subqueries and expressions shared by the reference queries."""

FEATURE_NAMES = """viewed, ndays_act, nchapters, nforum_posts, e_value, v_value, active_span_days,
    video_per_day, events_per_day, log_nevents, forum_active, gender_bin"""

DECIMAL_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
INTEGER_PATTERN = r"' *[+-]?\d+ *'"

IS_VALID = (
    "coalesce(completed_or_not IS NOT NULL AND ndays_act >= 0 AND nevents >= 0, false)"
)
BUCKET = "(('0x' || left(md5('42:' || row_id), 8))::BIGINT % 100)::INT"
SIDE = f"if({BUCKET} >= 80, 'test', 'train')"
SCORE = "round(1 / (1 + exp(7 - 0.9e0 * ln(1e0 + nevents) - 0.04e0 * ndays_act - 4 * e_value)), 9)"

OUTCOME_COUNTS = """count(*) FILTER (completed_or_not = 0) AS dropout,
    count(*) FILTER (completed_or_not = 1) AS completed"""
COMPLETION_RATE = "completed / nullif(dropout + completed, 0) AS completion_rate"

CONFUSION_CELLS = """count(*) FILTER (completed_or_not = 1 AND score > 0.5) AS tp,
    count(*) FILTER (completed_or_not = 0 AND score > 0.5) AS fp,
    count(*) FILTER (completed_or_not = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (completed_or_not = 0 AND score <= 0.5) AS tn"""


def parse_decimal_sql(column: str) -> str:
    number = f"try_cast({column} AS DOUBLE)"
    is_decimal = f"regexp_full_match({column}, {DECIMAL_PATTERN})"
    return f"if({is_decimal} AND isfinite({number}), {number}, NULL)"


def parse_date_sql(column: str) -> str:
    pattern = r"'(\d\d?)/(\d\d?)/(\d\d)'"
    iso_date = rf"regexp_replace({column}, {pattern}, '20\3-\2-\1')"
    return f"if(regexp_full_match({column}, {pattern}), try_cast({iso_date} AS DATE), NULL)"


def pearson_sql(a: str, b: str) -> str:
    """Build a Pearson correlation aggregate. Each input pair must be both null or both finite."""
    return f"""CASE WHEN min({a}) < max({a}) AND min({b}) < max({b})
        THEN if(abs(corr({a}, {b})) < 1e-9, 0, corr({a}, {b})) END"""


def unpivot_sql(source: str, id_columns: str, value_columns: str) -> str:
    """Build a subquery that unpivots columns to ``name`` and ``x``, nulling non-finite values."""
    names = [name.strip() for name in value_columns.split(",")]
    values = ", ".join(
        f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL)" for name in names
    )
    return f"(SELECT {id_columns}, unnest({names}) AS name, unnest([{values}]) AS x FROM {source})"


CLEANED = f"""(
    SELECT * REPLACE (
        coalesce(nullif(nplay_video, 197757), 0) AS nplay_video,
        coalesce(nchapters, 0) AS nchapters,
        coalesce(nforum_posts, 0) AS nforum_posts,
        coalesce({parse_decimal_sql("grade")}, 0) AS grade)
    FROM learner_records WHERE {IS_VALID})"""

FEATURED = f"""(
    SELECT *,
        {parse_date_sql("start_time_di")} AS start_dt,
        {parse_date_sql("last_event_di")} AS last_dt,
        coalesce(last_dt - start_dt, 0)::INT AS active_span_days,
        if(ndays_act > 0, nplay_video / ndays_act, 0) AS video_per_day,
        if(ndays_act > 0, nevents / ndays_act, 0) AS events_per_day,
        ln(1e0 + nevents) AS log_nevents,
        if(nforum_posts > 0, 1e0, 0e0) AS forum_active,
        if(gender = 'm', 1e0, 0e0) AS gender_bin
    FROM {CLEANED})"""

LABELLED = f"(SELECT * FROM {FEATURED} WHERE completed_or_not IN (0, 1))"

USABLE = f"""(
    SELECT *, {SIDE} AS side FROM {LABELLED}
    WHERE viewed IS NOT NULL AND isfinite(e_value) AND isfinite(v_value))"""

SPLIT_LINES = """(
    SELECT *,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
            lambda field: nullif(
                if(starts_with(field, '"'),
                    replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'),
                    field),
                '')) AS fields,
        CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN starts_with(line_text, 'row_id,') THEN 'header'
            WHEN len(fields) <> 19 THEN 'malformed'
            ELSE 'wellformed' END AS kind
    FROM export_lines)"""
