"""Strict date parsing and timestamp arithmetic independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    datediff,
    expr,
    lit,
    substring_index,
    timestamp_seconds,
    unix_micros,
    when,
    window,
)

_DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def day_month_year(text: Column) -> Column:
    """Parse day/month/year dates such as ``4/3/24`` and ``04/03/24``, in the years 2000 to 2099.

    Returns null for other formats and invalid dates. ``try_to_date`` is lenient about field
    widths and takes over twice as long as reordering the fields and casting.
    """

    def take_fields(column: Column, count: int) -> Column:
        return substring_index(column, "/", count)

    day = take_fields(text, 1)
    month = take_fields(take_fields(text, 2), -1)
    year = take_fields(text, -1)
    iso_date = concat(lit("20"), concat_ws("-", year, month, day))
    return when(text.rlike(_DAY_MONTH_YEAR), iso_date.try_cast("date"))


def span_days(start: Column, end: Column) -> Column:
    """Return the days from ``start`` to ``end``: negative if reversed, 0 if either is null."""
    return coalesce(datediff(end, start), lit(0))


def window_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the tumbling window of the given length containing ``timestamp``."""
    return window(timestamp, f"{seconds} seconds")["start"]


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("bigint")


def to_utc_instant(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to a ``TIMESTAMP``, as required for watermarks."""
    return timestamp_seconds((timestamp_ntz - expr(_EPOCH)).cast("decimal(20,6)"))


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``; the inverse of :func:`to_utc_instant`."""
    return expr(_EPOCH) + unix_micros(instant) * expr("INTERVAL '0.000001' SECOND")
