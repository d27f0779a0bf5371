"""Time arithmetic on UTC timestamps.

Durations are integer microseconds. Spark's date functions and day intervals depend on the session
time zone, so this module uses epoch microseconds instead.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DATETIME_TO_MINUTES_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"
_SECONDS_PATTERN = r":\d{2}(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"


def utc(moment: str | datetime) -> datetime:
    """Convert a datetime or ISO-8601 string to an aware UTC datetime. Naive input is read as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a timezone-aware datetime."""
    return EPOCH + timedelta(microseconds=micros)


def timestamp_literal(moment: str | datetime) -> Column:
    """Create a timestamp literal from a datetime or ISO-8601 string."""
    return timestamp_micros(lit((utc(moment) - EPOCH) // timedelta(microseconds=1)))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside years 1 to 9999 to avoid overflow."""
    lower, upper = (
        int(utc(bound).timestamp()) for bound in ("0001-01-01", "9999-12-31T23:59:59")
    )
    return when(seconds.between(lower, upper), timestamp_seconds(seconds))


def floor_to(value: Column, width: int | Column) -> Column:
    """Round `value` down to a multiple of `width`."""
    return value - pmod(value, lit(width))


def floor_div(value: Column, width: int | Column) -> Column:
    """Divide integers exactly, rounding towards negative infinity."""
    return call_function("div", floor_to(value, width), lit(width))


def add_micros(time: str | Column, duration: int | Column) -> Column:
    """Add `duration` microseconds to `time`. The duration may be negative."""
    return timestamp_micros(unix_micros(time) + duration)


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def minutes(minutes_col: str) -> Column:
    """Convert a column of minutes to a duration in microseconds."""
    return col(minutes_col).cast("long") * MINUTE


def period_index(time: str | Column, width: int | Column) -> Column:
    """Return the number of whole periods of `width` between the epoch and `time`."""
    return floor_div(unix_micros(time), width)


def period_start(time: str | Column, width: int | Column) -> Column:
    """Return the last period boundary at or before `time`."""
    return timestamp_micros(floor_to(unix_micros(time), width))


def period_end(time: str | Column, width: int | Column) -> Column:
    """Return the exclusive end of the period containing `time`, always strictly after it."""
    return timestamp_micros(floor_to(unix_micros(time), width) + width)


def next_edge(time: str | Column, width: int | Column) -> Column:
    """Return the first period boundary at or after `time`."""
    return period_end(add_micros(time, -1), width)


def utc_date(time: str | Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_month(time: str | Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(time), "month")


def time_id_sort_key(time: str, id_col: str) -> Column:
    """Pack (time, 64-bit id) into a single decimal with the same sort order.

    A struct would sort the same way, but forces a sort-based aggregation when held in the
    aggregation buffer. A decimal lets Spark use hash aggregation.
    """
    return expr(f"CAST(unix_micros({time}) AS DECIMAL(18, 0)) * {2**64}BD + {id_col}")


def parse_iso_timestamp(column: str) -> Column:
    """Parse an ISO-8601 date and time, assuming UTC if it has no offset; null for other strings.

    A plain cast would also accept partial values such as `2025` or `12:30`.
    """
    return expr(rf"""
        try_cast(CASE
            WHEN {column} RLIKE r'\A{_DATETIME_TO_MINUTES_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN {column}
            WHEN {column} RLIKE r'\A{_DATETIME_TO_MINUTES_PATTERN}{_SECONDS_PATTERN}\z' THEN {column} || 'Z'
            WHEN {column} RLIKE r'\A{_DATETIME_TO_MINUTES_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN overlay({column}, ':00', 17, 0)
            WHEN {column} RLIKE r'\A{_DATETIME_TO_MINUTES_PATTERN}\z' THEN {column} || ':00Z'
        END AS TIMESTAMP)
        """)
