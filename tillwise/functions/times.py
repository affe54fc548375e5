"""Timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, to_column

_DATETIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

# Parsing a time zone triples the cost of a cast, so "Z" is appended only when the session time zone is not UTC.
# No other zone has a zero offset on both of these dates, and the optimizer constant-folds the check.
_UTC_SUFFIX = """if(
    TIMESTAMP '1800-01-01' = TIMESTAMP '1800-01-01T00:00:00Z'
    AND TIMESTAMP '2020-07-01' = TIMESTAMP '2020-07-01T00:00:00Z', '', 'Z')"""


def instant(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for any other input.

    A plain cast would also accept dates without a time, padding and zone names, and would interpret
    timestamps without an offset in the session time zone.
    """
    text = to_column(text)
    is_naive = text.rlike(_DATETIME_PATTERN + r"\z")
    has_tz = text.rlike(_DATETIME_PATTERN + _TIMEZONE_PATTERN + r"\z")
    return (
        F.when(is_naive, F.concat(text, F.expr(_UTC_SUFFIX)))
        .when(has_tz, text)
        .try_cast("timestamp")
    )


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return micros_between(start, end) / 1e6


def shift_timestamp(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add exactly ``duration`` to a timestamp. Adding an interval would be affected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def time_bucket(timestamp: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing the timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_size.total_seconds())


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def day_literal(day: date) -> Column:
    """Return a date literal that is independent of the system time zone."""
    return F.lit(day.isoformat()).cast("date")
