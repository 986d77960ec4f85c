"""Timestamp and date expressions. All dates are in UTC."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    transform,
    trunc,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"
_OFFSET = r"[+-]\d\d:\d\d"
_FEED_TIME = rf"^{_DAY} {_TIME_OF_DAY}{_OFFSET}\z"
_EXPORT_LOCAL_TIME = rf"^{_DAY}[ T]{_TIME_OF_DAY}(?:\.\d{{1,6}})?"


def parse_feed_time(text: Column, pattern: str | None = None) -> Column:
    """Parse a daily feed timestamp like ``2024-05-02 17:08:31+00:00``; other formats yield null.

    Pass a Spark datetime ``pattern`` to override the format if the feed has changed.
    """
    if pattern:
        return try_to_timestamp(text, lit(pattern))
    return when(text.rlike(_FEED_TIME), text.try_cast("timestamp"))


def parse_export_time(text: Column) -> Column:
    """Parse a bulk export timestamp, returning null if it is invalid.

    The date and time are separated by a space or ``T``, and fractional seconds are optional. The
    zone suffix may be ``Z``, `` UTC`` or an offset, and defaults to UTC if absent.
    """
    zoned_text = when(
        text.rlike(rf"{_EXPORT_LOCAL_TIME}(?:Z| UTC|{_OFFSET})\z"), text
    ).when(text.rlike(rf"{_EXPORT_LOCAL_TIME}\z"), concat(text, lit("Z")))
    return zoned_text.try_cast("timestamp")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the precision of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_slot(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return floor(unix_seconds(timestamp) / int(duration.total_seconds()))


def time_bucket(timestamp: Column | str) -> Column:
    """Return a ten-minute bucket index, used to partition a long history for parallel sorting."""
    return time_slot(timestamp, timedelta(minutes=10))


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp as elapsed time, unaffected by daylight saving."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(timestamp, timedelta(days=1)).cast("int"))


def second_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since midnight UTC."""
    return pmod(unix_seconds(timestamp), lit(86_400))


def move_to_day(timestamp: Column | str, day: Column | str) -> Column:
    """Replace a timestamp's date, keeping its UTC time of day truncated to whole seconds."""
    return timestamp_seconds(
        unix_date(day).cast("long") * 86_400 + second_of_day(timestamp)
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed minutes, computed from whole epoch seconds and rounded to two decimals."""
    return F.round((unix_seconds(end) - unix_seconds(start)) / 60, 2)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def date_sequence(start: Column | str, end: Column | str, step: int = 1) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, ``step`` days apart."""
    epoch_days = sequence(unix_date(start), unix_date(end), lit(step))
    return transform(epoch_days, lambda epoch_day: date_from_unix_date(epoch_day))


def day_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports years before 1000."""
    return expr(f"DATE '{day.isoformat()}'")


def is_in_days(column: str, days: Iterable[date]) -> Column:
    """Check whether the column is in ``days``, using literals to allow partition pruning."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(days)))
    return expr(f"{column} IN ({date_literals})" if date_literals else "false")
