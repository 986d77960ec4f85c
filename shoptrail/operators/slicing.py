"""Extract daily slices from the lake, falling back to the nearest day when one is missing."""

import logging
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, row_number

from shoptrail import schemas
from shoptrail.errors import EmptyLakeError, MissingDayError
from shoptrail.functions.times import move_to_day
from shoptrail.functions.value_types import widen_value
from shoptrail.operators.columns import (
    quoted,
    escape_reserved_columns,
    unescape_reserved_columns,
)
from shoptrail.sources.scratch import create_local_df
from shoptrail.sources.tables import DailySource

log = logging.getLogger(__name__)


def list_lake_days(lake: DailySource) -> list[date]:
    """Return the lake's days in ascending order. Raise ``EmptyLakeError`` if there are none."""
    days = lake.days()
    if not days:
        raise EmptyLakeError("the lake holds no events")
    return days


def nearest_day(available: Sequence[date], wanted: date) -> date:
    """Return the available day closest to ``wanted``, preferring the earlier one on a tie.

    ``available`` must be sorted in ascending order. There is no maximum distance.
    """
    index = bisect_left(available, wanted)
    neighbours = available[max(index - 1, 0) : index + 1]
    return min(neighbours, key=lambda day: (abs(day - wanted), day))


def resolve_source_days(
    lake: DailySource, days: Iterable[date], fill_missing: bool = True
) -> dict[date, date]:
    """Map each requested day to the lake day that supplies its events.

    A fallback duplicates another day's sessions and revenue, so each one logs a warning.
    """
    available = list_lake_days(lake)
    source_days = {day: nearest_day(available, day) for day in sorted(set(days))}
    for day, source_day in source_days.items():
        if day == source_day:
            continue
        if not fill_missing:
            raise MissingDayError(f"the lake has no events of {day}")
        log.warning("the lake has no events of %s; using those of %s", day, source_day)
    return source_days


def source_days_to_df(
    spark: SparkSession, source_days: Mapping[date, date]
) -> DataFrame:
    """Convert the result of ``resolve_source_days`` to a lookup DataFrame.

    It has only one row per day, so it is safe to broadcast.
    """
    schema = "batch_date date, source_date date"
    return broadcast(create_local_df(spark, source_days.items(), schema))


def slice_days(lake: DailySource, source_days: Mapping[date, date]) -> DataFrame:
    """Return each requested day's events with its ``batch_date``, reading each source day once.

    Events keep their time of day, truncated to seconds as in the daily feed. NaN prices become
    null. Extra lake columns pass through unchanged, except that any named ``batch_date`` or
    ``source_date`` is temporarily prefixed with ``extra_`` to avoid a name collision.
    """
    date_cols = ("batch_date", "source_date")
    events = escape_reserved_columns(lake.read(source_days.values()), *date_cols)
    extra_cols = (
        quoted(name) for name in events.columns if name not in schemas.LAKE_EVENTS.names
    )
    return (
        events.withColumnRenamed("event_date", "source_date")
        .join(source_days_to_df(events.sparkSession, source_days), "source_date")
        .withColumns(
            {
                "event_time": move_to_day("event_time", "batch_date"),
                "price": expr("nanvl(price, NULL)"),
            }
        )
        .select(*date_cols, *schemas.EVENT_COLUMNS, *extra_cols)
    )


def to_feed_format(slices: DataFrame) -> DataFrame:
    """Select the daily feed's columns from ``slice_days`` output, with extra columns as strings."""
    events = unescape_reserved_columns(slices.drop("source_date"), "source_date")
    extra_cols = (
        widen_value(col(quoted(name)), dtype, "string").alias(name)
        for name, dtype in events.dtypes
        if name not in schemas.FEED_EVENTS.names
    )
    return events.select(*schemas.FEED_EVENTS.names, *extra_cols)


def lake_profile(events: DataFrame) -> DataFrame:
    """Return the lake's days in order, with daily row counts and overall totals.

    Raises ``EmptyLakeError`` if there are no events.
    """
    if events.isEmpty():
        raise EmptyLakeError("the lake holds no events")
    daily_counts = events.groupBy("event_date").agg(count("*").alias("day_rows"))
    # Unpartitioned windows are safe here because the input has only one row per day.
    date_window = Window.orderBy("event_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_counts.select(
        "event_date",
        row_number().over(date_window).cast("long").alias("date_no"),
        "day_rows",
        F.sum("day_rows").over(full_window).alias("total_rows"),
        count("*").over(full_window).alias("total_dates"),
    )
