"""Parsing and validation that split raw events into clean and rejected rows.

Cleaning only drops rows. It does not deduplicate, trim or normalise case. Unknown columns pass
through, except that one named ``session_id`` or ``etl_date`` is prefixed with ``extra_``.
"""

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from shoptrail.functions.text import parse_price
from shoptrail.functions.times import parse_export_time, parse_feed_time
from shoptrail.operators.columns import (
    blanks_to_null,
    unique_column_name,
    rename_columns,
    escape_reserved_columns,
    unescape_reserved_columns,
    with_computed,
)
from shoptrail.settings import Settings

REJECTION_REASONS = ("no_session", "no_user", "bad_time", "bad_price", "future_time")


def cleaning_rules(
    now: datetime,
    session: str = "session_id",
    time: str = "event_time",
    price: str = "price",
) -> dict[str, Column]:
    """Return the validation rules for parsed events, keyed by rejection reason.

    A rule that evaluates to null fails, so an event with a null type needs a positive price, just
    like a purchase. Spark treats NaN as greater than zero, so it passes.
    """
    conditions = (
        expr(f"{session} IS NOT NULL"),
        expr("user_id IS NOT NULL"),
        expr(f"{time} IS NOT NULL"),
        expr(f"event_type <> 'purchase' OR {price} > 0"),
        col(time) <= lit(now),
    )
    return dict(zip(REJECTION_REASONS, conditions, strict=True))


def parse_events(raw: DataFrame, time_pattern: str | None = None) -> DataFrame:
    """Convert raw events to their final types and column names; unparseable values become null.

    Time and price columns that are already typed, as in lake events, are left unchanged.
    """
    parsed = _parsed_columns(raw, time_pattern)
    typed = with_computed(raw, **parsed) if parsed else raw
    events = rename_columns(
        blanks_to_null(typed), user_session="session_id", batch_date="etl_date"
    )
    return unescape_reserved_columns(events, "batch_date")


def clean_events(raw: DataFrame, settings: Settings) -> DataFrame:
    """Parse raw events and keep those that pass every validation rule."""
    is_valid = reduce(operator.and_, cleaning_rules(settings.clock).values())
    return parse_events(raw, settings.time_pattern).filter(is_valid)


def with_rejection_reason(raw: DataFrame, settings: Settings) -> DataFrame:
    """Add the first rule that each raw event fails as ``reason``, or null if the event is valid.

    An existing column with that name is renamed to ``extra_reason``.
    """
    parsed = _parsed_columns(raw, settings.time_pattern)
    time, price = (
        unique_column_name(name, raw.columns) for name in ("_time", "_price")
    )
    typed_columns = {
        time: parsed.get("event_time", col("event_time")),
        price: parsed.get("price", col("price")),
    }
    events = with_computed(
        blanks_to_null(escape_reserved_columns(raw, "reason")), **typed_columns
    )
    rules = cleaning_rules(settings.clock, "user_session", time, price)
    failures = (when(~rule.eqNullSafe(True), reason) for reason, rule in rules.items())
    return events.withColumn("reason", coalesce(*failures)).drop(time, price)


def rejected_events(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return the events that ``clean_events`` drops, in raw form, each with its ``reason``."""
    return with_rejection_reason(raw, settings).filter("reason IS NOT NULL")


def recover_times(
    rejected: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``rejected_events`` into recovered events and unchanged rejected rows.

    An event is recovered if its timestamp parses in any bulk export format and it then passes
    every rule. Timestamps are truncated to whole seconds to match the feed's precision.
    """
    time, price = (
        unique_column_name(name, rejected.columns) for name in ("_time", "_price")
    )
    whole_seconds = timestamp_seconds(
        unix_seconds(parse_export_time(col("event_time")))
    )
    events = with_computed(
        rejected, **{time: whole_seconds, price: parse_price(col("price"))}
    )
    rules = cleaning_rules(settings.clock, "user_session", time, price).values()
    valid = reduce(operator.and_, rules, col("reason") == "bad_time").eqNullSafe(True)
    recovered = events.filter(valid).withColumns(
        {"event_time": col(time), "price": col(price)}
    )
    clean = parse_events(
        unescape_reserved_columns(recovered.drop("reason", time, price), "reason")
    )
    return clean, events.filter(~valid).drop(time, price)


def with_drop_rate(counts: DataFrame, threshold: float) -> DataFrame:
    """Add ``drop_rate`` and ``warned`` to counts of ``raw_rows`` and ``clean_rows``.

    An empty batch has a drop rate of zero. A rate equal to the threshold triggers no warning.
    """
    rate = expr("coalesce(try_divide(raw_rows - clean_rows, raw_rows), 0D)")
    return counts.withColumns({"drop_rate": rate, "warned": rate > threshold})


def _parsed_columns(raw: DataFrame, time_pattern: str | None) -> dict[str, Column]:
    dtypes = dict(raw.dtypes)
    parsed = {}
    if dtypes["event_time"] == "string":
        parsed["event_time"] = parse_feed_time(col("event_time"), time_pattern)
    if dtypes["price"] == "string":
        parsed["price"] = parse_price(col("price"))
    return parsed
