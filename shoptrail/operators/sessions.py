"""Aggregation of clean events into sessions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from shoptrail import schemas
from shoptrail.functions.money import sum_prices
from shoptrail.functions.times import minutes_between

SESSION_KEY = ("etl_date", "session_id", "user_id")


def session_measures(clean_events: DataFrame) -> DataFrame:
    """Compute counts, revenue and time span per session from batch or streaming events.

    Every measure supports partial aggregation, so a session of any size is reduced before the
    shuffle.
    """
    measures = clean_events.groupBy(*SESSION_KEY).agg(
        expr("count(*) AS event_count"),
        expr("count_if(event_type = 'purchase') AS purchase_count"),
        sum_prices(expr("if(event_type = 'purchase', price, NULL)")).alias(
            "total_revenue"
        ),
        expr("min(event_time) AS session_start"),
        expr("max(event_time) AS session_end"),
    )
    return with_duration_and_conversion(measures)


def merge_session_parts(parts: DataFrame) -> DataFrame:
    """Merge partial session aggregates into one row of measures per session."""
    measures = parts.groupBy(*SESSION_KEY).agg(
        expr("sum(event_count) AS event_count"),
        expr("sum(purchase_count) AS purchase_count"),
        sum_prices(col("total_revenue")).alias("total_revenue"),
        expr("min(session_start) AS session_start"),
        expr("max(session_end) AS session_end"),
    )
    return with_duration_and_conversion(measures)


def with_duration_and_conversion(sessions: DataFrame) -> DataFrame:
    """Derive ``session_duration_min`` and ``converted`` from a session's other measures."""
    return sessions.withColumns(
        {
            "session_duration_min": minutes_between("session_start", "session_end"),
            "converted": expr("purchase_count > 0"),
        }
    )


def session_facts(clean_events: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build one fact row per batch, session ID and user, with the run's ``loaded_at`` timestamp.

    ``etl_date`` is the date of the batch in which the events arrived, not the event date.
    The shop's logs do not record a device, so that column is null.
    """
    return _with_audit_columns(session_measures(clean_events), loaded_at)


def add_to_facts(
    facts: DataFrame, increment: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Merge the ``session_measures`` of additional events into existing session facts.

    New and updated sessions get the given ``loaded_at``. All other sessions are unchanged.
    """
    join_keys = list(SESSION_KEY)
    parts = (
        facts.join(increment, join_keys, "left_semi")
        .select(*increment.columns)
        .union(increment)
    )
    merged = _with_audit_columns(merge_session_parts(parts), loaded_at)
    return merged.unionByName(facts.join(increment, join_keys, "left_anti"))


def _with_audit_columns(measures: DataFrame, loaded_at: datetime) -> DataFrame:
    audit_cols = {"device": lit(None).cast("string"), "loaded_at": lit(loaded_at)}
    return measures.withColumns(audit_cols).select(*schemas.SESSION_FACTS.names)
