"""Upserts of newer session versions and late-arriving events into stored sessions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from shoptrail import schemas
from shoptrail.functions.times import utc_date
from shoptrail.operators.constraints import conform, warehouse_cast_sql
from shoptrail.operators.sessions import session_measures, with_duration_and_conversion
from shoptrail.schemas import WAREHOUSE_KEY

_VALUE_COLUMNS = [
    name
    for name in schemas.WAREHOUSE_SESSIONS.names
    if name not in (*WAREHOUSE_KEY, "loaded_at")
]


def get_latest_versions(valid_rows: DataFrame) -> DataFrame:
    """Deduplicate staged rows, keeping the latest ``loaded_at`` per key.

    ``copies`` is the key's staged row count. ``in_conflict`` is true if rows tied for the latest
    timestamp differ after rounding, which is detected by comparing their maximum and minimum.
    """
    value_struct = f"struct({', '.join(_VALUE_COLUMNS)}) AS value"
    versions = (
        conform(valid_rows)
        .groupBy(*WAREHOUSE_KEY)
        .agg(
            expr(f"max(struct(loaded_at, {value_struct})) AS greatest"),
            expr(
                f"min(struct(-unix_micros(loaded_at) AS age, {value_struct})) AS least"
            ),
            expr("count(*) AS copies"),
        )
    )
    return versions.selectExpr(
        *WAREHOUSE_KEY,
        "greatest.loaded_at",
        "greatest.value.*",
        "NOT (greatest.value <=> least.value) AS in_conflict",
        "copies",
    )


def upsert_changes(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return candidates that are new or strictly newer than the stored row, with an ``action``."""
    stored_times = stored.selectExpr(*WAREHOUSE_KEY, "loaded_at AS stored_at")
    return (
        candidates.join(stored_times, WAREHOUSE_KEY, "left")
        .filter("stored_at IS NULL OR loaded_at > stored_at")
        .selectExpr(
            *schemas.WAREHOUSE_SESSIONS.names,
            "if(stored_at IS NULL, 'inserted', 'updated') AS action",
        )
    )


def aggregate_late_events(clean_events: DataFrame) -> DataFrame:
    """Aggregate events that arrived in a later day's batch into sessions keyed by event date.

    ``several_users`` flags a session ID whose late events have conflicting user IDs.
    """
    late_events = clean_events.filter(utc_date("event_time") < col("etl_date"))
    user_sessions = session_measures(
        late_events.withColumn("etl_date", utc_date("event_time"))
    )
    return user_sessions.groupBy(*WAREHOUSE_KEY).agg(
        expr("min(user_id) AS user_id"),
        expr("count(*) > 1 AS several_users"),
        expr("sum(event_count) AS event_count"),
        expr("sum(purchase_count) AS purchase_count"),
        expr("sum(total_revenue) AS total_revenue"),
        expr("min(session_start) AS session_start"),
        expr("max(session_end) AS session_end"),
    )


def merge_late_sessions(
    late: DataFrame, stored: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Merge late sessions into their stored rows, with an ``action`` and any rejection ``reason``.

    The measures of the late events alone remain available in the ``late`` struct.
    """
    joined = late.selectExpr(*WAREHOUSE_KEY, "struct(*) AS late").join(
        stored.selectExpr(*WAREHOUSE_KEY, "struct(*) AS stored"), WAREHOUSE_KEY, "left"
    )
    merged = joined.selectExpr(
        *WAREHOUSE_KEY,
        "late",
        "late.user_id",
        "stored.device",
        "late.event_count + coalesce(stored.event_count, 0) AS event_count",
        "late.purchase_count + coalesce(stored.purchase_count, 0) AS purchase_count",
        "try_cast(late.total_revenue AS decimal(20,2)) + coalesce(stored.total_revenue, 0)"
        " AS total_revenue",
        "least(late.session_start, stored.session_start) AS session_start",
        "greatest(late.session_end, stored.session_end) AS session_end",
        "late.several_users OR late.user_id <> stored.user_id AS several_users",
        "if(stored IS NULL, 'inserted', 'updated') AS action",
    )
    additive_cols = ("event_count", "purchase_count", "total_revenue")
    overflows = " OR ".join(
        f"{warehouse_cast_sql(name)} IS NULL" for name in additive_cols
    )
    reason = f"CASE WHEN several_users THEN 'several_users' WHEN {overflows} THEN 'overflow' END"
    timestamped = with_duration_and_conversion(merged).withColumn(
        "loaded_at", lit(loaded_at)
    )
    return conform(timestamped, "action", f"{reason} AS reason", "late")


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the stored sessions with ``changes`` upserted by key."""
    columns = schemas.WAREHOUSE_SESSIONS.names
    unchanged = stored.join(changes, WAREHOUSE_KEY, "left_anti")
    return unchanged.select(*columns).union(changes.select(*columns))
