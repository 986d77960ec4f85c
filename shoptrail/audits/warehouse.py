"""Audits of the stored sessions and of the changes a re-run would make to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    expr,
    first,
    lit,
    sort_array,
    struct,
)

from shoptrail.functions.money import total
from shoptrail.operators import summary
from shoptrail.operators.constraints import warehouse_cast_sql
from shoptrail.schemas import DAILY_SUMMARY

_FINGERPRINT_COLUMNS = (
    "session_id",
    "user_id",
    "event_count",
    "purchase_count",
    "total_revenue",
)

_COMPARED_COLUMNS = (
    "user_id",
    "device",
    "event_count",
    "purchase_count",
    "total_revenue",
    "session_start",
    "session_end",
    "session_duration_min",
    "converted",
)

# Conditions that flag a stored session as inconsistent. The table constraints catch none of them.
CONTRADICTIONS = {
    "missing_measure": "event_count IS NULL OR purchase_count IS NULL OR total_revenue IS NULL"
    " OR session_start IS NULL OR session_end IS NULL OR session_duration_min IS NULL"
    " OR converted IS NULL",
    "ends_before_start": "session_end < session_start",
    "wrong_duration": "abs(session_duration_min * 60"
    " - (unix_seconds(session_end) - unix_seconds(session_start))) > 0.3",
    "wrong_converted": "converted <> (purchase_count > 0)",
    "more_purchases_than_events": "purchase_count > event_count",
    "negative_revenue": "total_revenue < 0",
    "revenue_without_purchase": "total_revenue <> 0 AND purchase_count = 0",
}


def missing_day_runs(sessions: DataFrame) -> DataFrame:
    """Find date ranges with no stored sessions between the first and last loaded day."""
    # The unpartitioned window is safe because its input has only one row per day.
    with_next_date = (
        sessions.groupBy("etl_date")
        .count()
        .selectExpr(
            "*",
            "lead(etl_date) OVER (ORDER BY etl_date) AS next_date",
            "lead(count) OVER (ORDER BY etl_date) AS sessions_after",
        )
    )
    return with_next_date.selectExpr(
        "date_add(etl_date, 1) AS first_missing",
        "date_sub(next_date, 1) AS last_missing",
        "datediff(next_date, etl_date) - 1 AS days",
        "count AS sessions_before",
        "sessions_after",
    ).filter("days > 0")


def substituted_days(sessions: DataFrame) -> DataFrame:
    """Find pairs of days that share most of their sessions, a sign of a nearest-day fallback.

    A session occurs at most once per day, so its date list is bounded by the number of days.
    Sessions with the same list are aggregated before the list is exploded into date pairs.
    """
    day_lists = (
        sessions.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(sort_array(collect_list("etl_date")).alias("days"))
        .filter("size(days) > 1")
        .groupBy("days")
        .agg(count("*").alias("sessions"), total("total_revenue").alias("revenue"))
    )
    pairs = (
        day_lists.selectExpr("*", "posexplode(days) AS (position, earlier_date)")
        .selectExpr("*", "explode(slice(days, position + 2, size(days))) AS later_date")
        .groupBy("earlier_date", "later_date")
        .agg(
            F.sum("sessions").alias("matching_rows"),
            total("revenue").alias("repeated_revenue"),
        )
    )
    daily_counts = sessions.groupBy("etl_date").count()
    return (
        pairs.join(daily_counts.toDF("earlier_date", "earlier_rows"), "earlier_date")
        .join(daily_counts.toDF("later_date", "later_rows"), "later_date")
        .filter("2 * matching_rows > greatest(earlier_rows, later_rows)")
        .selectExpr(
            "earlier_date",
            "later_date",
            "matching_rows",
            "earlier_rows",
            "later_rows",
            "matching_rows = greatest(earlier_rows, later_rows) AS identical",
            "repeated_revenue",
        )
    )


def staged_differences(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """List the session-level changes a re-run would make to days that are both staged and stored.

    Staged values are first cast to the warehouse types; a failed cast always counts as a change.
    """
    join_keys = ["etl_date", "session_id"]
    common_dates = broadcast(
        staged.select("etl_date").distinct().intersect(stored.select("etl_date"))
    )
    new_sessions = (
        staged.filter("session_id IS NOT NULL")
        .join(common_dates, "etl_date", "left_semi")
        .groupBy(*join_keys)
        .agg(count("*").alias("copies"), first(struct(*_COMPARED_COLUMNS)).alias("new"))
        .select(*join_keys, "copies", "new.*")
    )
    old_sessions = stored.join(common_dates, "etl_date", "left_semi").select(
        *join_keys, struct(*_COMPARED_COLUMNS).alias("old")
    )
    column_diffs_sql = ", ".join(
        f"if({warehouse_cast_sql(name)} = old.{name} OR coalesce({name}, old.{name}) IS NULL,"
        f" NULL, '{name}')"
        for name in _COMPARED_COLUMNS
    )
    change_type_sql = (
        "CASE WHEN copies > 1 THEN 'repeated' WHEN old IS NULL THEN 'only_staged'"
        " WHEN copies IS NULL THEN 'only_stored' WHEN differing <> '' THEN 'changed' END"
    )
    return (
        new_sessions.join(old_sessions, join_keys, "full")
        .withColumn("differing", expr(f"concat_ws(',', {column_diffs_sql})"))
        .withColumn("change", expr(change_type_sql))
        .filter("change IS NOT NULL")
        .selectExpr(
            *join_keys,
            "change",
            "if(change = 'changed', differing, NULL) AS changed_columns",
        )
    )


def contradictory_sessions(sessions: DataFrame) -> DataFrame:
    """Return stored sessions with inconsistent measures, one row per session and ``fault``."""
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in CONTRADICTIONS.items()
    )
    return sessions.selectExpr(
        "etl_date", "session_id", "user_id", f"explode(array({checks_sql})) AS fault"
    ).filter("fault IS NOT NULL")


def load_delays(sessions: DataFrame, sla_hours: float = 6) -> DataFrame:
    """Measure load latency from the end of each day and count rows that exceed ``sla_hours``."""
    delay = "(unix_seconds(loaded_at) - (unix_date(etl_date) + 1L) * 86400) / 3600"
    return sessions.groupBy("etl_date").agg(
        expr("count(*) AS session_rows"),
        expr(f"min({delay}) AS first_after_hours"),
        expr(f"max({delay}) AS last_after_hours"),
        expr(f"count_if({delay} > {sla_hours}) AS overdue_rows"),
    )


def summary_excluding_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the daily summary without the given ``user_id`` values and count excluded sessions.

    Sessions are pre-aggregated per user and day, so high-volume excluded users do not skew
    the join.
    """
    excluded_users = (
        users.select("user_id").distinct().withColumn("excluded", lit(True))
    )
    per_user = sessions.groupBy("etl_date", "user_id").agg(
        *summary.additive_aggregates()
    )
    filter_clause = "FILTER (WHERE excluded IS NULL)"
    per_day = (
        per_user.join(excluded_users, "user_id", "left")
        .groupBy("etl_date")
        .agg(
            *(
                expr(f"sum({name}) {filter_clause} AS {name}")
                for name in summary.ADDITIVE_METRICS
            ),
            expr(f"count(*) {filter_clause} AS unique_users"),
            expr("sum(if(excluded, session_rows, 0)) AS excluded_sessions"),
        )
        .withColumn("total_sessions", expr("coalesce(session_rows, 0)"))
    )
    return summary.with_rounded_kpis(per_day).select(
        *DAILY_SUMMARY.names, "excluded_sessions"
    )
