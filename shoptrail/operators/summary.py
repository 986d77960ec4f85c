"""Daily KPIs and the reports derived from them.

All functions operate on warehouse sessions, where session ids are unique within a day. A day's
row count therefore equals its distinct session count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, expr

from shoptrail import schemas
from shoptrail.functions.money import percentage, total
from shoptrail.functions.times import is_in_days
from shoptrail.sources.scratch import distinct_days

DASHBOARD_METRICS = (
    "total_sessions",
    "conversion_rate_pct",
    "total_revenue",
    "unique_users",
)

# Base metrics for the KPIs. Unlike the KPIs, they can be summed across subsets of a day.
ADDITIVE_METRICS = {
    "session_rows": "count(*)",
    "converted_rows": "count_if(converted)",
    "total_events": "sum(event_count)",
    "total_purchases": "sum(purchase_count)",
    "exact_revenue": "sum(total_revenue)",
}


def additive_aggregates() -> list[Column]:
    """Return expressions that compute ``ADDITIVE_METRICS`` for a group of sessions."""
    return [
        expr(f"{aggregate} AS {name}") for name, aggregate in ADDITIVE_METRICS.items()
    ]


def rollup_aggregates() -> list[Column]:
    """Return expressions that roll up partial aggregates of ``ADDITIVE_METRICS``."""
    return [expr(f"sum({name}) AS {name}") for name in ADDITIVE_METRICS]


def with_rounded_kpis(metrics: DataFrame) -> DataFrame:
    """Add revenue in whole units and the conversion rate, rounding half away from zero."""
    return metrics.withColumns(
        {
            "total_revenue": col("exact_revenue").cast("decimal(20,0)"),
            "conversion_rate_pct": percentage(
                col("converted_rows"), col("session_rows")
            ),
        }
    )


def daily_kpis(sessions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the daily summary columns and their underlying additive metrics, unsorted."""
    daily_metrics = sessions.groupBy("etl_date").agg(
        *additive_aggregates(),
        expr("count(DISTINCT user_id) AS unique_users"),
        *extra_aggs,
    )
    return with_rounded_kpis(daily_metrics).withColumn(
        "total_sessions", col("session_rows")
    )


def daily_summary(sessions: DataFrame) -> DataFrame:
    """Return daily sessions, users, events, purchases, revenue and conversion, newest first."""
    return (
        daily_kpis(sessions)
        .select(*schemas.DAILY_SUMMARY.names)
        .orderBy(desc("etl_date"))
    )


def latest_days(sessions: DataFrame, num_days: int) -> DataFrame:
    """Return the summary of the latest ``num_days`` loaded days, newest first, skipping gaps.

    The days are resolved first, so only their sessions are aggregated and a table partitioned
    by day benefits from partition pruning.
    """
    recent_days = distinct_days(sessions, "etl_date")[::-1][:num_days]
    return daily_summary(sessions.filter(is_in_days("etl_date", recent_days))).limit(
        num_days
    )


def metric_series(summary: DataFrame, metric: str) -> DataFrame:
    """Return one metric of the daily summary as a time series, oldest first."""
    return summary.select(col("etl_date").alias("time"), metric).orderBy("time")


def dashboard_series(summary: DataFrame) -> DataFrame:
    """Unpivot the four dashboard metrics into long format, ordered by metric and time."""
    metric_exprs = (
        f"CAST({name} AS decimal(22,2)) AS {name}" for name in DASHBOARD_METRICS
    )
    return (
        summary.selectExpr("etl_date AS time", *metric_exprs)
        .unpivot("time", list(DASHBOARD_METRICS), "metric", "value")
        .select("metric", "time", "value")
        .orderBy("metric", "time")
    )


def preview_sessions(sessions: DataFrame, day: date, limit: int = 5) -> DataFrame:
    """Return a deterministic preview of a day: the first ``limit`` sessions ordered by id."""
    return (
        sessions.filter(is_in_days("etl_date", [day]))
        .orderBy("session_id")
        .limit(limit)
    )


def stored_totals(sessions: DataFrame) -> DataFrame:
    """Return the row count and revenue per day, for load validation."""
    return sessions.groupBy("etl_date").agg(
        count("*").alias("rows_stored"), total("total_revenue").alias("revenue_stored")
    )


def register_views(sessions: DataFrame) -> DataFrame:
    """Register the ``session_stats`` and ``daily_summary`` temp views and return the summary."""
    sessions.createOrReplaceTempView("session_stats")
    summary = daily_summary(sessions)
    summary.createOrReplaceTempView("daily_summary")
    return summary
