"""Session duration, timing and concurrency metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, row_number, unix_date, weekday

from shoptrail.functions.money import total
from shoptrail.functions.times import (
    minutes_between,
    second_of_day,
    time_bucket,
    utc_date,
)
from shoptrail.operators.ordered import RunningAggregate, with_running_aggregates
from shoptrail.sources.scratch import materialize


def stitch_midnight_sessions(sessions: DataFrame) -> DataFrame:
    """Merge rows with the same session id and user on consecutive days into one session."""
    # A session id has one row per day, so the window size is bounded by the number of days.
    session_window = Window.partitionBy("session_id", "user_id").orderBy("etl_date")
    island_id = unix_date("etl_date") - row_number().over(session_window)
    return (
        sessions.withColumn("run", island_id)
        .groupBy("session_id", "user_id", "run")
        .agg(
            expr("min(etl_date) AS first_date"),
            expr("max(etl_date) AS last_date"),
            expr("count(*) AS day_rows"),
            expr("coalesce(sum(event_count), 0) AS event_count"),
            expr("coalesce(sum(purchase_count), 0) AS purchase_count"),
            total("total_revenue").alias("total_revenue"),
            expr("min(session_start) AS session_start"),
            expr("max(session_end) AS session_end"),
            minutes_between(F.min("session_start"), F.max("session_end")).alias(
                "session_duration_min"
            ),
            expr("count_if(converted) > 0 AS converted"),
        )
        .drop("run")
    )


def session_engagement(sessions: DataFrame) -> DataFrame:
    """Compute bounce rate, session depth and duration percentiles by day and conversion status.

    Percentiles are exact and computed from counts per distinct duration. Durations are stored to
    a hundredth of a minute, so their cardinality stays bounded as traffic grows.
    """
    per_duration = sessions.groupBy(
        "etl_date",
        expr("coalesce(converted, false) AS converted"),
        "session_duration_min",
    ).agg(
        expr("count(*) AS sessions"),
        expr("count(event_count) AS counted"),
        expr("count_if(event_count = 1) AS bounces"),
        expr("sum(event_count) AS events"),
    )
    percentiles = (
        "percentile(double(session_duration_min), array(0.5, 0.9, 0.99), sessions)"
    )
    return (
        per_duration.groupBy("etl_date", "converted")
        .agg(
            expr("sum(sessions) AS total_sessions"),
            expr("try_divide(sum(bounces), sum(counted)) AS bounce_rate"),
            expr("try_divide(sum(events), sum(counted)) AS mean_events"),
            expr(f"{percentiles} AS minutes"),
        )
        .selectExpr(
            "etl_date",
            "converted",
            "total_sessions AS sessions",
            "bounce_rate",
            "mean_events",
            "minutes[0] AS p50_min",
            "minutes[1] AS p90_min",
            "minutes[2] AS p99_min",
        )
    )


def hour_of_week_traffic(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, users, revenue and conversion rate for all 168 UTC hours of the week.

    Weekdays are numbered from Monday = 1.
    """
    hour_of_day = floor(second_of_day("session_start") / 3600)
    hour_of_week = weekday(utc_date("session_start")) * 24 + hour_of_day
    hourly_stats = (
        sessions.filter("session_start IS NOT NULL")
        .groupBy(hour_of_week.alias("id"))
        .agg(
            expr("count(*) AS sessions"),
            expr("count(DISTINCT user_id) AS users"),
            total("total_revenue").alias("revenue"),
            expr("count_if(converted) / count(*) AS conversion_rate"),
        )
    )
    all_hours = sessions.sparkSession.range(7 * 24, numPartitions=1)
    return all_hours.join(hourly_stats, "id", "left").selectExpr(
        "int(id div 24 + 1) AS weekday",
        "int(id % 24) AS hour_of_day",
        "coalesce(sessions, 0) AS sessions",
        "coalesce(users, 0) AS users",
        "coalesce(revenue, 0) AS revenue",
        "conversion_rate",
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Return each UTC day's peak concurrency, measured at session starts, and when it occurred.

    Session intervals include both endpoints. Concurrency at a timestamp is the number of starts
    at or before it minus the number of ends strictly before it.
    """
    boundaries = sessions.filter("session_end >= session_start").selectExpr(
        "stack(2, session_start, 1, 0, session_end, 0, 1) AS (at, starts, ends)"
    )
    counts = boundaries.groupBy("at").agg(
        expr("sum(starts) AS starts"), expr("sum(ends) AS ends")
    )
    open_sessions = RunningAggregate("sum", "starts - ends")
    concurrency = with_running_aggregates(
        materialize(counts), [], "at", time_bucket("at"), left_open=open_sessions
    )
    return (
        concurrency.filter("starts > 0")
        .groupBy(utc_date("at").alias("start_date"))
        .agg(
            expr("sum(starts) AS sessions_started"),
            expr("max(left_open + ends) AS peak_sessions"),
            expr("max_by(at, struct(left_open + ends, -unix_micros(at))) AS peak_time"),
        )
    )
