"""Period rollups, trends and anomaly detection for daily KPIs.

Unpartitioned windows only run on data already aggregated to one row per day. Windows partitioned
by user or session id contain at most one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    expr,
    lead,
    least,
    lit,
    percentile,
    trunc,
    try_divide,
    unix_date,
    weekday,
)

from shoptrail.functions.money import TOTAL_DECIMAL_TYPE, total
from shoptrail.functions.times import date_sequence, week_start
from shoptrail.operators import summary

ACTIVITY_WINDOWS = (1, 7, 28)

_GRAINS = ("week", "month", "all")


def loaded_date_spine(
    sessions: DataFrame, output_col: str, weekly: bool = False
) -> DataFrame:
    """Build a gapless date spine from the first load to the last, using Mondays if ``weekly``."""
    day = week_start("etl_date") if weekly else col("etl_date")
    dates = date_sequence(F.min(day), F.max(day), 7 if weekly else 1)
    return sessions.agg(dates.alias("span")).select(explode("span").alias(output_col))


def period_summary(sessions: DataFrame) -> DataFrame:
    """Roll up KPIs by week, by month and over all history.

    Distinct counts are not additive across days, so each id is counted only on the day it is
    first seen in each period, and those counts are summed.
    """
    user_days = sessions.select("user_id", "etl_date").distinct()
    per_day = (
        sessions.groupBy("etl_date")
        .agg(*summary.additive_aggregates())
        .join(_count_first_seen(sessions, "session_id", "sessions"), "etl_date")
        .join(_count_first_seen(user_days, "user_id", "users"), "etl_date")
    )
    grains = ", ".join(
        f"'{grain}', {_period_start_sql(grain, 'etl_date')}, sessions_{grain}, users_{grain}"
        for grain in _GRAINS
    )
    periods = (
        per_day.selectExpr(
            "*", f"stack({len(_GRAINS)}, {grains}) AS (grain, period, ids, users)"
        )
        .groupBy("grain", "period")
        .agg(
            expr("min(etl_date) AS first_day"),
            expr("count(*) AS loaded_days"),
            expr("sum(ids) AS total_sessions"),
            expr("sum(users) AS unique_users"),
            *summary.rollup_aggregates(),
        )
    )
    return summary.with_rounded_kpis(periods).selectExpr(
        "grain",
        "coalesce(period, first_day) AS period_start",
        "loaded_days",
        "total_sessions",
        "unique_users",
        "total_events",
        "total_purchases",
        "total_revenue",
        "conversion_rate_pct",
    )


def _period_start_sql(grain: str, date_col: str) -> str:
    return "CAST(NULL AS date)" if grain == "all" else f"trunc({date_col}, '{grain}')"


def _count_first_seen(daily_ids: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Count the ids first seen on each day within its week, its month and all history."""
    with_last_seen = daily_ids.selectExpr(
        "etl_date",
        f"lag(etl_date) OVER (PARTITION BY {id_col} ORDER BY etl_date) AS last_seen",
    )
    return with_last_seen.groupBy("etl_date").agg(
        *(
            expr(
                f"count_if(last_seen IS NULL OR last_seen < {_period_start_sql(grain, 'etl_date')})"
                f" AS {prefix}_{grain}"
            )
            for grain in _GRAINS
        )
    )


def rolling_active_users(sessions: DataFrame) -> DataFrame:
    """Count exact distinct users over the trailing 1, 7 and 28 days for every calendar day.

    Each active day starts an interval that ends at the user's next active day, capped at the
    longest window. Intervals are counted by start date and length, so only the aggregated counts
    are exploded across dates.
    """
    max_window_days = max(ACTIVITY_WINDOWS)
    next_active_day = lead("etl_date").over(
        Window.partitionBy("user_id").orderBy("etl_date")
    )
    interval_days = least(datediff(next_active_day, "etl_date"), lit(max_window_days))
    interval_counts = (
        sessions.select("user_id", "etl_date")
        .distinct()
        .select("etl_date", interval_days.alias("days"))
        .groupBy("etl_date", "days")
        .count()
    )
    active_users = (
        interval_counts.selectExpr("*", "explode(sequence(0, days - 1)) AS age")
        .groupBy(expr("date_add(etl_date, age) AS report_date"))
        .agg(
            *(
                expr(f"sum(if(age < {n}, count, 0)) AS users_{n}d")
                for n in ACTIVITY_WINDOWS
            )
        )
    )
    return (
        loaded_date_spine(sessions, "report_date")
        .join(active_users, "report_date", "left")
        .fillna(0)
        .withColumn("stickiness", try_divide("users_1d", f"users_{max_window_days}d"))
    )


def revenue_trends(sessions: DataFrame) -> DataFrame:
    """Compute daily revenue with its 7-day average, week-on-week ratio and month-to-date total.

    Days that were never loaded are excluded as missing data rather than counted as zero.
    """
    daily = sessions.groupBy("etl_date").agg(total("total_revenue").alias("revenue"))
    date_window = Window.orderBy(unix_date("etl_date"))
    month_window = Window.partitionBy(trunc("etl_date", "month")).orderBy("etl_date")
    revenue = col("revenue").cast("double")
    return daily.withColumns(
        {
            "average_7d": avg(revenue).over(date_window.rangeBetween(-6, 0)),
            "week_ratio": try_divide(
                revenue, F.max(revenue).over(date_window.rangeBetween(-7, -7))
            ),
            "month_to_date": F.sum("revenue")
            .over(month_window)
            .cast(TOTAL_DECIMAL_TYPE),
        }
    )


def kpi_anomalies(
    sessions: DataFrame,
    lookback_weeks: int = 8,
    min_ratio: float = 0.6,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Flag anomalies in daily sessions, users and revenue against the prior same-weekday median.

    A baseline requires at least three observations in the previous ``lookback_weeks`` weeks.
    """
    metrics = ["sessions", "users", "revenue"]
    daily = sessions.groupBy("etl_date").agg(
        expr("double(count(*)) AS sessions"),
        expr("double(count(DISTINCT user_id)) AS users"),
        total("total_revenue").cast("double").alias("revenue"),
    )
    baseline_window = (
        Window.partitionBy("metric", weekday("etl_date"))
        .orderBy(unix_date("etl_date"))
        .rangeBetween(-7 * lookback_weeks, -1)
    )
    ratio = col("ratio")
    return (
        daily.unpivot("etl_date", metrics, "metric", "value")
        .withColumns(
            {
                "history_days": count("*").over(baseline_window).cast("int"),
                "baseline": percentile("value", 0.5).over(baseline_window),
            }
        )
        .withColumn("baseline", expr("if(history_days >= 3, baseline, NULL)"))
        .withColumn("ratio", expr("if(baseline > 0, value / baseline, NULL)"))
        .withColumn(
            "anomalous", ((ratio > max_ratio) | (ratio < min_ratio)).eqNullSafe(True)
        )
    )
