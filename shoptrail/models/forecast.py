"""Forecasting daily sessions and users."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    lag,
    lit,
    percentile,
    weekday,
)

from shoptrail.operators.summary import daily_kpis
from shoptrail.sources.scratch import create_local_df

METRICS = ("total_sessions", "unique_users")

_LEVEL_DAYS = 4 * 7


def forecast_traffic(sessions: DataFrame, cutoff: date, horizon: int = 14) -> DataFrame:
    """Forecast each metric for ``horizon`` days after ``cutoff``, with actuals where available.

    The log of each metric is modelled as a trend and weekday seasonality, both fitted on all days
    up to the cutoff, plus the level of the last four weeks. Each component is a median, making it
    robust to promotions and incomplete loads. Days that were never loaded are not imputed. All
    windows run over one row per day.
    """
    dates = [[cutoff + timedelta(days)] for days in range(1, horizon + 1)]
    daily = daily_kpis(sessions.filter(col("etl_date") <= dates[-1][0]))
    series = (
        daily.join(
            create_local_df(sessions.sparkSession, dates, "etl_date date"),
            "etl_date",
            "full",
        )
        .unpivot("etl_date", list(METRICS), "metric", "actual")
        .withColumn("day", datediff("etl_date", lit(cutoff)))
        .withColumn(
            "age", expr("max(if(day > 0, NULL, day)) OVER (PARTITION BY metric) - day")
        )
        .withColumn("known", expr("if(day <= 0, ln(actual), NULL)"))
    )
    by_metric = Window.partitionBy("metric")
    by_weekday = Window.partitionBy("metric", weekday("etl_date"))
    lagged = {
        name: lag(name, 4).over(by_weekday.orderBy("day")) for name in ("known", "day")
    }
    growth = (col("known") - lagged["known"]) / (col("day") - lagged["day"])
    fitted = (
        series.withColumn("growth", growth)
        .withColumn("trend", _median("growth", by_metric) * col("day"))
        .withColumn("usual", _median("known - trend", by_metric))
        .withColumn("effect", _median("known - trend - usual", by_weekday))
        .withColumn("recent", expr(f"if(age < {_LEVEL_DAYS}, known, NULL)"))
        .withColumn("level", _median("recent - trend - effect", by_metric))
    )
    return fitted.filter("day > 0").selectExpr(
        "etl_date AS forecast_date",
        "metric",
        "actual",
        "if(age IS NULL, 0, exp(level + trend + effect)) AS forecast",
    )


def _median(expression: str, window: WindowSpec) -> Column:
    return coalesce(percentile(expr(expression), 0.5).over(window), lit(0.0))
