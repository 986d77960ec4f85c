"""Audits of the raw daily feed."""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, when

from shoptrail import schemas
from shoptrail.functions.text import blank_to_null
from shoptrail.functions.times import parse_feed_time, utc_date
from shoptrail.operators.columns import with_computed

EXPECTED_TIME_SHAPES = ("9999-99-99 99:99:99+99:99", "9999-99-99 99:99:99-99:99")


def column_profile(feed: DataFrame) -> DataFrame:
    """Profile each raw column per day: missing count, exact distinct count and min/max length.

    Values are not normalized, so an upstream change in case or padding shows up in the metrics.
    """
    value_counts = (
        feed.unpivot("batch_date", list(schemas.EVENT_COLUMNS), "column_name", "value")
        .groupBy(
            "batch_date", "column_name", blank_to_null(col("value")).alias("value")
        )
        .count()
    )
    return value_counts.groupBy("batch_date", "column_name").agg(
        expr("sum(count) AS day_rows"),
        expr("sum(if(value IS NULL, count, 0)) AS missing_rows"),
        expr("count(value) AS distinct_values"),
        expr("min(length(value)) AS min_length"),
        expr("max(length(value)) AS max_length"),
    )


def time_formats(feed: DataFrame) -> DataFrame:
    """Count rows per day and timestamp format (digits masked as 9), with each format's first batch.

    A format change makes cleaning drop nearly every row; this audit identifies the new format.
    """
    # Fast path: matching the common format is ten times faster than calling translate().
    common_shape = EXPECTED_TIME_SHAPES[0]
    is_common_shape = col("event_time").rlike(
        rf"^{re.escape(common_shape).replace('9', '[0-9]')}\z"
    )
    masked = expr("translate(coalesce(event_time, ''), '012345678', '999999999')")
    shape = when(is_common_shape, common_shape).otherwise(masked)
    shape_counts = feed.groupBy("batch_date", shape.alias("shape")).agg(
        count("*").alias("shape_rows")
    )
    daily_counts = shape_counts.groupBy("batch_date").agg(
        F.sum("shape_rows").alias("day_rows")
    )
    return shape_counts.join(daily_counts, "batch_date").select(
        "batch_date",
        "shape",
        "shape_rows",
        expr("shape_rows / day_rows AS share"),
        col("shape").isin(*EXPECTED_TIME_SHAPES).alias("expected"),
        F.min("batch_date").over(Window.partitionBy("shape")).alias("first_batch"),
    )


def arrival_delays(feed: DataFrame) -> DataFrame:
    """Count each batch's events by arrival delay in days (negative for future-dated events)."""
    parsed = with_computed(feed, event_time=parse_feed_time(col("event_time")))
    days_late = datediff("batch_date", utc_date("event_time"))
    counts = (
        parsed.filter("event_time IS NOT NULL")
        .groupBy("batch_date", days_late.alias("days_late"))
        .agg(
            expr("count(*) AS events"),
            expr("count_if(event_type = 'purchase') AS purchase_events"),
        )
    )
    return counts.withColumn(
        "share", expr("events / sum(events) OVER (PARTITION BY batch_date)")
    )
