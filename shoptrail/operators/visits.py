"""Sessionize each user's events into visits by inactivity gap, ignoring the shop's session ids."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros, when

from shoptrail.functions.times import to_micros, time_slot

INACTIVITY = timedelta(minutes=30)


def activity_slot(gap: timedelta = INACTIVITY) -> Column:
    """Bucket ``event_time`` into slots of length ``gap``.

    A user's events within a slot always belong to the same visit. Pre-aggregating by slot limits
    each user to one row per slot, regardless of event volume.
    """
    return time_slot("event_time", gap).alias("slot")


def with_visit_number(spans: DataFrame, gap: timedelta = INACTIVITY) -> DataFrame:
    """Add a per-user ``visit_no`` to each activity span (``visit_start`` to ``visit_end``).

    A span begins a new visit if it starts more than ``gap`` after all earlier ones have ended.
    """
    window = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    max_prev_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = unix_micros("visit_start") - unix_micros(max_prev_end) <= to_micros(
        gap
    )
    visit_number = F.sum("_begins").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged = spans.withColumn("_begins", when(is_same_visit, 0).otherwise(1))
    return flagged.withColumn("visit_no", visit_number).drop("_begins")
