"""Streaming sessionization and conversion jobs in which late events can revise earlier results."""

from datetime import date, timedelta
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, struct, when
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import schemas
from shoptrail.functions.events import (
    CART,
    PURCHASE,
    is_type,
    all_not_null,
    sales_revenue,
)
from shoptrail.functions.times import shift_timestamp, utc_date
from shoptrail.operators.visits import activity_slot, with_visit_number
from shoptrail.sources.scratch import distinct_days
from shoptrail.streaming.base import StreamJob, filter_by_keys
from shoptrail.streaming.logs import DayLog, current


def _with_adjacent_days(days: list[date]) -> list[date]:
    ordinals = {day.toordinal() + offset for day in days for offset in (-1, 0, 1)}
    return [
        date.fromordinal(n) for n in sorted(ordinals) if 1 <= n <= date.max.toordinal()
    ]


class InactivityVisits(StreamJob):
    """Sessionizes events on a 30-minute inactivity gap, merging visits bridged by a late event.

    Spark's ``session_window`` would need a watermark or rewrite all visits on every trigger, and
    it shuffles all of a user's events to one task. Instead, each micro-batch is pre-aggregated
    into 30-minute slots and merged with its users' stored visits. Visits are partitioned by end
    date, so those that ended well before the micro-batch's earliest event are pruned.
    """

    input_schema = schemas.LAKE_EVENTS

    _KEY = ("end_day", "user_id", "visit_start")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._visits = DayLog(
            spark,
            f"{folder}/visits",
            "end_day date, user_id string, visit_start timestamp, visit_end timestamp,"
            " events long, revenue double, superseded boolean",
            "end_day",
            merge=partial(current, key=self._KEY),
        )

    def writers(self, rows: DataFrame) -> list[DataStreamWriter]:
        """Upsert each micro-batch's new or changed visits and tombstone those they supersede."""
        return [
            rows.filter(all_not_null("user_id")).writeStream.foreachBatch(self._process)
        ]

    def result(self) -> DataFrame:
        """Return one row per visit."""
        return self._live(self._visits.versions())

    def _live(self, versions_df: DataFrame) -> DataFrame:
        return (
            current(versions_df, self._KEY)
            .filter("NOT superseded")
            .drop("end_day", "superseded")
        )

    def _process(self, events_df: DataFrame, batch_id: int) -> None:
        event_days = distinct_days(
            events_df.select(utc_date("event_time").alias("day")), "day"
        )
        if not event_days:
            return
        days = _with_adjacent_days(event_days)
        end_days = [day for day in self._visits.days() if day >= days[0]]
        # Visits only grow, so if an older version passes this filter, the latest one does too.
        candidates_df = self._visits.versions(end_days, before=batch_id).filter(
            _overlaps_days(days)
        )
        stored_df = self._live(
            filter_by_keys(candidates_df, events_df.select("user_id"))
        )
        slots_df = events_df.groupBy("user_id", activity_slot()).agg(
            expr("min(event_time) AS visit_start"),
            expr("max(event_time) AS visit_end"),
            expr("count(*) AS events"),
            sales_revenue().alias("revenue"),
        )
        self._visits.write(self._changes(slots_df, stored_df), batch_id)

    @staticmethod
    def _changes(slots_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return visits with a new slot, plus a ``superseded`` tombstone for each obsolete key."""
        key = struct(utc_date("visit_end").alias("end_day"), "visit_start")
        spans_df = slots_df.unionByName(
            stored_df.withColumn("old_key", key), allowMissingColumns=True
        )
        changed_df = (
            with_visit_number(spans_df)
            .groupBy("user_id", "visit_no")
            .agg(
                expr("min(visit_start) AS visit_start"),
                expr("max(visit_end) AS visit_end"),
                expr("sum(events) AS events"),
                expr("sum(revenue) AS revenue"),
                expr("collect_list(old_key) AS old_keys"),
                expr("count(slot) AS new_slots"),
            )
            .filter("new_slots > 0")
            .withColumn("new_key", key)
        )
        return changed_df.selectExpr(
            "*", "explode(array_union(array(new_key), old_keys)) AS key"
        ).selectExpr(
            "user_id",
            "key.*",
            "visit_end",
            "events",
            "revenue",
            "key <> new_key AS superseded",
        )


def _overlaps_days(days: list[date]) -> Column:
    """Build a Parquet pushdown predicate for visits overlapping ``days`` (sorted ascending)."""
    conditions = []
    for _, group in groupby(
        enumerate(days), lambda entry: entry[1].toordinal() - entry[0]
    ):
        consecutive_days = [day for _, day in group]
        conditions.append(
            f"visit_end >= TIMESTAMP '{consecutive_days[0]} 00:00:00Z'"
            f" AND visit_start <= TIMESTAMP '{consecutive_days[-1]} 23:59:59.999999Z'"
        )
    return expr(" OR ".join(conditions))


class CartToPurchase(StreamJob):
    """Matches each cart event to the user's first purchase of the product within 30 minutes.

    Either side may arrive first and arbitrarily late, which rules out a watermarked stream join.
    The state store keeps cart and purchase times per user, product and 30-minute period, and each
    micro-batch recomputes matches only for the periods it updates.
    """

    input_schema = schemas.LAKE_EVENTS

    PATIENCE = timedelta(minutes=30)

    _INTEREST = ("user_id", "product_id")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._carts = DayLog(
            spark,
            f"{folder}/carts",
            "day date, user_id string, product_id string, carted_at timestamp,"
            " purchased_at timestamp",
            "day",
            merge=partial(current, key=["day", *self._INTEREST, "carted_at"]),
        )

    def writers(self, rows: DataFrame) -> list[DataStreamWriter]:
        """Upsert the carts of each 30-minute period that receives a cart or purchase event."""
        period_micros = self.PATIENCE // timedelta(microseconds=1)
        period_start = f"(unix_micros(event_time) - pmod(unix_micros(event_time), {period_micros}))"
        # Purchases can also match the previous period's carts, which only need the earliest one.
        periods_expr = f"explode(if(is_cart, array({period_start}), array({period_start}, {period_start} - {period_micros})))"
        periods_df = (
            rows.filter(is_type(CART, PURCHASE) & all_not_null(*self._INTEREST))
            .withColumn("is_cart", is_type(CART))
            .withColumn("period", expr(periods_expr))
            .groupBy(*self._INTEREST, "period")
            .agg(
                expr(
                    f"collect_set(if(period = {period_start}, struct(event_time, is_cart), NULL)) AS own"
                ),
                expr(
                    f"min(if(period = {period_start}, NULL, event_time)) AS first_after"
                ),
            )
        )
        return [periods_df.writeStream.outputMode("update").foreachBatch(self._process)]

    def result(self) -> DataFrame:
        """Return one row per user, product and cart time."""
        return self._carts.read().selectExpr(
            *self._INTEREST,
            "carted_at",
            "purchased_at",
            "purchased_at IS NOT NULL AS converted",
        )

    def _process(self, periods_df: DataFrame, batch_id: int) -> None:
        desc_window = Window.partitionBy(*self._INTEREST, "period").orderBy(
            desc("event_time")
        )
        next_purchase_time = F.min(expr("if(is_cart, NULL, event_time)")).over(
            desc_window
        )
        in_conversion_window = col("purchase") <= shift_timestamp(
            "event_time", self.PATIENCE
        )
        carts_df = (
            periods_df.selectExpr(
                *self._INTEREST, "period", "first_after", "inline(own)"
            )
            .withColumn("purchase", coalesce(next_purchase_time, "first_after"))
            .filter("is_cart")
            .select(
                utc_date("event_time").alias("day"),
                *self._INTEREST,
                col("event_time").alias("carted_at"),
                when(in_conversion_window, col("purchase")).alias("purchased_at"),
            )
        )
        self._carts.write(carts_df, batch_id)
