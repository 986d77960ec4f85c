"""Streaming aggregations by session, day, hourly window and first-time buyer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.functions.events import (
    CART,
    VIEW,
    is_sale,
    is_type,
    all_not_null,
    sales_revenue,
)
from shoptrail.functions.money import sum_prices
from shoptrail.functions.times import day_literal
from shoptrail.operators import summary
from shoptrail.operators.cleaning import clean_events
from shoptrail.operators.sessions import merge_session_parts, session_measures
from shoptrail.settings import Settings
from shoptrail.sources.scratch import materialize
from shoptrail.streaming.base import (
    StreamJob,
    cached,
    is_new_key,
    filter_by_keys,
    with_batch_time,
)
from shoptrail.streaming.logs import DayLog, KeyedLog


class SessionFacts(StreamJob):
    """Maintains session facts from the raw feed, using the batch job's cleaning and measures.

    All measures are mergeable, so the job is stateless and never drops late events: each
    micro-batch writes partial aggregates per session, and the table merges them.
    """

    input_schema = schemas.FEED_EVENTS

    def __init__(self, spark: SparkSession, folder: str, settings: Settings):
        super().__init__(spark, folder)
        self.settings = settings
        fields = [
            f for f in schemas.SESSION_FACTS if f.name not in ("device", "loaded_at")
        ]
        self._sessions = DayLog(
            spark,
            f"{folder}/sessions",
            StructType(fields),
            "etl_date",
            merge=merge_session_parts,
        )

    def writers(self, rows: DataFrame) -> list[DataStreamWriter]:
        """Aggregate each micro-batch's clean events into their sessions."""
        return [
            clean_events(rows, self.settings).writeStream.foreachBatch(self._process)
        ]

    def result(self) -> DataFrame:
        """Return one row per batch date, session ID and user."""
        return self._sessions.read()

    def _process(self, clean_df: DataFrame, batch_id: int) -> None:
        self._sessions.write(session_measures(clean_df), batch_id)


class DailySummary(StreamJob):
    """Updates the daily KPIs as warehouse sessions are inserted.

    Spark does not support exact distinct counts on streams, so the state store tracks each day's
    users alongside its totals, and a micro-batch increments the count only for unseen users.
    """

    input_schema = schemas.WAREHOUSE_SESSIONS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = KeyedLog(
            spark,
            f"{folder}/totals",
            "etl_date date, session_rows long, converted_rows long, total_events long,"
            " total_purchases long, exact_revenue decimal(32,2), unique_users long",
            ["etl_date"],
        )

    def writers(self, rows: DataFrame) -> list[DataStreamWriter]:
        """Upsert the totals for the days affected by each micro-batch."""
        # Count each session twice: under its user, and under a null user for the daily total.
        exploded_df = with_batch_time(rows).withColumn(
            "user", F.expr("explode(array(user_id, NULL))")
        )
        changed_df = exploded_df.groupBy("etl_date", "user").agg(
            *summary.additive_aggregates(), is_new_key()
        )
        return [changed_df.writeStream.outputMode("update").foreachBatch(self._process)]

    def result(self) -> DataFrame:
        """Return the daily summary."""
        kpis_df = summary.with_rounded_kpis(self._totals.read())
        renamed_df = kpis_df.withColumnRenamed("session_rows", "total_sessions")
        return renamed_df.select(*schemas.DAILY_SUMMARY.names)

    def _process(self, changed_df: DataFrame, batch_id: int) -> None:
        daily_df = changed_df.groupBy("etl_date").agg(
            *(
                F.expr(f"max(if(user IS NULL, {name}, NULL)) AS {name}")
                for name in summary.ADDITIVE_METRICS
            ),
            F.expr("count_if(user IS NOT NULL AND is_new) AS new_users"),
        )
        previous_df = self._totals.read(before=batch_id).select(
            "etl_date", "unique_users"
        )
        totals_df = daily_df.join(previous_df, "etl_date", "left").withColumns(
            {
                "unique_users": F.expr("nvl(unique_users, 0) + new_users"),
                "exact_revenue": col("exact_revenue").cast("decimal(32,2)"),
            }
        )
        self._totals.write(totals_df.drop("new_users"), batch_id)


class SlidingTraffic(StreamJob):
    """Aggregates traffic and sales over one-hour event-time windows that slide every 15 minutes."""

    input_schema = schemas.LAKE_EVENTS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._windows = KeyedLog(
            spark,
            f"{folder}/windows",
            "window_start timestamp, window_end timestamp, events long, views long, carts long,"
            " purchases long, revenue double",
            ["window_start"],
        )

    def writers(self, rows: DataFrame) -> list[DataStreamWriter]:
        """Upsert the totals of each window that receives events."""
        return [rows.writeStream.foreachBatch(self._process)]

    def result(self) -> DataFrame:
        """Return one row per non-empty window."""
        return self._windows.read()

    def _process(self, events_df: DataFrame, batch_id: int) -> None:
        count_exprs = {
            "events": count("*"),
            "views": count_if(is_type(VIEW)),
            "carts": count_if(is_type(CART)),
            "purchases": count_if(is_sale()),
        }
        # Pre-aggregate into 15-minute buckets so only their totals are exploded into four windows.
        buckets_df = events_df.groupBy(
            window("event_time", "15 minutes").alias("quarter")
        ).agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            sales_revenue().alias("revenue"),
        )
        increments_df = buckets_df.selectExpr(
            "*", "explode(sequence(0, 2700, 900)) AS back"
        ).selectExpr(
            "timestamp_seconds(unix_seconds(quarter.start) - back) AS window_start",
            "timestamp_seconds(unix_seconds(quarter.start) - back + 3600) AS window_end",
            *count_exprs,
            "revenue",
            "true AS touched",
        )
        totals_df = (
            increments_df.unionByName(
                self._windows.read(before=batch_id), allowMissingColumns=True
            )
            .groupBy("window_start", "window_end")
            .agg(
                *(F.sum(name).alias(name) for name in count_exprs),
                sum_prices(col("revenue")).alias("revenue"),
                F.max("touched").alias("touched"),
            )
        )
        self._windows.write(totals_df.filter("touched").drop("touched"), batch_id)


class FirstTimeBuyers(StreamJob):
    """Tracks users who purchase after the latest warehouse date and have no conversions there."""

    input_schema = schemas.LAKE_EVENTS

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self.history = history
        self._buyers = KeyedLog(
            spark,
            f"{folder}/buyers",
            "user_id string, first_purchase_at timestamp, purchases long, revenue double,"
            " earlier_sessions long",
            ["user_id"],
        )

    def writers(self, rows: DataFrame) -> list[DataStreamWriter]:
        """Aggregate sales per user and join each micro-batch's updated users to their history.

        The history is aggregated to one row per user once, at job startup.
        """
        user_history_df = materialize(
            self.history.groupBy("user_id").agg(
                F.expr("count(*) AS earlier_sessions"),
                F.expr("count_if(converted) AS conversions"),
                F.expr("max(etl_date) AS last_day"),
            )
        )
        sales_df = rows.filter(is_sale() & all_not_null("user_id"))
        if last_day := user_history_df.select(F.max("last_day")).first()[0]:
            sales_df = sales_df.filter(col("event_date") > day_literal(last_day))
        buyers_df = sales_df.groupBy("user_id").agg(
            F.expr("min(event_time) AS first_purchase_at"),
            F.expr("count(*) AS purchases"),
            sales_revenue().alias("revenue"),
        )

        def write_first_time_buyers(changed_df: DataFrame, batch_id: int) -> None:
            with cached(changed_df):
                matched_history_df = filter_by_keys(
                    user_history_df, changed_df.select("user_id")
                )
                joined_df = changed_df.join(
                    matched_history_df, "user_id", "left"
                ).fillna(0)
                new_buyers_df = joined_df.filter("conversions = 0").drop(
                    "conversions", "last_day"
                )
                self._buyers.write(new_buyers_df, batch_id)

        return [
            buyers_df.writeStream.outputMode("update").foreachBatch(
                write_first_time_buyers
            )
        ]

    def result(self) -> DataFrame:
        """Return one row per first-time buyer."""
        return self._buyers.read()
