"""Batch jobs and their reports, exposed as named queries over a snapshot."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail import schemas
from shoptrail.functions.text import parse_price
from shoptrail.operators import cleaning, constraints, slicing, summary
from shoptrail.plans import replay, transform
from shoptrail.plans.daily import DailyJob, build_run_log
from shoptrail.plans.export import export_days
from shoptrail.plans.layout import Layout
from shoptrail.sources import snapshot
from shoptrail.sources.scratch import distinct_days
from shoptrail.sources.snapshot import SETTINGS
from shoptrail.sources.tables import FrameByDay


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed events that pass the five cleaning rules, typed but otherwise unchanged."""
    return cleaning.clean_events(snapshot.feed_events(spark, data_dir), SETTINGS)


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid feed events, each with the first cleaning rule it fails."""
    feed = snapshot.feed_events(spark, data_dir)
    layout = Layout.in_scratch(spark)
    transform.quarantine_rejected(
        feed, distinct_days(feed, "batch_date"), layout, SETTINGS
    )
    return layout.rejected_events.read()


def replay_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, then replay events that were quarantined only for their timestamp format.

    Returns the stored facts for sessions with recovered events.
    """
    feed = snapshot.feed_events(spark, data_dir)
    layout = Layout.in_scratch(spark)
    days = distinct_days(feed, "batch_date")
    transform.transform_days(feed, days, layout, SETTINGS)
    transform.quarantine_rejected(feed, days, layout, SETTINGS)
    sessions = replay.replay_rejected(days, layout, SETTINGS)
    return sessions.drop("session_duration_min", "converted", "device", "loaded_at")


def drop_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, clean rows and sessions for each feed day or requested day.

    Days with a drop rate above 5% are flagged with a warning.
    """
    feed = snapshot.feed_events(spark, data_dir)
    return transform.drop_rates(
        feed, snapshot.requested_days(spark, data_dir), SETTINGS
    )


def lake_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's days with daily and total row counts."""
    return slicing.lake_profile(snapshot.lake_events(spark, data_dir))


def export_day_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each requested day as CSV and read the files back.

    Missing days fall back to the nearest available day.
    """
    exports = Layout.in_scratch(spark).exports
    days = snapshot.requested_days(spark, data_dir)
    source_days = export_days(snapshot.lake(spark, data_dir), days, exports, SETTINGS)
    events = exports.read().withColumn("price", parse_price(col("price")))
    return events.join(
        slicing.source_days_to_df(spark, source_days), "batch_date"
    ).selectExpr("batch_date AS run_date", "source_date", *schemas.EVENT_COLUMNS)


def transform_whole_export(
    spark: SparkSession, data_dir: str, label: str = "2024-05"
) -> DataFrame:
    """Clean and aggregate the entire feed as one batch, so sessions are not split at midnight."""
    layout = Layout.in_scratch(spark)
    transform.transform_as_one_batch(
        snapshot.feed_events(spark, data_dir), label, layout, SETTINGS
    )
    facts = layout.labelled_session_facts.read([label])
    return facts.select(
        *facts.drop("etl_date", "loaded_at").columns, "etl_date", "loaded_at"
    )


def daily_run(
    spark: SparkSession, data_dir: str, day: date = date(2024, 5, 5)
) -> DataFrame:
    """Run the nightly job for one day against an empty warehouse and return the loaded rows."""
    layout = Layout.in_scratch(spark)
    DailyJob(layout, layout.warehouse, SETTINGS).run_night(
        snapshot.lake(spark, data_dir), day
    )
    return layout.warehouse.read()


def backfill_requested_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all requested days in a single run and return the run log."""
    layout = Layout.in_scratch(spark)
    job = DailyJob(layout, layout.warehouse, SETTINGS)
    runs = job.backfill(
        snapshot.lake(spark, data_dir), snapshot.requested_days(spark, data_dir)
    )
    return build_run_log(spark, runs, job.store)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged keys that would fail an append because they are duplicated or already stored."""
    staged = snapshot.staged_sessions(spark, data_dir)
    stored = FrameByDay(snapshot.warehouse_sessions(spark, data_dir), "etl_date")
    return constraints.find_key_violations(
        staged, stored.read(distinct_days(staged, "etl_date"))
    )


def column_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and size constraint violations in staged sessions, per day and column."""
    return constraints.count_column_violations(
        snapshot.staged_sessions(spark, data_dir)
    )


def validate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged and stored row counts for each staged or requested day."""
    staged = snapshot.staged_sessions(spark, data_dir)
    requested = snapshot.run_requests(spark, data_dir).selectExpr(
        "run_date AS etl_date"
    )
    days = distinct_days(staged.select("etl_date").union(requested), "etl_date")
    stored = FrameByDay(snapshot.warehouse_sessions(spark, data_dir), "etl_date")
    return constraints.reconcile(staged, stored.read(days), requested)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs per loaded day, newest first, and register the ``daily_summary`` view."""
    return summary.register_views(snapshot.warehouse_sessions(spark, data_dir))


def latest_10_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full summary of the latest ten loaded days, as a post-run check."""
    return summary.latest_days(snapshot.warehouse_sessions(spark, data_dir), 10)


def sessions_on_date(
    spark: SparkSession, data_dir: str, day: date = date(2024, 4, 13)
) -> DataFrame:
    """Return a deterministic preview of five stored sessions for the given day."""
    return summary.preview_sessions(snapshot.warehouse_sessions(spark, data_dir), day)
