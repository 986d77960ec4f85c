"""Named queries that run the audits on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.audits import drift, feed, lake, warehouse
from shoptrail.sources import snapshot


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values per day and raw column."""
    return feed.column_profile(snapshot.feed_events(spark, data_dir))


def feed_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift from the prior week in event type, product, category, brand and price."""
    return drift.distribution_drift(snapshot.feed_events(spark, data_dir))


def time_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's timestamp formats, to diagnose days on which cleaning drops most rows."""
    return feed.time_formats(snapshot.feed_events(spark, data_dir))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by the delay between event date and batch date, to find late-arriving data."""
    return feed.arrival_delays(snapshot.feed_events(spark, data_dir))


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate events, which cleaning keeps, inflate daily counts and revenue."""
    return lake.duplicate_events(snapshot.lake_events(spark, data_dir))


def shared_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session ids with multiple users on one day, before they violate the warehouse key."""
    return lake.shared_session_ids(snapshot.lake_events(spark, data_dir))


def automated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with 20 or more events within a minute, and their share of all traffic."""
    return lake.automated_users(snapshot.lake_events(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events priced more than ten times above or below their product's median price."""
    return lake.price_outliers(snapshot.lake_events(spark, data_dir))


def missing_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges that were never loaded."""
    return warehouse.missing_day_runs(snapshot.warehouse_sessions(spark, data_dir))


def substituted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored days that duplicate another day, and the double-counted revenue."""
    return warehouse.substituted_days(snapshot.warehouse_sessions(spark, data_dir))


def staged_stored_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the session-level changes that a re-run would make to days already loaded."""
    return warehouse.staged_differences(
        snapshot.staged_sessions(spark, data_dir),
        snapshot.warehouse_sessions(spark, data_dir),
    )


def contradictory_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sessions with inconsistent measures that no table constraint catches."""
    return warehouse.contradictory_sessions(
        snapshot.warehouse_sessions(spark, data_dir)
    )


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure load latency from the end of each day, to check that loads run on schedule."""
    return warehouse.load_delays(snapshot.warehouse_sessions(spark, data_dir))


def human_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily KPIs, excluding users flagged by ``automated_users``."""
    sessions = snapshot.warehouse_sessions(spark, data_dir)
    return warehouse.summary_excluding_users(sessions, automated_users(spark, data_dir))
