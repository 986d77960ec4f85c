"""Each step of the daily job as a standalone query, in execution order.

When a day's metrics look wrong, use these to find the step at which rows or amounts changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from shoptrail.functions.times import move_to_day, utc_date
from shoptrail.operators import cleaning, constraints, slicing, summary
from shoptrail.operators.sessions import SESSION_KEY, session_facts
from shoptrail.plans.export import export_days
from shoptrail.plans.layout import Layout
from shoptrail.plans.transform import drop_rates
from shoptrail.sources import snapshot
from shoptrail.sources.scratch import distinct_days, create_local_df
from shoptrail.sources.snapshot import SETTINGS
from shoptrail.sources.tables import FrameByDay

# Data lake


def lake_write_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events to a date-partitioned lake table and read them back."""
    lake = Layout.in_scratch(spark).lake
    lake.overwrite_partitions(snapshot.lake_events(spark, data_dir))
    return lake.read()


def lake_list_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates available in the lake in ascending order."""
    days = slicing.list_lake_days(snapshot.lake(spark, data_dir))
    return create_local_df(spark, [[day] for day in days], "event_date date")


def lake_read_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake events for the requested dates, with no fallback for missing dates."""
    return snapshot.lake(spark, data_dir).read(snapshot.requested_days(spark, data_dir))


def nearest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each requested date to its source date in the lake."""
    days = snapshot.requested_days(spark, data_dir)
    source_days = slicing.resolve_source_days(snapshot.lake(spark, data_dir), days)
    return create_local_df(
        spark, source_days.items(), "run_date date, source_date date"
    )


def rebase_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event timestamp and its value rebased to the date of ``SETTINGS.clock``."""
    rebased = move_to_day("event_time", lit(SETTINGS.clock.date()))
    return snapshot.lake_events(spark, data_dir).select(
        "event_time", rebased.alias("moved_time")
    )


def slice_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed events for each requested date, falling back to the nearest date if missing."""
    lake = snapshot.lake(spark, data_dir)
    source_days = slicing.resolve_source_days(
        lake, snapshot.requested_days(spark, data_dir)
    )
    return slicing.slice_days(lake, source_days)


def csv_export_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each lake date as CSV, then read back each export and count its rows."""
    lake = snapshot.lake(spark, data_dir)
    exports = Layout.in_scratch(spark).exports
    export_days(lake, lake.days(), exports, SETTINGS)
    return exports.read().groupBy("batch_date").agg(count("*").alias("exported_rows"))


# Cleaning


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_events(snapshot.feed_events(spark, data_dir))


def _passing(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    return _parsed(spark, data_dir).filter(
        cleaning.cleaning_rules(SETTINGS.clock)[rule]
    )


def _text_and_value(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    feed = snapshot.feed_events(spark, data_dir).withColumn("text", col(column))
    return cleaning.parse_events(feed).select("etl_date", "text", column)


def rename_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feed events with the column names used downstream."""
    return _parsed(spark, data_dir)


def cast_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price string and its parsed numeric value."""
    return _text_and_value(spark, data_dir, "price")


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event time string and its parsed timestamp."""
    return _text_and_value(spark, data_dir, "event_time")


def filter_null_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep events with a non-null session ID."""
    return _passing(spark, data_dir, "no_session")


def filter_null_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep events with a non-null user ID."""
    return _passing(spark, data_dir, "no_user")


def filter_bad_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep events with a parseable timestamp."""
    return _passing(spark, data_dir, "bad_time")


def filter_bad_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep events that have a positive price or are known not to be purchases."""
    return _passing(spark, data_dir, "bad_price")


def filter_future_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep events with a timestamp at or before ``SETTINGS.clock``."""
    return _passing(spark, data_dir, "future_time")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, clean rows and sessions per feed date."""
    counts = drop_rates(snapshot.feed_events(spark, data_dir), [], SETTINGS)
    return counts.drop("drop_rate", "warned")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_events(snapshot.feed_events(spark, data_dir), SETTINGS)


def clean_write_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean events partitioned by date and event type, and read them back."""
    table = Layout.in_scratch(spark).clean_events
    table.overwrite_partitions(_clean(spark, data_dir))
    return table.read()


# Sessions


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session facts from the feed without writing them."""
    return session_facts(_clean(spark, data_dir), SETTINGS.clock)


def session_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events of all types per session, including duplicates."""
    return session_stats(spark, data_dir).select(*SESSION_KEY, "event_count")


def session_purchase_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per session."""
    return session_stats(spark, data_dir).select(*SESSION_KEY, "purchase_count")


def session_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchase prices per session, before rounding to cents."""
    return session_stats(spark, data_dir).select(*SESSION_KEY, "total_revenue")


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's first and last event timestamps."""
    return session_stats(spark, data_dir).select(
        *SESSION_KEY, "session_start", "session_end"
    )


def session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's duration in minutes."""
    return session_stats(spark, data_dir).select(*SESSION_KEY, "session_duration_min")


def session_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each session has a purchase."""
    return session_stats(spark, data_dir).select(*SESSION_KEY, "converted")


def session_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's audit columns: batch date, device and load timestamp."""
    return session_stats(spark, data_dir).select(*SESSION_KEY, "device", "loaded_at")


def sessions_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session facts partitioned by date and read them back."""
    table = Layout.in_scratch(spark).session_facts
    table.overwrite_partitions(session_stats(spark, data_dir))
    return table.read()


# Warehouse load


def warehouse_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged sessions to the warehouse schema; values that do not fit become null."""
    return constraints.conform(snapshot.staged_sessions(spark, data_dir))


def _stored_on_staged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    days = distinct_days(snapshot.staged_sessions(spark, data_dir), "etl_date")
    return FrameByDay(snapshot.warehouse_sessions(spark, data_dir), "etl_date").read(
        days
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate primary keys and keys already in the warehouse, per staged date."""
    staged = snapshot.staged_sessions(spark, data_dir)
    violations = constraints.count_daily_violations(
        staged, _stored_on_staged_days(spark, data_dir)
    )
    return violations.select("etl_date", "repeated_keys", "stored_keys")


def column_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations per column and staged date, using the same rules as the load."""
    rules = constraints.COLUMN_RULES.items()
    violation_counts = (
        expr(f"count_if({predicate}) AS {name}") for name, (_, predicate) in rules
    )
    return (
        snapshot.staged_sessions(spark, data_dir)
        .groupBy("etl_date")
        .agg(*violation_counts)
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged dates whose warehouse and staged row counts differ."""
    staged = snapshot.staged_sessions(spark, data_dir)
    stored = _stored_on_staged_days(spark, data_dir)
    return constraints.reconcile(staged, stored).filter("NOT ok").drop("ok")


def warehouse_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all sessions in the warehouse."""
    return snapshot.warehouse_sessions(spark, data_dir)


# Reports


def _kpis(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return summary.daily_kpis(warehouse_scan(spark, data_dir)).select(
        "etl_date", *names
    )


def _series(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return summary.metric_series(_kpis(spark, data_dir, metric), metric)


def daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct session and user counts per day."""
    return _kpis(spark, data_dir, "total_sessions", "unique_users")


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event and purchase counts per day."""
    return _kpis(spark, data_dir, "total_events", "total_purchases")


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue in whole currency units."""
    return _kpis(spark, data_dir, "total_revenue")


def daily_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each day's sessions that converted."""
    return _kpis(spark, data_dir, "conversion_rate_pct")


def sessions_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard time series of daily sessions, oldest first."""
    return _series(spark, data_dir, "total_sessions")


def conversion_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard time series of the daily conversion rate, oldest first."""
    return _series(spark, data_dir, "conversion_rate_pct")


def revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard time series of daily revenue, oldest first."""
    return _series(spark, data_dir, "total_revenue")


def users_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard time series of daily unique users, oldest first."""
    return _series(spark, data_dir, "unique_users")
