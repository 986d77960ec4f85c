"""Apply corrections to stored sessions by key. Only days with changes are rewritten."""

import logging
from collections import defaultdict
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from shoptrail import schemas
from shoptrail.functions.times import is_in_days, utc_date
from shoptrail.operators import merging
from shoptrail.operators.cleaning import clean_events
from shoptrail.operators.constraints import with_violation_reason, with_load_time
from shoptrail.operators.skew import skew_join
from shoptrail.plans.layout import Layout
from shoptrail.schemas import WAREHOUSE_KEY
from shoptrail.settings import Settings
from shoptrail.sources.scratch import distinct_days, materialize, create_local_df
from shoptrail.sources.tables import DailySource, DayTable
from shoptrail.sources.warehouse import LOAD, Warehouse

log = logging.getLogger(__name__)

_LATE_EVENTS = "late_events"


def upsert_days(
    staged: DailySource, days: Iterable[date], layout: Layout, settings: Settings
) -> DataFrame:
    """Upsert staged sessions into the warehouse, keeping the latest version of each key.

    Rows that violate a column constraint and conflicting latest versions are written to
    ``quarantine/sessions`` with the reason. Nothing is deleted. Returns the changed rows, each
    with its ``action``.
    """
    days = list(days)
    warehouse = layout.warehouse
    warehouse.prepare()
    checked = with_violation_reason(with_load_time(staged.read(days), settings.clock))
    valid = checked.filter("reason IS NULL")
    latest = materialize(merging.get_latest_versions(valid))

    key_stats = latest.selectExpr(
        *WAREHOUSE_KEY, "loaded_at AS newest_at", "in_conflict", "copies"
    )
    conflicts = (
        skew_join(valid, key_stats, WAREHOUSE_KEY, "copies")
        .filter("in_conflict AND loaded_at = newest_at")
        .withColumn("reason", lit("conflicting_versions"))
    )
    rejected = checked.filter("reason IS NOT NULL").union(
        conflicts.select(*checked.columns)
    )
    path = layout.path("quarantine/sessions")
    DayTable(layout.spark, path, checked.schema, ["etl_date"]).replace(rejected, days)

    candidates = latest.filter("NOT in_conflict")
    changes = materialize(merging.upsert_changes(candidates, warehouse.read(days)))
    _write_changes(warehouse, changes, "upsert")
    return changes


def with_actions(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Return all stored sessions with an ``action`` of ``inserted``, ``updated`` or ``kept``."""
    actions = changes.select(*WAREHOUSE_KEY, "action")
    sessions = (
        warehouse.read().join(actions, WAREHOUSE_KEY, "left").fillna({"action": "kept"})
    )
    return sessions.select(*schemas.WAREHOUSE_SESSIONS.names, "action")


def merge_late_events(
    feed: DailySource, days: Iterable[date], layout: Layout, settings: Settings
) -> DataFrame:
    """Merge late-arriving events into the stored sessions for their event date.

    The warehouse journal records which feed days were merged into each stored day, which prevents
    double counting. Events for a day that is not loaded yet, or was reloaded after the merge, are
    picked up by a later call. Late sessions that have multiple users or would overflow are written
    to ``quarantine/late_sessions``. Returns the changed rows, each with its ``action``.
    """
    warehouse = layout.warehouse
    warehouse.prepare()
    days = sorted(set(days) & set(feed.days()))
    day_pairs = [pair for pair in _merged_day_pairs(warehouse) if pair[0] in days]
    merged = create_local_df(layout.spark, day_pairs, "feed_day date, event_day date")
    is_merged = (col("etl_date") == merged.feed_day) & (
        utc_date("event_time") == merged.event_day
    )
    events = clean_events(feed.read(days), settings).join(
        broadcast(merged), is_merged, "left_anti"
    )

    late_sessions = materialize(merging.aggregate_late_events(events))
    loaded_days = sorted(warehouse.row_counts(distinct_days(late_sessions, "etl_date")))
    late_sessions = late_sessions.filter(is_in_days("etl_date", loaded_days))
    merge_result = materialize(
        merging.merge_late_sessions(
            late_sessions, warehouse.read(loaded_days), settings.clock
        )
    )
    changes = merge_result.filter("reason IS NULL").drop("reason", "late")
    if loaded_days:
        subdir = f"feed_days={days[0]}_{days[-1]}/stored_days={loaded_days[0]}_{loaded_days[-1]}"
        rejected = merge_result.filter("reason IS NOT NULL").select("late.*", "reason")
        rejected.write.mode("overwrite").parquet(
            layout.path(f"quarantine/late_sessions/{subdir}")
        )
        metadata = {
            "feed_days": list(map(str, days)),
            "event_days": list(map(str, loaded_days)),
        }
        _write_changes(warehouse, changes, _LATE_EVENTS, **metadata)
    return changes


def _merged_day_pairs(warehouse: Warehouse) -> list[tuple[date, date]]:
    """Return the ``(feed_day, event_day)`` pairs whose late events are already merged.

    The result size is bounded by the number of calendar days, not by data volume.
    """
    feed_days_by_event_day = defaultdict(set)
    for operation, metadata in warehouse.journal.history():
        if operation == _LATE_EVENTS:
            for event_day in metadata["event_days"]:
                feed_days_by_event_day[event_day].update(metadata["feed_days"])
        elif operation == LOAD:
            for event_day in metadata["rows"]:
                feed_days_by_event_day.pop(event_day, None)
    return [
        (date.fromisoformat(feed_day), date.fromisoformat(event_day))
        for event_day, feed_days in feed_days_by_event_day.items()
        for feed_day in feed_days
    ]


def _write_changes(
    warehouse: Warehouse, changes: DataFrame, operation: str, **metadata: object
) -> None:
    insert_counts = dict(
        changes.groupBy("etl_date").agg(expr("count_if(action = 'inserted')")).collect()
    )
    log.info("%s: rewriting %d days", operation, len(insert_counts))
    if insert_counts or metadata:
        stored_counts = warehouse.row_counts(insert_counts)
        expected_counts = {
            day: stored_counts.get(day, 0) + n for day, n in insert_counts.items()
        }
        merged = merging.apply_changes(warehouse.read(insert_counts), changes)
        warehouse.rewrite_days(merged, expected_counts, operation, **metadata)
