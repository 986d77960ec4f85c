from datetime import date
from decimal import Decimal

from shoptrail import schemas
from shoptrail.operators.summary import daily_summary
from shoptrail.plans.corrections import merge_late_events, upsert_days, with_actions
from tests.support import (
    parse_utc,
    create_daily_source,
    list_parquet_files,
    frame,
    may,
    make_raw_event,
    collect_sorted_rows,
    make_staged_session,
    make_stored_session,
)

LATER_TIMESTAMP = parse_utc("2024-05-03 02:00:00")


def store(layout, *sessions):
    layout.warehouse.append(
        frame(layout.spark, schemas.WAREHOUSE_SESSIONS, list(sessions))
    )


def test_upsert_keeps_latest_version_and_quarantines_invalid_rows(
    spark, layout, settings
):
    store(layout, make_stored_session(), make_stored_session(session_id="s2"))
    store(layout, make_stored_session(etl_date=may(2)))
    unchanged_partition_files = list_parquet_files(
        f"{layout.warehouse.path}/etl_date=2024-05-02"
    )
    versions = [
        make_staged_session(total_revenue=1.0),
        make_staged_session(total_revenue=2.001, loaded_at=LATER_TIMESTAMP),
        make_staged_session(total_revenue=2.002, loaded_at=LATER_TIMESTAMP),
        make_staged_session(session_id="s2", total_revenue=3.0),
        make_staged_session(session_id="s3"),
        make_staged_session(session_id="s4", converted=None),
        make_staged_session(session_id="s4", converted=False),
        make_staged_session(session_id="s5", event_count=2**31),
        make_staged_session(etl_date=may(2)),
    ]
    staged_source = create_daily_source(spark, schemas.SESSION_FACTS, versions)

    changes_df = upsert_days(staged_source, staged_source.days(), layout, settings)

    result_df = with_actions(layout.warehouse, changes_df).filter(
        "etl_date = '2024-05-01'"
    )
    assert collect_sorted_rows(result_df, "session_id", "total_revenue", "action") == [
        ("s1", 2, "updated"),
        ("s2", 10, "kept"),
        ("s3", 10, "inserted"),
    ]
    quarantine_df = spark.read.parquet(layout.path("quarantine/sessions"))
    assert collect_sorted_rows(quarantine_df, "session_id", "reason") == [
        ("s4", "conflicting_versions"),
        ("s4", "conflicting_versions"),
        ("s5", "event_count:fits"),
    ]
    assert (
        list_parquet_files(f"{layout.warehouse.path}/etl_date=2024-05-02")
        == unchanged_partition_files
    )
    files_before_rerun = list_parquet_files(layout.warehouse.path)
    assert upsert_days(staged_source, staged_source.days(), layout, settings).isEmpty()
    assert list_parquet_files(layout.warehouse.path) == files_before_rerun


def test_merge_late_events_is_idempotent(spark, layout, settings):
    store(
        layout,
        make_stored_session(purchase_count=None, total_revenue=None, converted=False),
        make_stored_session(session_id="s2"),
    )
    late_fields = {"batch_date": may(2), "event_time": "2024-05-01 10:30:00+00:00"}
    events = [
        make_raw_event(**late_fields, event_type="purchase", price="1.005"),
        make_raw_event(**late_fields, user_session="s2", user_id="someone else"),
        make_raw_event(**late_fields, user_session="s3"),
        make_raw_event(batch_date=may(2), event_time="2024-04-30 10:30:00+00:00"),
        make_raw_event(),
    ]
    feed = create_daily_source(spark, schemas.FEED_EVENTS, events)

    changes_df = merge_late_events(feed, feed.days(), layout, settings)
    assert collect_sorted_rows(changes_df, "session_id", "action") == [
        ("s1", "updated"),
        ("s3", "inserted"),
    ]
    assert merge_late_events(feed, feed.days(), layout, settings).isEmpty()

    metric_columns = "event_count", "total_revenue", "session_duration_min", "converted"
    assert collect_sorted_rows(
        layout.warehouse.read(), "session_id", *metric_columns
    ) == [
        ("s1", 3, Decimal("1.01"), 30, True),
        ("s2", 2, 10, 5, True),
        ("s3", 1, 0, 0, False),
    ]
    quarantine_df = spark.read.parquet(layout.path("quarantine/late_sessions"))
    assert collect_sorted_rows(quarantine_df, "session_id", "reason") == [
        ("s2", "several_users")
    ]
