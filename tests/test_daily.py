import pytest

from shoptrail import schemas
from shoptrail.plans.daily import DailyJob, build_catch_up_report, build_run_log
from shoptrail.plans.layout import Layout
from tests.support import (
    create_daily_source,
    list_parquet_files,
    make_lake_event,
    may,
    collect_sorted_rows,
)


@pytest.fixture
def lake(spark):
    events = [
        make_lake_event("2024-05-01 23:59:00.7"),
        make_lake_event(
            "2024-05-01 23:59:30", event_type="purchase", price=1.005, brand='a,"b"'
        ),
        make_lake_event(
            "2024-05-01 12:00:00", event_type="purchase", price=float("nan")
        ),
        make_lake_event("2024-05-01 12:00:00", user_session=""),
        make_lake_event("2024-05-04 00:01:00"),
        make_lake_event("2024-05-04 00:02:00", user_id="u2"),
    ]
    return create_daily_source(spark, schemas.LAKE_EVENTS, events)


def test_backfill_matches_sequential_nightly_runs(spark, lake, settings, tmp_path):
    days = [may(2), may(4)]
    backfill_layout, nightly_layout = (
        Layout(spark, str(tmp_path / name)) for name in ("together", "apart")
    )
    backfill_runs = DailyJob(
        backfill_layout, backfill_layout.warehouse, settings
    ).backfill(lake, days)
    nightly_runs = [
        DailyJob(nightly_layout, nightly_layout.warehouse, settings).run_night(
            lake, day
        )
        for day in days
    ]

    assert backfill_runs == nightly_runs
    for table in ("clean_events", "session_facts", "warehouse"):
        assert collect_sorted_rows(
            getattr(backfill_layout, table).read()
        ) == collect_sorted_rows(getattr(nightly_layout, table).read())
    assert collect_sorted_rows(
        build_run_log(spark, backfill_runs, backfill_layout.warehouse).drop(
            "revenue_stored"
        )
    ) == [
        (may(2), may(1), 4, 2, 1, True, "loaded", 1),
        (may(4), may(4), 2, 2, 2, False, "refused", 0),
    ]


def test_catch_up_processes_only_pending_dates(lake, layout, settings):
    job = DailyJob(layout, layout.warehouse, settings)
    job.catch_up(lake, [may(1)])
    first_run_files = list_parquet_files(layout.root)

    assert [run.run_date for run in job.catch_up(lake, [may(1), may(2)])] == [may(2)]
    assert job.catch_up(lake, [may(1), may(2)]) == []
    assert first_run_files < list_parquet_files(layout.root)
    assert collect_sorted_rows(build_catch_up_report(layout.warehouse, [may(2)])) == [
        (may(1), False, 1, 2, 1),
        (may(2), True, 1, 2, 1),
    ]
