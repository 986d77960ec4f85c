from dataclasses import replace

import pytest

from shoptrail import schemas
from shoptrail.plans import transform
from shoptrail.plans.replay import replay_rejected
from shoptrail.sources.files import Folder
from shoptrail.sources.journal import Journal
from tests.support import (
    parse_utc,
    list_parquet_files,
    frame,
    may,
    make_raw_event,
    collect_sorted_rows,
)

DAYS = [may(1), may(2), may(3)]
FEED_EVENTS = [
    make_raw_event(),
    *[
        make_raw_event(
            event_time="2024-05-01T12:30:00.9+02:00", event_type="purchase", price="5"
        )
    ]
    * 2,
    make_raw_event(user_session="untouched"),
    make_raw_event(event_time="2024-05-01 10:00:00Z", event_type="purchase", price="0"),
    make_raw_event(event_time="2024-05-01 10:00:00Z", user_id=None),
    make_raw_event(event_time="2031-01-01 00:00:00 UTC"),
    make_raw_event(event_time="2024-05-15 12:00:00+00:00"),
    make_raw_event(batch_date=may(2), event_time="2024-05-02 08:00:00"),
    make_raw_event(batch_date=may(3), event_time="2024-02-30 08:00:00Z"),
]


class SimulatedFailure(Exception):
    pass


@pytest.mark.parametrize(
    ("owner", "step", "calls"),
    [
        (None, None, 0),
        (Journal, "begin", 0),
        (Folder, "move_files", 3),
        (Journal, "finish", 0),
    ],
    ids=[
        "no stop",
        "before anything is changed",
        "between two files",
        "after everything",
    ],
)
def test_replay_recovers_each_event_exactly_once(
    spark, layout, settings, monkeypatch, owner, step, calls
):
    feed = frame(spark, schemas.FEED_EVENTS, FEED_EVENTS)
    transform.transform_days(feed, DAYS, layout, settings)
    transform.quarantine_rejected(feed, DAYS, layout, settings)
    clean_files = list_parquet_files(layout.clean_events.path)
    replay_settings = replace(settings, clock=parse_utc("2024-05-16 02:00"))
    if owner:
        original_method = getattr(owner, step)
        allowed_calls = iter(range(calls))

        def fail_after_allowed_calls(*args):
            if next(allowed_calls, None) is None:
                raise SimulatedFailure
            return original_method(*args)

        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(owner, step, fail_after_allowed_calls)
            replay_rejected(DAYS, layout, replay_settings)

    report = replay_rejected(DAYS, layout, replay_settings)

    assert collect_sorted_rows(report, "etl_date", "recovered_events") == [
        (may(1), 2),
        (may(2), 1),
    ]
    fact_columns = (
        "session_id event_count total_revenue session_duration_min converted loaded_at"
    )
    assert collect_sorted_rows(
        layout.session_facts.read(), "etl_date", *fact_columns.split()
    ) == [
        (may(1), "s1", 3, 10.0, 30.0, True, replay_settings.clock),
        (may(1), "untouched", 1, 0.0, 0.0, False, settings.clock),
        (may(2), "s1", 1, 0.0, 0.0, False, replay_settings.clock),
    ]
    assert layout.clean_events.row_counts() == {may(1): 4, may(2): 1}
    assert layout.rejected_events.row_counts() == {may(1): 4, may(3): 1}
    assert clean_files < list_parquet_files(layout.clean_events.path)

    files_before_rerun = list_parquet_files(layout.root)
    assert replay_rejected(DAYS, layout, replay_settings).isEmpty()
    assert list_parquet_files(layout.root) == files_before_rerun
