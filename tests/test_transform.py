from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from shoptrail import schemas
from shoptrail.errors import DropRateError
from shoptrail.plans.transform import (
    transform_as_one_batch,
    transform_days,
    transform_feed,
)
from tests.support import (
    create_daily_source,
    list_parquet_files,
    frame,
    may,
    make_raw_event,
    collect_sorted_rows,
)


def test_rerun_removes_stale_rows_and_preserves_other_partitions(
    spark, layout, settings
):
    initial_events = [
        make_raw_event(event_type=event_type)
        for event_type in ("view", "cart", "purchase ", None)
    ]
    initial_events += [
        make_raw_event(batch_date=may(2)),
        make_raw_event(batch_date=may(3)),
    ]
    transform_feed(
        create_daily_source(spark, schemas.FEED_EVENTS, initial_events),
        map(may, (1, 2, 3)),
        layout,
        settings,
    )
    assert Path(
        layout.clean_events.path, "etl_date=2024-05-01/event_type=cart"
    ).is_dir()
    unaffected_files = list_parquet_files(
        f"{layout.session_facts.path}/etl_date=2024-05-03"
    )

    rerun_events = [make_raw_event(), make_raw_event(batch_date=may(2), user_id="")]
    rerun_source = create_daily_source(spark, schemas.FEED_EVENTS, rerun_events)
    counts = transform_feed(rerun_source, map(may, (1, 2, 3)), layout, settings)

    assert [(c.raw_rows, c.clean_rows, c.sessions, c.warned) for c in counts] == [
        (1, 1, 1, False),
        (1, 0, 0, True),
    ]
    expected_rows = [(may(1), "view"), (may(3), "view")]
    assert (
        collect_sorted_rows(layout.clean_events.read(), "etl_date", "event_type")
        == expected_rows
    )
    assert collect_sorted_rows(layout.session_facts.read(), "etl_date") == [
        (may(1),),
        (may(3),),
    ]
    assert (
        list_parquet_files(f"{layout.session_facts.path}/etl_date=2024-05-03")
        == unaffected_files
    )


def test_partitioned_write_preserves_arbitrary_event_types(spark, layout, settings):
    event_types = [
        "007",
        "a/b",
        "..",
        "x" * 2000,
        "(other)",
        "__HIVE_DEFAULT_PARTITION__",
        "보기",
        None,
    ]
    source = create_daily_source(
        spark,
        schemas.FEED_EVENTS,
        [make_raw_event(event_type=event_type) for event_type in event_types],
    )
    transform_feed(source, [may(1)], layout, settings)
    assert {
        row[0] for row in collect_sorted_rows(layout.clean_events.read(), "event_type")
    } == set(event_types)


def test_single_batch_does_not_split_sessions_at_midnight(spark, layout, settings):
    events = [
        make_raw_event(event_time="2024-05-01 23:59:00+00:00"),
        make_raw_event(event_time="2024-05-02 00:01:00+00:00", batch_date=may(2)),
    ]
    raw_df = frame(spark, schemas.FEED_EVENTS, events)
    transform_as_one_batch(raw_df, "2024-05", layout, settings)
    facts_df = layout.labelled_session_facts.read()
    assert collect_sorted_rows(
        facts_df, "etl_date", "event_count", "session_duration_min"
    ) == [("2024-05", 2, 2)]
    with pytest.raises(ValueError, match="label"):
        transform_as_one_batch(raw_df, "../elsewhere", layout, settings)


def test_strict_mode_failure_preserves_existing_output(spark, layout, settings):
    valid_source, invalid_source = (
        create_daily_source(spark, schemas.FEED_EVENTS, [make_raw_event(user_id=u)])
        for u in ("u1", None)
    )
    strict_settings = replace(settings, strict=True)
    assert (
        transform_feed(valid_source, [may(1)], layout, strict_settings)[0].sessions == 1
    )
    with pytest.raises(DropRateError):
        transform_feed(invalid_source, [may(1)], layout, strict_settings)
    assert (
        layout.session_facts.read().count() == layout.clean_events.read().count() == 1
    )


@pytest.mark.parametrize(("observed", "passes"), [(3, 1), (2, 2)])
def test_raw_row_counts_need_extra_scan_only_above_observed_batch_limit(
    spark, layout, settings, monkeypatch, observed, passes
):
    monkeypatch.setattr("shoptrail.plans.transform.OBSERVED_BATCHES", observed)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    events = [
        make_raw_event(),
        make_raw_event(user_id=None),
        make_raw_event(batch_date=may(2)),
    ]
    raw_df = frame(spark, schemas.FEED_EVENTS, events).mapInArrow(
        count_rows_read, schemas.FEED_EVENTS
    )
    counts = transform_days(raw_df, [may(1), may(2), may(3)], layout, settings)
    assert [(c.raw_rows, c.clean_rows) for c in counts] == [(2, 1), (1, 1), (0, 0)]
    assert rows_read.value == passes * len(events)


@pytest.mark.parametrize("events", [[], [make_raw_event()]])
def test_reports_counts_for_batch_with_no_clean_rows(spark, layout, settings, events):
    raw_df = frame(spark, schemas.FEED_EVENTS, events).withColumn("user_id", lit(""))
    (counts,) = transform_days(raw_df, [may(1)], layout, settings)
    assert (counts.raw_rows, counts.clean_rows, counts.sessions) == (len(events), 0, 0)
