"""Each stream ends with what the batch computation gives, however its input is cut up."""

import random
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shoptrail import schemas
from shoptrail.analytics.journeys import sessionize_by_inactivity
from shoptrail.functions.events import is_sale
from shoptrail.operators import cleaning
from shoptrail.operators.sessions import session_measures
from shoptrail.operators.summary import daily_summary
from shoptrail.sources import snapshot
from shoptrail.sources.scratch import create_local_df
from shoptrail.streaming import ingest, journeys, logs, totals
from shoptrail.streaming.base import parquet_stream
from tests.support import (
    assert_matches_sql,
    describe_table_diff,
    frame,
    make_lake_event,
    may,
    make_raw_event,
    collect_sorted_rows,
)


@pytest.fixture
def replay(spark, awkward_snapshot, tmp_path, monkeypatch):
    """Feeds a table to a job in shuffled thirds, with a restart for each.

    After the second third, the job is made to forget that it finished, as if it had been
    stopped between writing its output and noting that in the checkpoint. The last third
    ends with a full copy of each keyed table, and the second with a merge of each daily one.
    """
    monkeypatch.setattr(logs, "FULL_COPY_EVERY", 2)
    monkeypatch.setattr(logs, "MERGE_EVERY", 2)

    def run(make_job, table):
        rows = pq.read_table(f"{awkward_snapshot}/{table}.parquet")
        order = random.Random(4).sample(range(len(rows)), len(rows))
        landing = tmp_path / "landing"
        landing.mkdir()
        for part in range(3):
            pq.write_table(rows.take(order[part::3]), landing / f"{part}.parquet")
            job = make_job(spark, str(tmp_path / "job"))
            job.catch_up(parquet_stream(spark, str(landing), job.input_schema))
            if part == 1:
                for commit in Path(job.folder).glob("checkpoints/*/commits/*1*"):
                    commit.unlink()
        return job

    return run


def assert_tables_equal(actual, expected):
    found = describe_table_diff(actual.toArrow(), expected.toArrow())
    assert found is None, found


def test_clean_feed(spark, replay, awkward_snapshot, settings):
    job = replay(partial(ingest.CleanFeed, settings=settings), "feed_events")
    feed = snapshot.feed_events(spark, awkward_snapshot)
    clean = cleaning.clean_events(feed, settings)
    rejected = cleaning.rejected_events(feed, settings)
    assert_tables_equal(job.clean.read(), clean)
    assert_tables_equal(job.rejected.read(), rejected)
    counters = job.result()
    clean_rows = clean.groupBy("etl_date").count()
    assert collect_sorted_rows(
        counters, "batch_date", "clean_rows"
    ) == collect_sorted_rows(clean_rows)
    by_reason = counters.unpivot(
        "batch_date", list(cleaning.REJECTION_REASONS), "reason", "count"
    )
    assert_tables_equal(
        by_reason.filter("count > 0"), rejected.groupBy("batch_date", "reason").count()
    )


def test_dedupe_events(replay, awkward_snapshot):
    job = replay(ingest.DedupeEvents, "lake_events")
    assert_matches_sql(
        job.result(), "SELECT DISTINCT * FROM lake_events", awkward_snapshot
    )


def test_session_facts(spark, replay, awkward_snapshot, settings):
    job = replay(partial(totals.SessionFacts, settings=settings), "feed_events")
    clean = cleaning.clean_events(
        snapshot.feed_events(spark, awkward_snapshot), settings
    )
    assert_tables_equal(job.result(), session_measures(clean))


def test_session_facts_drop_no_late_rows(spark, settings, tmp_path):
    landing = str(tmp_path / "landing")
    job = totals.SessionFacts(spark, str(tmp_path / "job"), settings)
    for days in ([1, 2, 14], [14], [1, 2]):
        events = [make_raw_event(batch_date=may(day)) for day in days]
        frame(spark, job.input_schema, events).write.mode("append").parquet(landing)
        job.catch_up(parquet_stream(spark, landing, job.input_schema))
    counts = dict(collect_sorted_rows(job.result(), "etl_date", "event_count"))
    assert counts == {may(1): 2, may(2): 2, may(14): 2}


@pytest.mark.parametrize(
    ("kind", "rows"),
    [
        (ingest.DedupeEvents, 4),
        (totals.SlidingTraffic, 8),
        (journeys.InactivityVisits, 2),
        (journeys.CartToPurchase, 2),
    ],
)
def test_the_first_and_last_day_of_the_calendar_pass(spark, tmp_path, kind, rows):
    landing = str(tmp_path / "landing")
    job = kind(spark, str(tmp_path / "job"))
    for event_type in ("cart", "purchase"):
        times = ("0001-01-01 00:00:00", "9999-12-31 23:59:59")
        events = [make_lake_event(time, event_type=event_type) for time in times]
        frame(spark, job.input_schema, events).write.mode("append").parquet(landing)
        job.catch_up(parquet_stream(spark, landing, job.input_schema))
    assert job.result().count() == rows


def test_the_other_streams_take_the_first_and_last_day_too(spark, settings, tmp_path):
    def run(kind, events, **options):
        folder = tmp_path / kind.__name__
        job = kind(spark, str(folder / "job"), **options)
        frame(spark, job.input_schema, events).write.parquet(str(folder / "landing"))
        job.catch_up(parquet_stream(spark, str(folder / "landing"), job.input_schema))
        return job.result()

    times = {date.min: "0001-01-01 00:00:00", date.max: "9999-12-31 23:59:59"}
    lines = [
        {
            "file_name": "a.csv",
            "line_no": number,
            "line_text": f"{time},view,p,c,a.b,x,1,u,s",
        }
        for number, time in enumerate(times.values(), 2)
    ]
    assert run(ingest.LakeIngest, lines).count() == 2

    feed = [
        make_raw_event(batch_date=day, event_time=f"{time}+00:00")
        for day, time in times.items()
    ]
    counters = run(ingest.CleanFeed, feed, settings=settings)
    assert collect_sorted_rows(counters, "batch_date", "clean_rows", "future_time") == [
        (date.min, 1, 0),
        (date.max, 0, 1),
    ]
    assert collect_sorted_rows(
        run(totals.SessionFacts, feed, settings=settings), "etl_date"
    ) == [(date.min,)]

    sessions = [{"session_id": "s", "user_id": "u", "etl_date": day} for day in times]
    assert collect_sorted_rows(run(totals.DailySummary, sessions), "etl_date") == [
        (date.min,),
        (date.max,),
    ]

    sales = [
        make_lake_event(time, event_type="purchase", user_id=time)
        for time in times.values()
    ]
    history = frame(spark, schemas.WAREHOUSE_SESSIONS, sessions[:1])
    buyers = run(totals.FirstTimeBuyers, sales, history=history)
    assert collect_sorted_rows(buyers, "user_id") == [(times[date.max],)]


def test_a_daily_table_reads_few_partitions_however_many_were_written(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "MERGE_EVERY", 3)
    schema = "day date, key long, value long"
    table = logs.DayLog(
        spark, str(tmp_path), schema, "day", merge=partial(logs.current, key=["key"])
    )
    for batch_id in range(13):
        rows = [(may(1), batch_id % 2, batch_id), *[(may(2), 7, 0)] * (batch_id == 1)]
        table.write(create_local_df(spark, rows, schema), batch_id)
    assert collect_sorted_rows(table.read(), "key", "value") == [
        (0, 12),
        (1, 11),
        (7, 0),
    ]
    read = {Path(file).parent.name for file in table.versions().inputFiles()}
    assert read == {f"micro_batch={batch_id}" for batch_id in (8, 11, 12)}
    assert collect_sorted_rows(table.versions([may(1)], before=4), "value") == [
        (1,),
        (2,),
        (3,),
    ]


def test_daily_summary(spark, replay, awkward_snapshot):
    job = replay(totals.DailySummary, "warehouse_sessions")
    assert_tables_equal(
        job.result(),
        daily_summary(snapshot.warehouse_sessions(spark, awkward_snapshot)),
    )


def test_sliding_traffic(replay, awkward_snapshot):
    windows = replay(totals.SlidingTraffic, "lake_events").result()
    sql = """SELECT to_timestamp(900 * (floor(epoch(event_time) / 900) - back)) AS window_start,
            count(*) AS events, count(*) FILTER (event_type = 'cart') AS carts
        FROM lake_events, range(4) AS quarters(back) GROUP BY 1"""
    assert_matches_sql(
        windows.select("window_start", "events", "carts"), sql, awkward_snapshot
    )


def test_first_time_buyers(spark, replay, awkward_snapshot):
    history = snapshot.warehouse_sessions(spark, awkward_snapshot).filter(
        "etl_date > '2024-04-27'"
    )
    buyers = replay(
        partial(totals.FirstTimeBuyers, history=history), "lake_events"
    ).result()
    sales = snapshot.lake_events(spark, awkward_snapshot).filter(is_sale())
    expected = (
        sales.filter("event_date > '2024-04-30' AND user_id IS NOT NULL")
        .join(history.filter("converted"), "user_id", "left_anti")
        .groupBy("user_id")
        .agg(F.min("event_time"), count("*"), F.sum("price"))
        .join(history.groupBy("user_id").count(), "user_id", "left")
        .fillna(0)
    )
    assert not expected.isEmpty()
    assert_tables_equal(buyers, expected.toDF(*buyers.columns))


def test_late_events_merge_visits(spark, replay, awkward_snapshot):
    visits = replay(journeys.InactivityVisits, "lake_events").result()
    expected = sessionize_by_inactivity(snapshot.lake_events(spark, awkward_snapshot))
    assert_tables_equal(visits, expected.select(*visits.columns))


def test_carts_find_purchases_that_came_before_or_after(replay, awkward_snapshot):
    sql = """SELECT *, purchased_at NOTNULL AS converted FROM (
        SELECT DISTINCT user_id, product_id, event_time AS carted_at, (
            SELECT min(p.event_time) FROM lake_events p
            WHERE p.event_type = 'purchase'
                AND p.user_id = c.user_id AND p.product_id = c.product_id
                AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 30 MINUTE
            ) AS purchased_at
        FROM lake_events c WHERE event_type = 'cart' AND user_id NOTNULL AND product_id NOTNULL)"""
    job = replay(journeys.CartToPurchase, "lake_events")
    assert_matches_sql(job.result(), sql, awkward_snapshot)


def test_a_keyed_table_is_read_from_its_last_full_copy(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "FULL_COPY_EVERY", 2)
    schema = "key string, value long"
    table = logs.KeyedLog(spark, str(tmp_path), schema, ["key"])
    for batch_id, key in enumerate("abac"):
        table.write(create_local_df(spark, [(key, batch_id)], schema), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 1), ("c", 3)]
    assert collect_sorted_rows(table.read(before=2)) == [("a", 0), ("b", 1)]
    assert {Path(file).parent.name for file in table.versions().inputFiles()} == {
        "micro_batch=2",
        "micro_batch=3",
    }
