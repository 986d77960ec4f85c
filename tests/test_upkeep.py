from pathlib import Path
from unittest.mock import Mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from shoptrail import schemas
from shoptrail.errors import DataError
from shoptrail.plans import upkeep
from shoptrail.sources.scratch import (
    materialize,
    materialize_result,
    release,
    create_local_df,
)
from shoptrail.sources.tables import DayTable
from tests.support import (
    create_large_events_df,
    list_parquet_files,
    frame,
    make_lake_event,
    may,
    collect_sorted_rows,
    make_stored_session,
)


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def stop_once(monkeypatch):
    """Return a callable that makes the next overwrite fail after clearing its target partitions."""
    original_overwrite = DayTable.overwrite_partitions

    def clear_partitions_and_fail(table, df):
        monkeypatch.setattr(DayTable, "overwrite_partitions", original_overwrite)
        table.replace(
            table.read([]), [row[0] for row in df.select("event_date").collect()]
        )
        raise SimulatedFailure

    return lambda: monkeypatch.setattr(
        DayTable, "overwrite_partitions", clear_partitions_and_fail
    )


def test_compaction_merges_and_splits_files_and_recovers_from_failure(
    spark, layout, stop_once
):
    lake, target_bytes = layout.lake, 20_000
    for _ in range(4):
        lake.append(frame(spark, schemas.LAKE_EVENTS, [make_lake_event()]))
    large_day_events = [
        make_lake_event("2024-05-02 10:00:00", brand=f"{n**7 % 10**19:x}")
        for n in range(6000)
    ]
    lake.append(frame(spark, schemas.LAKE_EVENTS, large_day_events))
    rows_before = collect_sorted_rows(lake.read())

    stop_once()
    with pytest.raises(SimulatedFailure):
        upkeep.compact(lake, target_bytes)
    small_day_stats, large_day_stats = sorted(
        upkeep.compact(lake, target_bytes).collect()
    )
    assert collect_sorted_rows(lake.read()) == rows_before
    assert (
        small_day_stats.files_after,
        small_day_stats.day_rows,
        large_day_stats.day_rows,
    ) == (1, 4, 6000)
    assert (
        1
        < large_day_stats.files_after
        <= 1 + 2 * large_day_stats.bytes_after / target_bytes
    )

    files = list_parquet_files(f"{lake.path}/event_date=2024-05-02")
    assert max(file.stat().st_size for file in files) <= 2 * target_bytes
    upkeep.compact(lake, target_bytes)
    assert list_parquet_files(f"{lake.path}/event_date=2024-05-02") == files


def test_compaction_fails_when_target_size_is_unachievable(spark, layout):
    layout.lake.append(frame(spark, schemas.LAKE_EVENTS, [make_lake_event()]))
    with pytest.raises(DataError, match="2024-05-01"):
        upkeep.compact(layout.lake, target_bytes=1000)
    assert layout.lake.row_counts() == {may(1): 1}


def test_compaction_shuffles_large_day_from_small_input_partitions(
    spark, layout, monkeypatch
):
    lake = layout.lake
    partition_row_counts = []
    original_repartition = upkeep._one_task_per_file
    for file_index in range(16):
        lake.append(create_large_events_df(spark, 5000 * file_index, 5000))
    original_max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")

    def spy_repartition(events_df, target_file_counts):
        partition_row_counts.extend(
            row_count
            for _, row_count in events_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return original_repartition(events_df, target_file_counts)

    monkeypatch.setattr(upkeep, "_one_task_per_file", spy_repartition)
    report = upkeep.compact(lake).first()
    assert sum(partition_row_counts) == 80_000 and max(partition_row_counts) <= 10_000
    assert (report.files_before, report.files_after, report.users) == (16, 1, 80_000)
    [file] = list_parquet_files(f"{lake.path}/event_date=2024-05-01")
    event_times = pq.read_table(file)["event_time"].to_pylist()
    assert len(event_times) == 80_000 and event_times == sorted(event_times)
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        == original_max_partition_bytes
    )


def test_erasure_removes_all_user_data_and_recovers_from_failure(
    spark, layout, stop_once
):
    events = [
        make_lake_event(user_id="gone", brand="secret"),
        make_lake_event(user_id=None, brand="secret"),
        make_lake_event(user_id="other"),
        make_lake_event(user_id="gone", user_session="", brand="secret"),
        make_lake_event(user_id=None, user_session=""),
        make_lake_event("2024-05-02 10:00:00", user_id=None),
        make_lake_event("2024-05-03 10:00:00", user_id="gone", brand="secret"),
    ]
    layout.lake.append(frame(spark, schemas.LAKE_EVENTS, events))
    unaffected_files = list_parquet_files(f"{layout.lake.path}/event_date=2024-05-02")
    requests_df = create_local_df(spark, [["gone"], [None]], "user_id string")

    stop_once()
    with pytest.raises(SimulatedFailure):
        upkeep.erase_users(requests_df, {"lake": layout.lake})
    report_df = upkeep.erase_users(requests_df, {"lake": layout.lake})
    assert collect_sorted_rows(report_df, "day", "rows_erased", "rows_after") == [
        (may(1), 0, 2),
        (may(2), 0, 1),
    ]
    assert (
        list_parquet_files(f"{layout.lake.path}/event_date=2024-05-02")
        == unaffected_files
    )
    all_files = [
        str(file) for file in list_parquet_files(layout.lake.path) if file.is_file()
    ]
    brands = duckdb.read_parquet(
        all_files, hive_partitioning=False, union_by_name=True
    )["brand"]
    assert set(brands.fetchall()) == {("acme",)}


def test_erasure_first_completes_an_interrupted_load(spark, layout, monkeypatch):
    rows = [
        make_stored_session(session_id=user_id, user_id=user_id)
        for user_id in ("gone", "other")
    ]
    sessions_df = frame(spark, schemas.WAREHOUSE_SESSIONS, rows)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(
            DayTable, "overwrite_partitions", Mock(side_effect=SimulatedFailure)
        )
        layout.warehouse.rewrite_days(sessions_df, {may(1): 2})
    upkeep.erase_users(
        sessions_df.filter("user_id = 'gone'"), {"warehouse": layout.warehouse}
    )
    assert collect_sorted_rows(layout.warehouse.read(), "user_id") == [("other",)]


def test_release_deletes_only_materialized_copies(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    input_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(input_df)
    file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
    release(input_df, materialized_df)
    assert input_df.count() == 3 and not file.exists()


def test_materialize_result_keeps_result_and_releases_intermediates(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "shoptrail.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )

    def double_rows(df, times):
        df = (
            materialize_result(double_rows, df, times - 1)
            if times > 1
            else materialize(df)
        )
        return df.union(df)

    def materialize_and_fail(df):
        materialize(df)
        raise SimulatedFailure

    input_df = materialize(spark.range(3))
    result_df = materialize_result(double_rows, input_df, 2)
    with pytest.raises(SimulatedFailure):
        materialize_result(materialize_and_fail, input_df)
    assert (input_df.count(), result_df.count()) == (3, 12)
    assert len(list(tmp_path.glob("*/*"))) == 2


@pytest.mark.parametrize("few_requests", [True, False])
def test_erasing_few_users_avoids_shuffling_retained_rows(
    spark, layout, monkeypatch, few_requests
):
    if not few_requests:
        monkeypatch.setattr(upkeep, "FEW_KEYS", 0)
    user_sessions = [
        ("gone", "s1"),
        (None, "s1"),
        ("other", "s1"),
        (None, "s2"),
        (None, None),
    ]
    events = [
        make_lake_event(user_id=user_id, user_session=session_id)
        for user_id, session_id in user_sessions
    ]
    layout.lake.append(frame(spark, schemas.LAKE_EVENTS, events))
    shuffle_flags = []
    original_overwrite = DayTable.overwrite_partitions

    def spy_overwrite(table, df):
        shuffle_flags.append(table.gather)
        original_overwrite(table, df)

    monkeypatch.setattr(DayTable, "overwrite_partitions", spy_overwrite)
    requests_df = create_local_df(spark, [["gone"]], "user_id string")
    report_df = upkeep.erase_users(requests_df, {"lake": layout.lake})
    assert shuffle_flags == [not few_requests]
    assert collect_sorted_rows(report_df) == [("lake", may(1), 5, 2, 3, 1)]
    assert set(
        collect_sorted_rows(layout.lake.read(), "user_id", "user_session")
    ) == set(user_sessions[2:])
