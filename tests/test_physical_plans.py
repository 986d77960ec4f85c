"""Tests for the physical plan properties that jobs need to scale to a large data lake."""

import re
from types import SimpleNamespace

import pytest

from shoptrail import schemas
from shoptrail.analytics import queries as analytics
from shoptrail.operators import summary
from shoptrail.operators.slicing import resolve_source_days, slice_days
from shoptrail.plans import queries as jobs
from shoptrail.sources.scratch import shared_folder
from shoptrail.steps import queries as steps
from tests.support import frame, make_lake_event, may, make_stored_session


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slice_days_lists_only_source_partitions_without_shuffle(spark, layout):
    events = [make_lake_event(f"2024-05-0{day} 10:00") for day in (1, 5, 9)]
    layout.lake.append(frame(spark, schemas.LAKE_EVENTS, events))
    sliced = slice_days(layout.lake, resolve_source_days(layout.lake, [may(4), may(5)]))
    assert all("event_date=2024-05-05" in path for path in sliced.inputFiles())
    assert "Exchange hashpartitioning" not in get_physical_plan(sliced)


def test_latest_days_prunes_warehouse_partitions(spark, layout):
    sessions = [make_stored_session(etl_date=may(day)) for day in (1, 2, 3)]
    layout.warehouse.append(frame(spark, schemas.WAREHOUSE_SESSIONS, sessions))
    plan = get_physical_plan(summary.latest_days(layout.warehouse.read(), 2))
    assert re.search(
        r"PartitionFilters: \[etl_date#\d+ IN \(2024-05-02,2024-05-03\)\]", plan
    )


def test_clean_events_parses_event_time_once(spark, awkward_snapshot):
    plan = get_physical_plan(jobs.clean_events(spark, awkward_snapshot))
    assert plan.count("RLIKE(event_time") == 1


def test_session_stats_shuffles_once_and_prunes_columns(spark, awkward_snapshot):
    plan = get_physical_plan(steps.session_stats(spark, awkward_snapshot))
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert "brand" not in plan and "Python" not in plan


def test_top_products_per_category_applies_partial_limit_before_shuffle(
    spark, awkward_snapshot
):
    assert "Partial" in get_physical_plan(
        analytics.top_products_per_category(spark, awkward_snapshot)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///scratch/"
    assert shared_folder(cluster_session) == "hdfs:///scratch"


@pytest.mark.parametrize(
    "query", [jobs.validate_load, steps.load_reconciliation, steps.primary_key_check]
)
def test_load_checks_push_down_date_filter_to_warehouse_scan(
    spark, awkward_snapshot, conf, query
):
    conf("spark.sql.maxMetadataStringLength", "2000")
    scans = [
        line
        for line in get_physical_plan(query(spark, awkward_snapshot)).splitlines()
        if "Scan" in line
    ]
    (scan,) = (line for line in scans if "warehouse_sessions" in line)
    assert re.search(r"PushedFilters: \[[^]]*(In|GreaterThanOrEqual)\(etl_date", scan)


def test_column_constraint_check_uses_single_aggregation(spark, awkward_snapshot):
    plan = get_physical_plan(steps.column_constraint_check(spark, awkward_snapshot))
    assert "Join" not in plan and plan.count("Exchange") == 1
