"""Each estimate is within its documented error bound of the exact result."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import count_distinct, lit

from shoptrail.analytics import queries, sketches
from shoptrail.sources import snapshot
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["medium_snapshot", "awkward_snapshot"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def is_within_tolerance(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_period_uniques(spark, data_dir):
    exact_counts = {}
    for grain in ("day", "week", "month", "all"):
        period = "true" if grain == "all" else f"date_trunc('{grain}', event_date)"
        start = "event_date" if grain == "all" else period
        sql = f"""SELECT min({start})::DATE, count(*), count(DISTINCT user_id),
            count(DISTINCT user_session)
            FROM (SELECT *, {period} AS p FROM lake_events) GROUP BY p"""
        exact_counts |= {
            (grain, day): counts for day, *counts in run_exact_query(data_dir, sql)
        }
    result = collect_sorted_rows(queries.approx_period_uniques(spark, data_dir))
    estimates = {row[:2]: row[2:] for row in result}
    assert estimates.keys() == exact_counts.keys()
    for key, (events, users, sessions) in estimates.items():
        assert events == exact_counts[key][0]
        assert is_within_tolerance(users, exact_counts[key][1]) and is_within_tolerance(
            sessions, exact_counts[key][2]
        )


def test_estimates_above_sketch_capacity_ignore_order_and_duplicates(spark):
    events = spark.range(200_000).selectExpr(
        "date_add(DATE '2024-05-01', int(id % 3)) AS event_date",
        "string(id div 2) AS user_id",
        "string(id) AS user_session",
        "if(id < 120000, 'a', 'b') AS category_code",
    )
    estimates, estimates_with_duplicates = (
        collect_sorted_rows(
            sketches.period_uniques(sketches.daily_sketches(df)).drop("events")
        )
        for df in (events, events.union(events).repartition(7))
    )
    assert estimates == estimates_with_duplicates
    assert (
        estimates[0][0] == "all"
        and is_within_tolerance(estimates[0][2], 100_000)
        and is_within_tolerance(estimates[0][3], 200_000)
    )
    overlap_events = events.filter("user_id < 30000").withColumn(
        "category_code", lit("b")
    )
    [(_, _, users_a, users_b, overlap)] = collect_sorted_rows(
        sketches.audience_overlap(events.union(overlap_events))
    )
    assert (
        is_within_tolerance(users_a, 60_000)
        and is_within_tolerance(users_b, 70_000)
        and is_within_tolerance(overlap, 30_000, 100_000)
    )


def test_price_quantiles(spark, data_dir):
    sql = """SELECT category_id, event_type, list(price ORDER BY price) FROM lake_events
        WHERE category_id NOTNULL AND event_type IN ('view', 'cart', 'purchase')
            AND price > 0 AND isfinite(price) GROUP BY ALL"""
    groups = {
        (category, event_type): prices
        for category, event_type, prices in run_exact_query(data_dir, sql)
    }
    result = collect_sorted_rows(queries.approx_price_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(p) for key, p in groups.items()
    }
    for category, event_type, count, *estimates in result:
        prices, rank_tolerance = groups[category, event_type], 0.01 * count + 1
        for quantile, estimate in zip(
            sketches.QUANTILES.values(), estimates, strict=True
        ):
            min_rank = bisect_left(prices, estimate) + 1
            max_rank = bisect_right(prices, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_heavy_hitters(spark, data_dir):
    result = collect_sorted_rows(queries.approx_heavy_hitters(spark, data_dir))
    for column in sketches.TRAFFIC_KEYS:
        sql = f"SELECT {column}, count(*) FROM lake_events WHERE {column} NOTNULL GROUP BY 1"
        exact_counts = dict(run_exact_query(data_dir, sql))
        total_rows = sum(exact_counts.values())
        reported = {value: stats for name, value, *stats in result if name == column}
        assert {
            value for value, count in exact_counts.items() if count >= 0.01 * total_rows
        } <= set(reported)
        for value, (estimate, reported_total) in reported.items():
            assert (
                reported_total == total_rows
                and exact_counts[value] >= 0.005 * total_rows
            )
            assert abs(estimate - exact_counts[value]) <= 0.005 * total_rows


def test_audience_overlap(spark, data_dir):
    sql = """SELECT split_part(category_code, '.', 1) AS d, list(DISTINCT user_id) FROM lake_events
        WHERE d <> '' AND user_id NOTNULL GROUP BY d"""
    audiences = {name: set(users) for name, users in run_exact_query(data_dir, sql)}
    result = collect_sorted_rows(queries.approx_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for a, b, users_a, users_b, overlap in result:
        audience_a = audiences[a]
        audience_b = audiences[b]
        assert is_within_tolerance(users_a, len(audience_a)) and is_within_tolerance(
            users_b, len(audience_b)
        )
        assert is_within_tolerance(
            overlap, len(audience_a & audience_b), len(audience_a | audience_b)
        )


def test_user_sampling_is_deterministic_and_keeps_all_events_per_user(
    spark, medium_snapshot
):
    events = snapshot.lake_events(spark, medium_snapshot)
    sample = sketches.sample_users(events)
    sampled_users = sample.select("user_id").distinct()
    user_count = events.select(count_distinct("user_id")).first()[0]
    assert (
        abs(sampled_users.count() - 0.1 * user_count)
        <= 4 * math.sqrt(0.09 * user_count) + 1
    )
    assert sample.count() == events.join(sampled_users, "user_id").count()
    cart_filter = "event_type = 'cart'"
    cart_sample = sketches.sample_users(events.filter(cart_filter).repartition(3))
    assert cart_sample.count() == sample.filter(cart_filter).count()
