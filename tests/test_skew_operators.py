"""Skew-aware operators return the same results as their standard equivalents."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import expr

from shoptrail.analytics import duckdb_sql, queries
from shoptrail.analytics.paths import top_session_paths
from shoptrail.operators import overlap, skew
from shoptrail.operators.itemsets import find_frequent_itemsets
from shoptrail.operators.ordered import (
    RunningAggregate,
    with_adjacent_value,
    with_running_aggregates,
)
from shoptrail.sources import snapshot
from shoptrail.sources.scratch import create_local_df
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def numbers(spark):
    rng = random.Random(5)
    rows = [
        (n, rng.choice("aaab"), rng.randrange(-30, 30), rng.choice([1, 2, 7, None]))
        for n in range(200)
    ]
    return create_local_df(spark, rows, "id long, key string, at long, value long")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(numbers, keys):
    actual_df = with_running_aggregates(
        numbers,
        keys,
        "at",
        expr("floor(at / 7)"),
        total=RunningAggregate("sum", "value"),
        latest=RunningAggregate("max", "if(value = 7, at, NULL)"),
        upcoming=RunningAggregate("min", "if(value = 7, at, NULL)", "later"),
    )
    partition_clause = "PARTITION BY key" if keys else ""
    expected_df = numbers.selectExpr(
        "*",
        f"sum(value) OVER ({partition_clause} ORDER BY at) AS total",
        f"max(if(value = 7, at, NULL)) OVER ({partition_clause} ORDER BY at) AS latest",
        f"min(if(value = 7, at, NULL)) OVER ({partition_clause} ORDER BY at DESC) AS upcoming",
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(("side", "function"), [("earlier", "lag"), ("later", "lead")])
def test_adjacent_value_matches_lag_and_lead(numbers, side, function):
    bucket = expr("floor(at / 3)")
    actual_df = with_adjacent_value(
        numbers, ["key"], ["at", "id"], bucket, "value", "adjacent", side
    )
    expected_df = numbers.selectExpr(
        "*", f"{function}(value) OVER (PARTITION BY key ORDER BY at, id)"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.fixture
def few_rows_are_hot(monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 2)
    monkeypatch.setattr(skew, "HOT_KEYS", 3)


@pytest.mark.usefixtures("few_rows_are_hot")
def test_skew_join_matches_standard_join(numbers):
    counts_df = numbers.filter("at > -20").groupBy("at").count()
    actual_df = skew.skew_join(numbers, counts_df, ["at"], "count")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        numbers.join(counts_df, "at")
    )


@pytest.mark.usefixtures("few_rows_are_hot")
@pytest.mark.parametrize(
    "name", ["revenue_concentration", "bought_together", "also_viewed"]
)
def test_queries_match_reference_sql_with_hot_keys(spark, awkward_snapshot, name):
    result_df = getattr(queries, name)(spark, awkward_snapshot)
    assert_matches_sql(result_df, getattr(duckdb_sql, name.upper()), awkward_snapshot)


@pytest.fixture(scope="module")
def groups():
    """Return many small groups, a few large ones, and one containing most of the items."""
    rng = random.Random(9)
    items = [f"{n}" for n in range(400)] + ["", "é"]
    sizes = [rng.randint(1, 6) for _ in range(150)] + [40, 40, 60, 300]
    return [
        set(rng.sample(items[-60:] if size < 10 else items, size)) for size in sizes
    ]


@pytest.fixture(scope="module")
def members(spark, groups):
    rows = [(group_id, item) for group_id, group in enumerate(groups) for item in group]
    return overlap.memberships(
        create_local_df(spark, rows * 2, "no long, id string"), ["no"], "id"
    )


@pytest.mark.parametrize("needed", [1, 2, 3])
def test_overlapping_pairs_match_brute_force(members, groups, needed):
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    actual_df = overlap.find_overlapping_pairs(
        members, needed, f"{needed}", f"shared >= {needed}"
    )
    assert sorted(
        collect_sorted_rows(actual_df, "item_a", "item_b", "shared")
    ) == sorted(
        (a, b, count) for (a, b), count in pair_counts.items() if count >= needed
    )


@pytest.mark.parametrize(("narrow", "block_items"), [(10, 64), (1, 40), (50, 2048)])
def test_top_cooccurring_items_match_brute_force(members, groups, narrow, block_items):
    pair_counts = Counter(pair for group in groups for pair in permutations(group, 2))
    ranks, expected = Counter(), []
    for (item, other), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranks[item] += 1
        if ranks[item] <= 4:
            expected.append((item, other, ranks[item], count))
    actual_df = overlap.top_cooccurring_items(members, 4, narrow, block_items)
    assert sorted(
        collect_sorted_rows(actual_df, "item", "other", "rank", "shared")
    ) == sorted(expected)


def test_crawler_sessions_over_large_catalogue_need_few_comparisons(spark, monkeypatch):
    original_best_per_block = overlap._best_per_block
    input_counts = []

    def spy_best_per_block(rows, columns, *sizes):
        input_counts.append((rows.count(), columns.count()))
        return original_best_per_block(rows, columns, *sizes)

    monkeypatch.setattr(overlap, "_best_per_block", spy_best_per_block)
    visits_df = spark.range(20_000).selectExpr(
        "format_string('%05d', id) AS product",
        "explode(array(0, 1, 2 + id % 2)) AS session",
    )
    actual_df = overlap.top_cooccurring_items(
        overlap.memberships(visits_df, ["session"], "product"), 2
    )
    assert collect_sorted_rows(
        actual_df.filter("item = '19999'"), "other", "shared"
    ) == [("00001", 3), ("00003", 3)]
    assert input_counts == [(2 * 3, 2 * 3 * 3)]


@pytest.mark.usefixtures("few_rows_are_hot")
def test_frequent_itemsets_handle_basket_with_all_frequent_items(spark):
    items = [f"{n:04d}" for n in range(1000)]
    baskets = [items, *([item] for item in items * 2), items[:4], items[:4], items[2:6]]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual_df = find_frequent_itemsets(
        create_local_df(spark, rows, "no long, item string"), ["no"], needed=3
    )
    multi_item_sets = [
        list(subset) for size in (2, 3, 4) for subset in combinations(items[:4], size)
    ]
    assert sorted(collect_sorted_rows(actual_df)) == sorted(
        (subset, sum(set(subset).issubset(basket) for basket in baskets))
        for subset in [*([item] for item in items), *multi_item_sets]
    )


def test_long_paths_are_built_when_they_can_rank_in_top_paths(spark, awkward_snapshot):
    paths_df = top_session_paths(
        snapshot.lake_events(spark, awkward_snapshot), long_path=2
    )
    assert_matches_sql(paths_df, duckdb_sql.TOP_SESSION_PATHS, awkward_snapshot)


def test_path_shares_include_long_paths(spark, small_snapshot):
    paths_df = top_session_paths(
        snapshot.lake_events(spark, small_snapshot), count=3, long_path=20
    )
    sql = f"FROM ({duckdb_sql.TOP_SESSION_PATHS}) WHERE path_rank <= 3"
    assert_matches_sql(paths_df, sql, small_snapshot)
