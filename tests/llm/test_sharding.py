import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from shoptrail.llm import sharding
from shoptrail.llm.sharding import assign_shards, equal_text_keys, write_shards
from shoptrail.sources.scratch import create_local_df
from tests.llm.support import create_documents_df
from tests.support import collect_sorted_rows


def assert_shards_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_duplicates_are_colocated_and_oversized_group_spans_few_shards(spark, tmp_path):
    texts = (
        ["flood"] * 200
        + [f"pair {n // 2}" for n in range(60)]
        + [f"{n}" for n in range(341)]
    )
    documents_df = create_documents_df(spark, texts)
    sharded_df = assign_shards(documents_df, 6, equal_text_keys())
    rows = sharded_df.collect()
    assert_shards_balanced_and_contiguous(rows, 6)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert len(shards_by_text.pop("flood")) <= 3
    assert all(len(shards) == 1 for shards in shards_by_text.values())

    resharded_df = assign_shards(documents_df.repartition(5), 6, equal_text_keys())
    assert collect_sorted_rows(resharded_df) == collect_sorted_rows(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, *sharded_df.columns) == collect_sorted_rows(
        sharded_df
    )


def test_swaps_reduce_edge_cut_when_shards_are_full(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 4)
    rng = random.Random(2)
    pairs = combinations(range(120), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if rng.random() < (0.4 if a // 30 == b // 30 else 0.005)
    ]
    rows = [
        (n, [key for key, edge in enumerate(edges) if n in edge]) for n in range(120)
    ]
    documents_df = create_local_df(spark, rows, "doc_id long, links array<long>")
    assignments = assign_shards(documents_df, 4, "links", tolerance=0.02).collect()
    assert_shards_balanced_and_contiguous(assignments, 4)
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    # Random assignment would cut 75% of the edges.
    assert Counter(shard_by_id[a] != shard_by_id[b] for a, b in edges)[
        True
    ] < 0.35 * len(edges)


def test_groups_are_colocated_and_rows_shuffled_at_exact_capacity(spark):
    group_ids = [n // 10 for n in range(2400)]
    documents_df = create_documents_df(
        spark, [f"group {group_id}" for group_id in group_ids], group_ids
    )
    rows = (
        assign_shards(documents_df, 24, equal_text_keys())
        .orderBy("shard", "slot")
        .collect()
    )
    assert_shards_balanced_and_contiguous(rows, 24)
    assert len({(row.text, row.shard) for row in rows}) == 240
    # In random order, the next row is a duplicate with probability 9/99, so expect 216 +/- 14 pairs.
    assert (
        160 < sum(row.text == next_row.text for row, next_row in pairwise(rows)) < 270
    )


def test_small_graph_cut_is_within_one_edge_of_optimal(spark):
    groups = [(0, 1, 2, 3), (4, 5), (6, 7, 8), (9, 10), (3, 4), (8, 9), (5, 11)]
    rows = [
        (n, [key for key, group in enumerate(groups) if n in group]) for n in range(14)
    ]
    sharded_df = assign_shards(
        create_local_df(spark, rows, "doc_id long, links array<long>"), 2, "links"
    )

    def count_cut_edges(doc_ids: set[int]) -> int:
        return sum(
            (a in doc_ids) != (b in doc_ids)
            for g in groups
            for a, b in combinations(g, 2)
        )

    min_cut = min(
        count_cut_edges(set(doc_ids)) for doc_ids in combinations(range(14), 7)
    )
    assert (
        count_cut_edges(
            {row.doc_id for row in sharded_df.filter("shard = 0").collect()}
        )
        <= min_cut + 1
    )


def test_allows_more_shards_than_rows_and_rejects_zero_shards(spark):
    documents_df = create_documents_df(spark, ["a", "a", None], [1, 1, None])
    assert_shards_balanced_and_contiguous(
        assign_shards(documents_df, 24, equal_text_keys()).collect(), 24
    )
    with pytest.raises(ValueError, match="shards"):
        assign_shards(documents_df, 0, equal_text_keys())
