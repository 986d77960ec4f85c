import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import near_duplicates
from shoptrail.llm.components import smallest_reachable
from shoptrail.llm.near_duplicates import (
    SimilarityJoinConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from shoptrail.llm.shingles import NUM_MINHASHES, ParityBitmaps, shingle_sets, sketch
from shoptrail.sources.scratch import create_local_df
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    replace_random_words,
    prose,
)
from tests.support import collect_sorted_rows


def cluster_by_brute_force(
    texts: list[str], shingle_size: int
) -> dict[int, tuple[int, int]]:
    shingles = []
    for words in (text.lower().split() for text in texts):
        starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
        shingles.append({tuple(words[i : i + shingle_size]) for i in starts})
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return {n: (len(shingles[n]), component_ids[n]) for n in range(len(texts))}


def generate_edge_case_corpus(shingle_size: int) -> list[str]:
    """Generate edit chains, near-threshold pairs, dense and sparse clusters, and a shared prefix."""
    rng = random.Random(shingle_size)
    texts = [prose(rng, 40 * shingle_size)]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 3))
    for edits in [3, 4, 5, 6] * 10:
        texts += [
            original := prose(rng, 40 * shingle_size),
            replace_random_words(rng, original, edits),
        ]
    dense_base, sparse_base, prefix = (prose(rng, 50 * shingle_size) for _ in range(3))
    texts += [replace_random_words(rng, dense_base, 1) for _ in range(60)]
    texts += [
        replace_random_words(rng, sparse_base, rng.randint(2, 5)) for _ in range(60)
    ]
    texts += [
        f"{prefix} {prose(rng, rng.randint(4, 12) * shingle_size)}" for _ in range(60)
    ]
    texts += ["", " ", "solo", "SOLO", "solo solo", dense_base.upper()]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        SimilarityJoinConfig(),
        SimilarityJoinConfig(shingle_words=2),
        SimilarityJoinConfig(shingle_words=2, node_size=6, block_size=4, partners=1),
    ],
    ids=["five words", "two words", "deep trees and small tiles"],
)
def test_groups_match_brute_force_clustering(spark, join):
    texts = generate_edge_case_corpus(join.shingle_words)
    groups_df = near_duplicate_groups(create_documents_df(spark, texts), join)
    assert collect_by_id(
        groups_df, "n_shingles", "component_id"
    ) == cluster_by_brute_force(texts, join.shingle_words)


def test_salting_handles_hot_join_keys_and_exact_duplicates(spark, conf, monkeypatch):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(near_duplicates, "_PAIRS_PER_COPY", 20)
    monkeypatch.setattr("shoptrail.operators.skew.HOT_ROWS", 20)
    original_with_computed = near_duplicates.with_computed
    max_bucket_sizes = []

    def spy_with_computed(df, *args):
        if "b_salt" in df.columns:
            max_bucket_sizes.append(
                df.groupBy("b", "b_salt").count().agg(F.max("count")).first()[0]
            )
        return original_with_computed(df, *args)

    monkeypatch.setattr(near_duplicates, "with_computed", spy_with_computed)
    rng = random.Random(0)
    original = prose(rng, 100)
    texts = (
        [replace_random_words(rng, original, 1) for _ in range(400)]
        + ["a copy"] * 50
        + [prose(rng, 100)]
    )
    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts), SimilarityJoinConfig(shingle_words=2)
    )
    assert collect_by_id(
        groups_df, "n_shingles", "component_id"
    ) == cluster_by_brute_force(texts, 2)
    assert 0 < max(max_bucket_sizes) <= 40


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    texts = [
        "a b c d",
        "a b c d e",
        "p q r",
        "p q r s",
        "a b c d",
        "x",
        "x",
        "x",
        None,
        None,
    ]
    ids = [1, 2, 3, 4, 1, None, 6, 7, 8, 9]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, texts, ids), SimilarityJoinConfig(shingle_words=1)
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (1,),
        (3,),
        (4,),
        (6,),
        (8,),
        (9,),
        (None,),
    ]


def test_single_tree_recall_at_threshold_matches_predicted_recall():
    config = SimilarityJoinConfig()
    rng = np.random.default_rng(0)
    num_pairs = 2000
    shingle_pools = rng.integers(0, 2**64, (num_pairs, 100), np.uint64)
    sketches = [
        sketch(shingles)[2]
        for pool in shingle_pools
        for shingles in (pool[:90], pool[10:])
    ]
    minhashes = np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, NUM_MINHASHES)
    doc_indices = np.arange(2 * num_pairs)
    doc_indices, nodes = config.descend(
        minhashes, doc_indices, (doc_indices // 2).astype(np.uint64), 7
    )
    matched = doc_indices[
        (doc_indices % 2 == 0) & np.isin(nodes, nodes[doc_indices % 2 == 1])
    ]
    assert len(set(matched)) / num_pairs == pytest.approx(
        1 - config.miss_chance(1, 7), abs=0.04
    )
    assert config.miss_chance(config.trees, config.levels[-1]) <= 1 - config.recall


def test_parity_bitmaps_give_lower_bound_on_symmetric_difference():
    rng = random.Random(3)
    words = prose(rng, 600).split()
    shingles = list(
        shingle_sets(pa.array([" ".join(words[:n]) for n in range(1, 600, 13)]), 2)
    )
    left, right = np.array(list(combinations(range(len(shingles)), 2))).T
    lower_bounds = ParityBitmaps([sketch(s)[3] for s in shingles]).least_differences(
        left, right
    )
    exact = [
        len(np.setxor1d(shingles[a], shingles[b]))
        for a, b in zip(left, right, strict=True)
    ]
    assert (lower_bounds <= exact).all() and lower_bounds.any()


@pytest.mark.parametrize("links_per_task", [1000, 20])
def test_connected_components_are_labelled_by_minimum_id(spark, links_per_task):
    path = random.Random(0).sample(range(-5, 45), 50)
    edges = [*zip(path, path[1:], strict=False), (100, 101), (101, 100)]
    components_df = smallest_reachable(
        create_local_df(spark, edges, "a long, b long"), links_per_task
    )
    assert collect_by_id(components_df, "component", key="id") == dict.fromkeys(
        path, -5
    ) | {100: 100, 101: 100}
