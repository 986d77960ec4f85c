import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shoptrail.llm.position_index import PositionIndex
from shoptrail.llm.spelling import group_variants, word_occurrences
from shoptrail.sources.scratch import create_local_df
from tests.llm.support import create_documents_df
from tests.support import collect_sorted_rows


def are_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        shorter != longer
        and longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def compare_all_pairs(counts: dict[str, int], min_frequency_ratio: int) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    parents = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = (
            best
            if best and counts[best] >= min_frequency_ratio * counts[word]
            else None
        )

    def find_root(word: str) -> str:
        return find_root(parents[word]) if parents[word] else word

    rows = [
        (w, p, find_root(w), counts[w], len(neighbors[w]), counts.get(p))
        for w, p in parents.items()
    ]
    return sorted(rows, key=repr)


def create_word_occurrences_df(spark, counts: dict[str | None, int]):
    counts_df = create_local_df(spark, counts.items(), "word string, times int")
    return counts_df.selectExpr(
        "explode(array_repeat(word, times)) AS word"
    ).repartition(3)


@given(st.integers(1, 6), st.sampled_from([-1, 0, 1]), st.integers(0, 10**6))
@settings(deadline=None, database=None, max_examples=60)
def test_index_finds_words_at_edit_distance_one_within_range(
    word_length, length_delta, seed
):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("ab", k=word_length + length_delta * (n >= 10)))
        for n in range(200)
    ]
    width = min(word_length, word_length + length_delta) + 2
    index = PositionIndex(np.array([[*map(ord, word.ljust(width))] for word in words]))
    ranges = [sorted(rng.choices(range(10, 201), k=2)) for _ in range(10)]
    matches = index.search(np.arange(10), *np.array(ranges).T, length_delta)
    for query, bounds in enumerate(ranges):
        neighbors = [
            n for n in range(*bounds) if are_one_edit_apart(words[query], words[n])
        ]
        assert (matches.counts[query], matches.firsts[query]) == (
            len(neighbors),
            min(neighbors, default=-1),
        )


@pytest.mark.parametrize("block_size", [4096, 3])
def test_group_variants_matches_brute_force(spark, block_size):
    rng = random.Random(0)
    words = ["".join(rng.choices("aab\0～😀", k=rng.randint(1, 7))) for _ in range(900)]
    words += [f"commonprefix{word}" for word in words[:200]]
    counts = {word: rng.choice([1, 1, 2, 4, 8, 16, 32]) for word in words}
    groups_df = group_variants(
        create_word_occurrences_df(spark, counts), 1, 1, 2, block_size
    )
    expected = compare_all_pairs(counts, 2)
    assert collect_sorted_rows(groups_df) == expected
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_group_variants_handles_thresholds_ties_chains_and_long_words(spark):
    long_word = "x" * 5000 + "y" * 5000
    counts = {
        "spelling": 200,
        "spellin": 20,
        "spellxn": 2,
        "swelling": 21,
        "smelling": 1,
    }
    counts |= {
        "tiedwordb": 30,
        "tiedworda": 30,
        "tiedword": 3,
        "spelin": 50,
        None: 5,
        "": 5,
    }
    counts |= {long_word: 20, long_word[1:]: 2, long_word + "zz": 2}
    conflicting_columns = dict.fromkeys(
        ["n", "form", "root", "count", "size"], lit("mine")
    )
    groups_df = group_variants(
        create_word_occurrences_df(spark, counts).withColumns(conflicting_columns)
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(groups_df)} == {
        "spelling": (None, "spelling", 200, 2, None),
        "spellin": ("spelling", "spelling", 20, 2, 200),
        "spellxn": ("spellin", "spelling", 2, 1, 20),
        "swelling": (None, "swelling", 21, 1, None),
        "tiedworda": (None, "tiedworda", 30, 2, None),
        "tiedwordb": (None, "tiedwordb", 30, 2, None),
        "tiedword": ("tiedworda", "tiedworda", 3, 2, 30),
        long_word: (None, long_word, 20, 1, None),
        long_word[1:]: (long_word, long_word, 2, 1, 20),
        long_word + "zz": (None, long_word + "zz", 2, 0, None),
    }


def test_word_occurrences_extracts_letter_runs_and_lowercases_only_ascii(spark):
    texts = ["ÉCOLE d'été, x2yz œuf", None, "", "ab " * 100_000 + "LAST"]
    documents_df = create_documents_df(spark, texts).withColumn("word", lit("mine"))
    actual_counts = Counter(
        collect_sorted_rows(word_occurrences(documents_df, min_length=2))
    )
    first_doc_counts = {(0, "École"): 1, (0, "été"): 1, (0, "yz"): 1, (0, "uf"): 1}
    assert actual_counts == first_doc_counts | {(3, "ab"): 100_000, (3, "last"): 1}


def test_empty_input_returns_no_rows_with_expected_columns(spark):
    groups_df = group_variants(word_occurrences(create_documents_df(spark, [])))
    assert groups_df.collect() == []
    assert groups_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
