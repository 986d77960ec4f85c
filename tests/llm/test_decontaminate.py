import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.automaton import SuffixAutomaton
from shoptrail.llm.decontaminate import decontaminate, find_contamination
from shoptrail.sources.scratch import create_local_df
from tests.llm.support import collect_by_id, create_documents_df, prose

TOKENS_STRATEGY = st.lists(st.integers(0, 2), max_size=12)


def create_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


@given(st.lists(TOKENS_STRATEGY, max_size=4), TOKENS_STRATEGY)
@settings(deadline=None, database=None, max_examples=300)
def test_suffix_automaton_finds_longest_match_at_each_position(sequences, stream):
    ngrams = {
        tuple(s[i:j]) for s in sequences for j in range(len(s) + 1) for i in range(j)
    }
    expected = [
        max((end - i for i in range(end) if tuple(stream[i:end]) in ngrams), default=0)
        for end in range(1, len(stream) + 1)
    ]
    assert [
        length for _, length in SuffixAutomaton.of(sequences).scan(stream)
    ] == expected


@pytest.mark.parametrize(
    ("coverage", "sizes"), [(1.0, ()), (0.7, ()), (0.3, (10**6, 100)), (1.0, (200,))]
)
def test_contamination_matches_brute_force_ngram_search(spark, coverage, sizes):
    rng = random.Random(1)
    items = [(n, prose(rng, rng.choice([4, 5, 6, 9, 15]), 3)) for n in range(12)]
    texts = [prose(rng, rng.randrange(40), 4) for _ in range(80)]
    expected = {}
    for doc_id, words in enumerate(text.split() for text in texts):
        hit_positions, matched_ids = set(), set()
        for item_id, item_words in ((item_id, text.split()) for item_id, text in items):
            size = min(6, math.ceil(coverage * len(item_words)))
            ngrams = [
                item_words[i : i + size] for i in range(len(item_words) - size + 1)
            ]
            for start in (
                i for i in range(len(words)) if words[i : i + size] in ngrams
            ):
                hit_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
        clean_words = [
            word for position, word in enumerate(words) if position not in hit_positions
        ]
        expected[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(matched_ids),
            clean_words,
        )

    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        6,
        coverage,
        *sizes,
    )
    actual = collect_by_id(result_df, "n_words", "n_hit", "item_ids", "clean_text")
    assert {key: (*row[:3], row[3].split()) for key, row in actual.items()} == expected
    assert any(row[1] for row in expected.values())


@pytest.mark.parametrize(("chars_per_pass", "tables"), [(10**6, 0), (3000, 1)])
def test_large_benchmark_does_not_materialize_text(
    spark, monkeypatch, tmp_path, chars_per_pass, tables
):
    monkeypatch.setattr(
        "shoptrail.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    items = [(n, f"item {n:03d} " * 10) for n in range(50)]
    documents = create_documents_df(
        spark, ["clean", items[7][1] + items[8][1] + "rest"]
    )
    result_df = find_contamination(
        documents, create_benchmark_df(spark, items), 10, 1.0, chars_per_pass, 500
    )
    assert collect_by_id(result_df, "n_hit", "item_ids") == {
        0: (0, []),
        1: (40, ["7", "8"]),
    }
    scratch_dfs = [spark.read.parquet(str(path)) for path in tmp_path.glob("*/*")]
    assert [len(df.columns) for df in scratch_dfs] == [2] * tables
    assert not any("rest" in str(df.collect()) for df in scratch_dfs)


def test_matching_ignores_case_and_punctuation(spark):
    items = [
        (7, "Who wrote it?"),
        (7, "who wrote it"),
        (None, "no id"),
        (8, None),
        (9, "?!"),
    ]
    texts = ["So: WHO... wrote-it! Me.", "who wrote", "it", "has no ID", None]
    result_df = find_contamination(
        create_documents_df(spark, texts), create_benchmark_df(spark, items)
    )
    assert collect_by_id(result_df, "n_hit", "item_ids", "clean_text") == {
        0: (3, ["7"], "So: ! Me."),
        1: (0, [], "who wrote"),
        2: (0, [], "it"),
        3: (2, [], "has "),
        4: (0, [], None),
    }


def test_drops_mostly_contaminated_documents(spark):
    documents = create_documents_df(spark, ["a b c", "a b x y z", None, ""])
    cleaned_df = decontaminate(documents, create_benchmark_df(spark, [(1, "a b")]))
    assert cleaned_df.columns == documents.columns
    assert collect_by_id(cleaned_df, "text") == {1: " x y z", 2: None, 3: ""}
    assert decontaminate(documents, create_benchmark_df(spark, [])).count() == 4
