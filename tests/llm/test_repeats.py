import random
from collections import Counter

import pytest

from shoptrail.llm.repeats import DIFFERENCE_COVERS, remove_repeats
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    replace_random_words,
    prose,
)


def compute_retained_words(texts: list[str], window: int) -> list[list[str]]:
    tokenized = [text.split() for text in texts]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    retained_words = []
    for words, ngrams in zip(tokenized, ngrams_by_doc, strict=True):
        removed_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        retained_words.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return retained_words


@pytest.mark.parametrize(("period", "residues"), DIFFERENCE_COVERS.items())
def test_difference_covers_are_complete(period, residues):
    assert {(a - b) % period for a in residues for b in residues} == set(range(period))


@pytest.mark.parametrize("window", [3, 16, 35, 50])
def test_remove_repeats_matches_brute_force(spark, conf, window):
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(window)
    texts = []
    # Cover passages at and just below the window size, at every offset in a period and at the end of a text.
    for offset in range(32):
        for length in (window - 1, window):
            passage = prose(rng, length)
            texts += [
                f"{prose(rng, offset)} {passage}",
                f"{prose(rng, 5)} {passage} {prose(rng, 9)}",
            ]
    original = prose(rng, 400)
    shared_passage = prose(rng, 60)
    texts += [
        original,
        replace_random_words(rng, original, 6),
        "la " * (window + 1),
        "lo " * window,
    ]
    texts += [f"{prose(rng, n)} {shared_passage} {prose(rng, 3)}" for n in range(40)]
    # Duplicate and null IDs must not cause spans to be attributed to the wrong text.
    ids = [None if n % 7 == 0 else n // 3 for n in range(len(texts))]
    texts, ids = [*texts, texts[5]], [*ids, ids[5]]

    rows = remove_repeats(create_documents_df(spark, texts, ids), window).collect()
    expected = dict(zip(texts, compute_retained_words(texts, window), strict=True))
    assert len(rows) == len(texts)
    for row in rows:
        assert row.clean_text.split() == expected[row.text]
        assert row.n_removed == row.n_words - len(expected[row.text])
        assert row.n_removed == sum(span.end - span.start for span in row.spans)


def test_remove_repeats_supports_string_ids(spark):
    documents_df = create_documents_df(spark, ["a b c", "a b d"]).selectExpr(
        "'id' || doc_id doc_id", "text"
    )
    assert collect_by_id(remove_repeats(documents_df, 2), "n_removed") == {
        "id0": 2,
        "id1": 2,
    }
