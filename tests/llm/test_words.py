import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.columns import SLICE_BYTES, iter_text_slices
from shoptrail.llm.words import (
    ALPHANUMERIC_LOWER,
    NOT_BLANK,
    TokenizedTexts,
    window_hashes,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAB é\0\n\x1c.", max_size=60), max_size=6
)


def is_one_to_one(values: list, hashes: np.ndarray) -> bool:
    pairs = set(zip(values, hashes.tolist(), strict=True))
    return len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    for alphabet, tokenize in (
        (NOT_BLANK, lambda text: re.findall(r"[^\x20\x09-\x0D]+", text)),
        (ALPHANUMERIC_LOWER, lambda text: re.findall("[abé]+", text.lower())),
    ):
        expected = [tokenize(text or "") for text in texts]
        tokenized = TokenizedTexts(pa.array(texts, pa.string()), alphabet)
        assert tokenized.counts.tolist() == [len(words) for words in expected]
        assert is_one_to_one(
            [word for words in expected for word in words], tokenized.hashes()
        )


@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 9))
@settings(deadline=None, database=None)
def test_window_hashes_match_iff_windows_are_equal(bits, width):
    hashes = TokenizedTexts(pa.array([" ".join(map(str, bits))]), NOT_BLANK).hashes()
    windows = [tuple(bits[i : i + width]) for i in range(len(bits) - width + 1)]
    assert is_one_to_one(windows, window_hashes(hashes, width))


def test_cut_preserves_characters_outside_removed_spans():
    tokenized = TokenizedTexts(pa.array(["é  b\tc\nd", None, "e f"]), NOT_BLANK)
    spans, clean_texts = tokenized.cut(
        np.array([False, True, True, False, False, False])
    )
    assert (spans, clean_texts) == ([[(1, 3)], [], []], ["é  \nd", None, None])


def test_slices_cover_all_texts_once():
    texts = pa.array(["a", None, "b" * SLICE_BYTES, "c" * 2 * SLICE_BYTES, ""])
    assert list(iter_text_slices(texts)) == [slice(0, 3), slice(3, 4), slice(4, 5)]
