"""Compare the classifiers and the WARC archive with row-by-row reference implementations.

All texts, including the insults, are synthetic.
"""

import hashlib
import math
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from shoptrail.llm import warc
from shoptrail.llm.language import identify_language
from shoptrail.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    minimise_risk,
    score_toxicity,
)
from shoptrail.llm.words import ALPHANUMERIC_LOWER, TokenizedTexts, combine_hashes
from shoptrail.sources.scratch import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, create_documents_df
from tests.support import collect_sorted_rows


def get_compressed_size(text: str, dict_bytes: bytes) -> int:
    data = " ".join(re.findall("[a-z\x80-\U0010ffff]+", text.lower())).encode()
    parameters = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=2048, dict_size=len(dict_bytes), min_match=4
    )
    size = 0
    for start in range(0, len(data), 2048):
        dictionary = zstandard.ZstdCompressionDict(
            dict_bytes, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        size += len(compressor.compress(data[start : start + 2048]))
    return size


def test_identified_language_minimises_size_with_fresh_compressor(spark):
    rng = random.Random(0)
    vocabularies = {
        lang: ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(200)]
        for lang, letters in {
            "one": "aeistn",
            "three": "aeoszñ",
            "two": "aeurhß",
        }.items()
    }
    dictionaries = {
        lang: " ".join(vocab).encode() for lang, vocab in vocabularies.items()
    }
    texts = [*EDGE_CASE_TEXTS]
    for (vocab_a, vocab_b), length in product(
        product(vocabularies.values(), repeat=2), (1, 10, 900)
    ):
        mixed_words = rng.choices(vocab_a, k=length) + rng.choices(vocab_b, k=length)
        texts.append(", ".join(mixed_words).title())

    result_df = identify_language(create_documents_df(spark, texts), dictionaries)

    expected = dict.fromkeys(range(len(texts)), ("und", 0, "und"))
    for doc_id, text in enumerate(texts):
        if any(map(str.isalpha, text or "")):
            sizes = sorted(
                (get_compressed_size(text, dict_bytes), lang)
                for lang, dict_bytes in dictionaries.items()
            )
            (best_size, nearest_lang), (second_best_size, _) = sizes[:2]
            margin = (second_best_size - best_size) / (second_best_size + 16)
            expected[doc_id] = (
                nearest_lang,
                margin,
                nearest_lang if margin >= 0.01 else "und",
            )
    assert collect_by_id(result_df, "nearest_lang", "margin", "language") == expected
    assert {language for _, _, language in expected.values()} == {*vocabularies, "und"}


def test_toxicity_score_matches_per_word_reference(spark):
    word, stem = (
        TokenizedTexts(pa.array([term]), ALPHANUMERIC_LOWER)
        for term in ("grobniküs", "zlor")
    )
    term_hashes = np.append(
        word.hashes(), combine_hashes(stem.stem_hashes(4), np.uint64(4))
    )
    model = ToxicityModel(term_hashes.view(np.int64), np.array([0.7, 0.3]), bias=-3.0)
    rng = random.Random(0)
    fragments = [
        "grobniküs",
        "GROBNIKÜS",
        "zlor",
        "Zlorch",
        "zlo",
        "fine",
        "7",
        *" \n,-" * 3,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=length)) for length in range(0, 900, 9)),
    ]

    actual = collect_by_id(
        score_toxicity(create_documents_df(spark, texts), model), "score", "predicted"
    )

    for doc_id, text in enumerate(texts):
        words = re.findall("[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
        weighted_sum = sum(
            0.7 * (w == "grobniküs") + 0.3 * w.startswith("zlor") for w in words
        )
        score = 1 / (1 + math.exp(3 - 100 * weighted_sum / (len(words) + 100)))
        assert actual[doc_id] == (pytest.approx(score), score >= 0.3)
    assert {predicted for _, predicted in actual.values()} == {0, 1}


@pytest.mark.parametrize("seed", range(3))
def test_fitted_risk_is_no_worse_than_grid_search(seed):
    rng = np.random.default_rng(seed)
    prior = 0.2
    config = TrainingConfig()
    is_labelled = np.arange(600) < 100
    is_toxic = is_labelled | (np.arange(600) % 5 == 0)
    counts = rng.poisson(np.where(is_toxic[:, None], [1.5, 1.0], [0.1, 0.4])).astype(
        float
    )

    sparse_counts = (*np.nonzero(counts), counts[counts > 0])
    weights, bias = minimise_risk(sparse_counts, is_labelled, 2, prior, config)

    def compute_risk(candidate: tuple[float, float]) -> float:
        scores = 1 / (1 + np.exp(-bias - counts @ candidate))
        positive_risk = prior * np.mean((1 - scores[is_labelled]) ** 2)
        negative_risk = np.mean(scores[~is_labelled] ** 2) - prior * np.mean(
            scores[is_labelled] ** 2
        )
        return (
            positive_risk
            + max(0, negative_risk)
            + config.penalty * prior / 100 * sum(candidate)
        )

    assert (
        compute_risk(weights)
        <= min(map(compute_risk, product(np.arange(0, 6, 0.1), repeat=2))) + 1e-4
    )


def test_archive_round_trip_matches_brute_force_deduplication(spark, tmp_path):
    rng = random.Random(0)
    htmls = [
        None,
        "",
        *(letter * length for letter in "xé" for length in (499, 500, 999, 1000)),
    ]
    pages = [
        (rng.randrange(-40, 40), "http://example.org/", rng.choice(htmls))
        for _ in range(120)
    ]
    pages_df = create_local_df(
        spark, pages, "page_id long, url string, html string"
    ).repartition(3)

    warc.write_archive(
        pages_df, str(tmp_path), warc.ArchiveConfig(frame_bytes=3000, bundle_bytes=2000)
    )

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id for other_id, _, other_html in pages if other_html == html
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id < canonical_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert collect_sorted_rows(
        warc.read_archive(spark, str(tmp_path)), *columns
    ) == sorted(expected, key=repr)
