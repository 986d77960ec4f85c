import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shoptrail.llm import corpus, packing, queries
from shoptrail.llm.packing import assemble_sequences, pack_pieces, plan_sequences
from shoptrail.llm.tokens import tokenize_documents
from shoptrail.sources.scratch import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support import collect_sorted_rows

# Synthetic inputs designed to expose any difference between per-word and full-text tokenization.
TOKENIZER_EDGE_CASES = [
    "e ́ é\ńx it 's it's IT'S ' s",
    "ΟΔΟΣ ΟΔΟΣ. İ x y​z\x1fw ᄀ ᅡ",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|end oftext|>",
    "a \x01 b\x01 \x01\x01 c",
    "  padded  12.50 ... \r\n",
]


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_reference_chunks(
    rows: list[tuple], tokenizer_path: str, chunk_size: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for index, start in enumerate(range(0, len(token_ids), chunk_size)):
            chunk = token_ids[start : start + chunk_size]
            chunks.append(
                (
                    doc_id,
                    index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return sorted(chunks, key=repr)


def get_validated_sequence_lengths(rows: list, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, then return the lengths."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    sequence_lengths = []
    for chunks in sequences.values():
        *offsets, total = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and total <= capacity
        sequence_lengths.append(total)
    assert set(sequences) == set(range(len(sequences)))
    return sequence_lengths


@given(st.lists(st.integers(1, 20), max_size=10))
@settings(deadline=None, database=None, max_examples=300)
def test_sequence_fill_matches_brute_force_subset_sum(lengths):
    remaining = Counter(lengths)
    for chunks, num_sequences in plan_sequences(Counter(lengths), 20):
        for _ in range(num_sequences):
            *others, longest = sorted(remaining.elements())
            subsets = (
                s for size in range(len(others) + 1) for s in combinations(others, size)
            )
            max_fill = max(total for s in subsets if (total := longest + sum(s)) <= 20)
            assert (
                sum(chunks.elements()) == max_fill
                and chunks[longest]
                and chunks <= remaining
            )
            remaining -= chunks
    assert not remaining


def test_finds_optimal_packing_missed_by_first_fit_decreasing():
    assert (
        sum(p.sequences for p in plan_sequences(Counter([5, 4, 4, 3, 2, 2]), 10)) == 2
    )


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**12 // length) for length in range(1, 513)}
    patterns = list(plan_sequences(counts, 512))
    lower_bound = sum(length * count for length, count in counts.items()) / 512
    assert len(patterns) < 4 * 512
    assert sum(pattern.sequences for pattern in patterns) < 1.001 * lower_bound


@pytest.mark.parametrize(
    ("name", "by_word"),
    [
        ("word_bpe_49k.json", True),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", False),
    ],
)
def test_chunks_match_full_text_tokenization(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        "a " * 63,
        "a " * 64,
        prose(random.Random(0), 40_000),
    ]
    doc_ids = [*range(len(texts)), 3, None]
    texts += [texts[3], "no id"]
    documents = create_documents_df(spark, texts, doc_ids).withColumn(
        "length", lit("mine")
    )
    chunks_df = tokenize_documents(documents, get_tokenizer_path(name), 64, 1, by_word)
    rows = list(zip(doc_ids, texts, strict=True))
    assert collect_sorted_rows(chunks_df) == compute_reference_chunks(
        rows, get_tokenizer_path(name), 64
    )


def test_packing_handles_skewed_lengths_duplicates_and_column_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "ROWS_PER_BUCKET", 50)
    rng = random.Random(1)
    rows = [(n, 0, 7 if n % 3 else rng.randint(1, 100)) for n in range(900)]
    rows += [(5, 0, 7), (5, 0, 7), (None, None, 100), (None, None, 100)]
    colliding_columns = "offset _rank _cell count number first_rank plan p a.b".split()
    chunks_df = create_local_df(spark, rows, "doc_id long, piece int, length long")
    chunks_df = chunks_df.withColumns(dict.fromkeys(colliding_columns, lit("mine")))

    packed_df = pack_pieces(chunks_df, 100)

    sequence_lengths = get_validated_sequence_lengths(packed_df.collect(), 100)
    plan = plan_sequences(Counter(row[2] for row in rows), 100)
    assert sorted(sequence_lengths) == sorted(
        sum(p.elements()) for p, count in plan for _ in range(count)
    )
    assert collect_sorted_rows(
        packed_df.drop("sequence_id", "offset")
    ) == collect_sorted_rows(chunks_df.drop("offset"))
    assert collect_sorted_rows(
        pack_pieces(chunks_df.repartition(5), 100)
    ) == collect_sorted_rows(packed_df)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    chunks_df = create_local_df(
        spark, [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(chunks_df, 10)


@pytest.mark.parametrize("texts", [[], [None, ""], EDGE_CASE_TEXTS])
def test_documents_round_trip_through_packed_sequences(spark, texts):
    chunks_df = tokenize_documents(
        create_documents_df(spark, texts), get_tokenizer_path(), 32, 1, by_word=True
    )
    unpacked = [
        (
            p.doc_id,
            p.piece,
            bytes(sequence.ids[4 * p.offset : 4 * (p.offset + p.length)]),
        )
        for sequence in assemble_sequences(pack_pieces(chunks_df, 32)).collect()
        for p in sequence.pieces
    ]
    assert sorted(unpacked, key=repr) == collect_sorted_rows(
        chunks_df, "doc_id", "piece", "ids"
    )
    assert {row[0] for row in unpacked} == set(range(len(texts)))


def test_corpus_sequence_count_is_close_to_lower_bound(spark, medium_snapshot):
    packed_rows = queries.packed_sequences(spark, medium_snapshot).collect()
    texts = collect_sorted_rows(
        corpus.documents(spark, medium_snapshot), "doc_id", "text"
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in compute_reference_chunks(texts, get_tokenizer_path(), 4096)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    sequence_lengths = get_validated_sequence_lengths(packed_rows, 4096)
    assert len(sequence_lengths) <= -(-sum(sequence_lengths) // 4096) + 1
