"""Helpers for building small synthetic test corpora from random words and special characters."""

import random

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.scratch import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "a\0b a\0 a",
    "non\xa0breaking space \x1c\x85 stays",
    "Ünïcödé 字 😀 İ ß",
    "x" * 5000 + " " + "x" * 4999 + "y",
    "same " * 100,
    "# * $ % & | < > ###\r\n\r\nline\nline\n line\n \n \nline",
]


def prose(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random words, each 1 to 20 bytes long."""
    word_ids = (rng.randrange(vocab_size) for _ in range(num_words))
    return " ".join(f"w{word_id}" * (1 + word_id % 4) for word_id in word_ids)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs default to a sequence from 0."""
    rows = [
        (doc_id, text, "en", f"source{index % 3}", text and len(text) or 0)
        for index, (doc_id, text) in enumerate(
            zip(ids or range(len(texts)), texts, strict=True)
        )
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Collect a dict mapping each unique key to a tuple of values, or a scalar for one column."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
