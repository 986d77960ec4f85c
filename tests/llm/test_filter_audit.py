import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql.functions import expr, lit

from shoptrail.llm.filter_audit import (
    PackedCounters,
    audit_filters,
    audit_standard_filters,
    standard_failures,
)
from shoptrail.sources.scratch import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, create_documents_df, prose
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(
    doc_id: int | None, text: str | None, rows: list[tuple]
) -> set[str]:
    text = text or ""
    words = text.encode().split()
    same_text_ids = [
        row_id
        for row_id, row_text, _ in rows
        if (row_text or "") == text and row_id is not None
    ]
    failure_flags = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * sum("A" <= char <= "Z" for char in text) > 5 * len(text),
        any(symbol in text for symbol in "#$%&*|"),
        doc_id is not None and min(same_text_ids) < doc_id,
    )
    return {
        filter_id
        for filter_id, failed in zip("ABCDE", failure_flags, strict=True)
        if failed
    }


def evaluate_filter_permutations(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[k] == 1} - {None} for k in (1, 2)
    )
    docs_by_source = defaultdict(list)
    steps = []
    shapley = Counter()
    for doc_id, text, source in rows:
        docs_by_source[source or ""].append(
            (doc_id, get_failed_filters(doc_id, text, rows))
        )
    for source_key, docs in docs_by_source.items():
        for order in permutations("ABCDE"):
            remaining = docs
            for step, filter_id in enumerate(order, 1):
                dropped = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                failing = [failed for _, failed in docs if filter_id in failed]
                shapley[source_key, filter_id] += len(dropped)
                counts = (
                    len(remaining),
                    len(dropped),
                    len(failing) - len(dropped),
                    failing.count({filter_id}),
                )
                dropped_by_label = (
                    sum(doc_id in ids for doc_id in dropped)
                    for ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (source_key, "".join(order), step, *counts, *dropped_by_label)
                )
    return sorted(
        ((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps), key=repr
    )


def test_audit_counts_match_brute_force_filter_permutations(spark):
    rng = random.Random(0)
    texts = [
        rng.choice([str, str.upper])(
            prose(rng, rng.choice([20, 80]), rng.choice([10, 5000]))
        )
        + rng.choice(["", " #"])
        for _ in range(90)
    ]
    texts = rng.choices(texts, k=200) + EDGE_CASE_TEXTS * 2 + [prose(rng, 150_000)]
    rows = [
        (n, text, rng.choice(["web", "books", "", None]))
        for n, text in enumerate(texts)
    ]
    rows += [
        rows[0],
        rows[150],
        (None, texts[1], "web"),
        (None, None, None),
        (3, "other", "solo"),
    ]
    labels = [
        (n, rng.choice([0, 1, None]), rng.choice([0, 1])) for n in range(0, 300, 2)
    ]
    labels += [(2, 1, 1), (2, 0, 0), (None, 1, 1)]
    colliding_columns = (
        "part mask count words digest short duplicate good toxic kept".split()
    )
    documents = create_local_df(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(3)
    documents = documents.withColumns(dict.fromkeys(colliding_columns, lit("mine")))

    audit_df = audit_standard_filters(
        documents, create_local_df(spark, labels, LABELS_SCHEMA)
    )

    assert collect_sorted_rows(audit_df) == evaluate_filter_permutations(rows, labels)


def test_values_exactly_at_threshold_pass(spark):
    def generate_text(num_distinct_words: int) -> str:
        return " ".join(f"w{n % num_distinct_words}" for n in range(100))

    texts = ["w " * 50, "w " * 49, generate_text(65), generate_text(64)]
    texts += ["A" + "😀" * 19, "A" + "É" * 18]
    failures_df = standard_failures(create_documents_df(spark, texts))
    flags_by_id = collect_by_id(failures_df, "short", "repetitive", "shouting")
    assert [flags_by_id[n][n // 2] for n in range(6)] == [False, True] * 3


def test_audits_custom_filters(spark):
    numbers_df = create_local_df(spark, [[n] for n in (*range(12), None)], "n int")
    failures = {"even": expr("n % 2 = 0"), "third": expr("n % 3 = 0")}
    assert collect_sorted_rows(audit_filters(numbers_df, failures, lit(None))) == [
        ("", "even>third", 1, 7, 6, 0, 4, 10),
        ("", "even>third", 2, 5, 2, 2, 2, 6),
        ("", "third>even", 1, 9, 4, 0, 2, 6),
        ("", "third>even", 2, 5, 4, 2, 4, 10),
    ]
    with pytest.raises(ValueError, match="filters"):
        audit_filters(numbers_df, {}, "n")


def test_packed_counters_do_not_overflow_into_adjacent_fields():
    counters = PackedCounters("ABCDE", ["good"])
    max_docs = (2**63 - 1) // 120
    per_doc_counts = counters.unpack(counters.pack(0b100001), 1)
    assert per_doc_counts.max() == 120
    assert (
        counters.unpack(counters.pack(0b100001) * max_docs, max_docs)
        == per_doc_counts * max_docs
    ).all()
    with pytest.raises(OverflowError):
        counters.unpack(counters.pack(1) * (max_docs + 1), max_docs + 1)


def test_empty_input_returns_empty_audit(spark):
    audit_df = audit_standard_filters(
        create_documents_df(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert audit_df.collect() == [] and audit_df.columns[-3:] == [
        "good_lost",
        "toxic_lost",
        "shapley",
    ]
