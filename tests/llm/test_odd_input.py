"""Test each operator on nulls, edge-case text, duplicates, column collisions and empty input."""

import random

import pytest
from pyspark.sql.functions import lit

from shoptrail.llm import warc
from shoptrail.llm.decontaminate import find_contamination
from shoptrail.llm.extraction import extract_text, learn_weights
from shoptrail.llm.language import build_dictionaries, identify_language
from shoptrail.llm.mixing import mix_sources, source_rates
from shoptrail.llm.near_duplicates import near_duplicate_groups
from shoptrail.llm.quality import classify_hosts, measure_quality
from shoptrail.llm.repeats import remove_repeats
from shoptrail.llm.sharding import assign_shards, equal_text_keys
from shoptrail.llm.toxicity import fit_from_labels, score_toxicity
from shoptrail.sources.scratch import materialize, new_scratch_path, create_local_df
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, prose

OUTPUT_COLUMN_NAMES = "n_words SCORE clean_text spans language kept copy shard slot payload digest".split()
OTHER_COLUMN_NAMES = (
    "row _row _home _host _words _draw _n_words _score count id a.b".split()
)


def to_pages_df(rows):
    return rows.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )


def archived(rows):
    archive_dir = new_scratch_path(rows.sparkSession, "archive")
    warc.write_archive(to_pages_df(rows), archive_dir)
    return warc.read_archive(rows.sparkSession, archive_dir)


def create_labels_df(rows):
    return rows.selectExpr("doc_id", "int(doc_id % 2) AS toxic")


def items(rows):
    return rows.filter("length(text) < 10").selectExpr("doc_id AS item_id", "text")


OPERATORS = {
    "contamination": lambda rows: find_contamination(rows, items(rows)),
    "near duplicates": near_duplicate_groups,
    "shards": lambda rows: assign_shards(rows, 3, equal_text_keys()),
    "language": lambda rows: identify_language(rows, build_dictionaries(rows)),
    "quality": lambda rows: classify_hosts(measure_quality(rows), "source"),
    "repeats": remove_repeats,
    "toxicity": lambda rows: score_toxicity(
        rows, fit_from_labels(rows, create_labels_df(rows))
    ),
    "archive": archived,
    "mixing": lambda rows: mix_sources(rows, source_rates(rows, budget=40)).filter(
        "copy = 0"
    ),
    "extraction": lambda rows: extract_text(
        to_pages_df(rows), learn_weights(to_pages_df(rows))
    ),
}


@pytest.fixture(scope="module")
def odd_rows(spark):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(0), 150_000)]
    rows = [(n, text, "en", "web", None) for n, text in enumerate(texts)]
    rows += [
        rows[3],
        rows[9],
        (3, "other text", None, None, 0),
        (None, "no id", "de", None, 5),
    ]
    documents = create_local_df(spark, [*rows, (None,) * 5], DOCUMENTS_SCHEMA)
    extra_columns = {
        name: lit("mine") for name in OUTPUT_COLUMN_NAMES + OTHER_COLUMN_NAMES
    }
    return materialize(documents.withColumns(extra_columns))


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_row_count_and_passthrough_columns(odd_rows, name):
    result = OPERATORS[name](odd_rows).toArrow()
    assert result.num_rows == odd_rows.count()
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    if name not in ("near duplicates", "archive"):
        assert all(
            set(result[column].to_pylist()) == {"mine"} for column in OTHER_COLUMN_NAMES
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(odd_rows, name):
    assert OPERATORS[name](materialize(odd_rows.limit(0))).collect() == []
