import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc, lit

import corpus_pipeline
from shoptrail.llm import corpus
from shoptrail.sources.scratch import materialize, create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    prose,
)
from tests.support import collect_sorted_rows

BENCHMARK_QUESTION = "which of these twelve made up words is the right answer here"


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    """Write a synthetic snapshot and return its path.

    Documents with an ID below 100 are toxic. They are followed by clean documents,
    near duplicates, benchmark-contaminated text and edge cases.
    """
    rng = random.Random(0)
    snapshot_dir = tmp_path_factory.mktemp("pipeline")
    texts = [prose(rng, 200, 500) + " grobnik" * 5 * (n < 100) for n in range(500)]
    texts += [
        texts[100],
        replace_random_words(rng, texts[101], 1),
        f"{prose(rng, 50)} {BENCHMARK_QUESTION}",
        *EDGE_CASE_TEXTS,
    ]
    documents = create_documents_df(
        spark, [*texts, f"{prose(rng, 60_000, 500)} {BENCHMARK_QUESTION}"]
    )
    edge_case_rows = [
        (None,) * 5,
        (None, "no id", None, None, None),
        *documents.filter("doc_id = 102").collect(),
    ]
    extra_columns = {
        name: lit("mine") for name in ("score", "row", "copy", "kept", "shard", "n_hit")
    }
    tables = {
        "documents": documents.union(
            create_local_df(spark, edge_case_rows, documents.schema)
        ).withColumns(extra_columns),
        "labels": documents.filter("doc_id % 2 = 0").selectExpr(
            "doc_id", "int(doc_id < 100) toxic"
        ),
        "benchmark": create_local_df(
            spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{snapshot_dir}/{name}.parquet")
    return str(snapshot_dir)


def test_each_stage_is_applied_and_preserves_clean_documents(spark, snapshot):
    stage_dfs = [corpus.documents(spark, snapshot)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], snapshot)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert all(
        collect_sorted_rows(df.select("score", "row").distinct()) == [("mine",) * 2]
        for df in stage_dfs
    )
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert raw - non_toxic == Counter(range(100))
    assert non_toxic - deduplicated == Counter(
        [500, 501, 102, 503 + EDGE_CASE_TEXTS.index("ONE")]
    )
    assert decontaminated == deduplicated and sharded == mixed
    cleaned_doc = stage_dfs[3].filter("doc_id = 502").first()
    assert len(cleaned_doc.text.split()) == 50 and cleaned_doc.n_chars == len(
        cleaned_doc.text
    )
    longest_doc = stage_dfs[3].orderBy(desc("n_chars")).first()
    assert len(longest_doc.text.split()) == 60_000
    assert set(mixed) < set(decontaminated) and max(mixed.values()) > 1
    assert stage_dfs[-1].select("shard", "slot").distinct().count() == sharded.total()


def test_empty_input_returns_empty_corpus(spark, snapshot, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{snapshot}/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and result_df.columns[-2:] == ["shard", "slot"]


def test_cleans_up_intermediate_scratch_tables(spark, snapshot, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "shoptrail.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    result_df = corpus_pipeline.run(spark, snapshot)
    assert len(list(tmp_path.glob("*/*"))) == 1
    assert result_df.select("shard").distinct().count() == corpus_pipeline.SHARDS
