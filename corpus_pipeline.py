"""Build a sharded training corpus from raw documents.

The pipeline filters out toxic documents, removes near duplicates, strips benchmark passages,
resamples sources to their target weights, and shards the result. Each stage is materialized
before the next reads it, so losing an executor never recomputes an earlier stage. A stage's
intermediate tables are deleted as soon as its output is materialized.

Every stage processes texts without truncation, returns empty output for empty input, and passes
extra columns through unchanged, except that the last stage overwrites ``shard`` and ``slot``.

    python corpus_pipeline.py SNAPSHOT OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from shoptrail.llm import corpus
from shoptrail.llm.columns import in_training_fold, pack_row
from shoptrail.llm.decontaminate import decontaminate
from shoptrail.llm.mixing import mix_sources, source_rates
from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.queries import SHARDS
from shoptrail.llm.sharding import assign_shards, equal_text_keys, write_shards
from shoptrail.llm.toxicity import drop_toxic, fit_from_labels
from shoptrail.session import build_session
from shoptrail.sources.scratch import materialize_result, release


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, based only on each row's text.

    Null and empty texts are kept. If there are no labels, all documents are kept.
    """
    labels = corpus.labels(spark, sf_dir).filter(in_training_fold())
    return drop_toxic(docs, fit_from_labels(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Documents with no words or no id are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them.

    Each row is evaluated only on its text. Null and empty texts are kept, and ``n_chars`` is
    updated to match the cleaned text.
    """
    cleaned = decontaminate(docs, corpus.benchmark(spark, sf_dir))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", coalesce(length, "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to weight each source by the root of its byte count, then shuffle them.

    Upsampled copies keep their ``doc_id``. Documents with no source are treated as one source.
    Null ids and texts are sampled normally, and duplicate rows each get the same number of copies.
    """
    return mix_sources(
        pack_row(docs, "doc_id", "text", "source"), source_rates(docs)
    ).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row, placing identical texts in one shard if they fit.

    Slots are assigned independently per copy, so the corpus stays shuffled. Null texts are not
    treated as copies. Rows with the same id and text, or with no id, each get their own slot.
    """
    return assign_shards(docs, SHARDS, equal_text_keys())


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", cut_benchmarks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a snapshot's documents. Empty input returns an empty result."""
    docs = corpus.documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_result(stage, spark, docs, sf_dir)
        release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a sharded corpus."
    )
    parser.add_argument(
        "snapshot", help="a folder with documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.snapshot), args.output)


if __name__ == "__main__":
    main()
