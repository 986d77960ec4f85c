"""Queries that run each corpus operator with production settings on a snapshot directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from shoptrail.llm import corpus
from shoptrail.llm.columns import in_training_fold
from shoptrail.llm.decontaminate import find_contamination
from shoptrail.llm.extraction import extract_text, learn_weights
from shoptrail.llm.filter_audit import audit_standard_filters
from shoptrail.llm.language import build_dictionaries, identify_language
from shoptrail.llm.mixing import mix_sources, source_rates
from shoptrail.llm.near_duplicates import SimilarityJoinConfig, near_duplicate_groups
from shoptrail.llm.packing import pack_pieces
from shoptrail.llm.quality import classify_hosts, measure_quality
from shoptrail.llm.repeats import remove_repeats
from shoptrail.llm.sharding import assign_shards, equal_text_keys
from shoptrail.llm.tokens import tokenize_documents
from shoptrail.llm.toxicity import fit_from_labels, score_toxicity
from shoptrail.llm.warc import read_archive, write_archive
from shoptrail.sources.scratch import new_scratch_path

SHARDS = 24
SEQUENCE_TOKENS = 4096


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with benchmark test items."""
    texts = corpus.documents(spark, data_dir).select("doc_id", "text")
    return find_contamination(texts, corpus.benchmark(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate groups at 80% Jaccard similarity of word bigrams."""
    groups = near_duplicate_groups(
        corpus.documents(spark, data_dir), SimilarityJoinConfig(shingle_words=2)
    )
    return groups.drop("text_hash")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count, co-locating identical texts."""
    documents = corpus.documents(spark, data_dir).select(
        "doc_id",
        expr("nvl(octet_length(text), 0) + 8L AS size"),
        expr("crc32(nvl(text, '')) AS text_crc32"),
        equal_text_keys().alias("links"),
    )
    return assign_shards(documents, SHARDS, "links").selectExpr(
        *("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot"),
        "cast(NULL AS int) AS grown_shard",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries built from the training fold.

    ``lang_pred`` is the nearest language, even if the prediction is ``rejected`` for a low margin.
    """
    documents = corpus.documents(spark, data_dir)
    dictionaries = build_dictionaries(documents.filter(in_training_fold()))
    return identify_language(documents.select("doc_id", "text"), dictionaries).select(
        "doc_id",
        (~in_training_fold()).alias("held_out"),
        col("nearest_lang").alias("lang_pred"),
        "score",
        expr("language <> nearest_lang AS rejected"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics with document- and source-level failure flags."""
    metrics = measure_quality(
        corpus.documents(spark, data_dir).select("doc_id", "source", "text")
    )
    return classify_hosts(metrics.drop("text"), "source").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rule_failed", "host_failure_rate", "host_failed"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated passages, and hash the rest."""
    texts = corpus.documents(spark, data_dir).select("doc_id", "text")
    irregular_whitespace = r"[\\t-\\r][ \\t-\\r]*| [ \\t-\\r]+"
    normalized_text = (
        f"trim(regexp_replace(nvl(clean_text, ''), '{irregular_whitespace}', ' '))"
    )
    return remove_repeats(texts).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training fold."""
    texts = corpus.documents(spark, data_dir).select("doc_id", "text")
    labels = corpus.labels(spark, data_dir)
    model = fit_from_labels(
        texts.filter(in_training_fold()), labels.filter(in_training_fold())
    )
    return score_toxicity(texts, model).select(
        "doc_id", (~in_training_fold()).alias("held_out"), "score", "predicted"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the scratch directory and read back record metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(corpus.pages(spark, data_dir), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to a shuffled corpus of equal size, weighting each source by sqrt(total bytes)."""
    documents = corpus.documents(spark, data_dir)
    return mix_sources(documents, source_rates(documents))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = corpus.pages(spark, data_dir)
    return extract_text(pages, learn_weights(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per source at each step of all 120 orderings of the five filters."""
    return audit_standard_filters(
        corpus.documents(spark, data_dir), corpus.labels(spark, data_dir)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document, or chunk of a long one, a position in a 4,096-token sequence.

    Loads the tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` env variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    documents = corpus.documents(spark, data_dir)
    pieces = tokenize_documents(
        documents, tokenizer_path, SEQUENCE_TOKENS, end_id=1, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
