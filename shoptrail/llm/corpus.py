"""Readers for a corpus snapshot: a folder with one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must not leak into training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``toxic`` and ``quality`` labels for a subset of documents, by ``doc_id``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")
