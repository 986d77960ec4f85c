"""Base class and shared utilities for Structured Streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

# Maximum number of distinct micro-batch keys to broadcast when joining to a stored table.
MAX_BROADCAST_KEYS = 500_000


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints under ``folder``.

    A job restarted with the same folder resumes from its checkpoints.
    """

    input_schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def writers(self, rows: DataFrame) -> Sequence[DataStreamWriter]:
        """Build the job's stream writers without starting them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, rows: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        return [
            (writer.trigger(**trigger) if trigger else writer)
            .option("checkpointLocation", f"{self.folder}/checkpoints/{index}")
            .start()
            for index, writer in enumerate(self.writers(rows))
        ]

    def catch_up(self, rows: DataFrame) -> None:
        """Process all available input, then stop."""
        queries = self.start(rows, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def is_new_key() -> Column:
    """Return a streaming aggregate that is true if all of a key's rows came in one micro-batch.

    Unlike ``dropDuplicates``, an aggregation reduces hot keys before the shuffle. The check uses
    the micro-batch timestamp, which Spark checkpoints and reuses when it replays the batch.
    """
    return (F.min("batch_time") == F.max("batch_time")).alias("is_new")


def with_batch_time(rows: DataFrame) -> DataFrame:
    """Add the ``batch_time`` column required by ``is_new_key``."""
    return rows.withColumn("batch_time", current_timestamp())


def filter_by_keys(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join stored rows to a micro-batch's keys, broadcasting small sets to avoid a shuffle."""
    keys_df = keys_df.distinct()
    can_broadcast = keys_df.count() <= MAX_BROADCAST_KEYS
    return stored_df.join(
        broadcast(keys_df) if can_broadcast else keys_df, keys_df.columns, "left_semi"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch DataFrame for reuse and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
