"""Readers for a snapshot: a directory with a ``<name>.parquet`` extract of each dataset.

The library's named queries, in the ``queries`` module of each package, run on a snapshot.
Those that write data use the session's shared scratch directory and never modify the snapshot.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.settings import Settings
from shoptrail.sources.scratch import distinct_days
from shoptrail.sources.tables import FrameByDay

# Named queries use a fixed clock so that their results are reproducible.
SETTINGS = Settings(clock=datetime(2024, 5, 15, 2, tzinfo=UTC))


def _table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def lake_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, uncleaned lake events."""
    return _table(spark, data_dir, "lake_events", schemas.LAKE_EVENTS)


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily feed as raw strings, each row tagged with the date of its file."""
    return _table(spark, data_dir, "feed_events", schemas.FEED_EVENTS)


def bulk_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered lines of the bulk exports."""
    return _table(spark, data_dir, "bulk_csv_lines", schemas.BULK_LINES)


def warehouse_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sessions stored in the warehouse."""
    return _table(spark, data_dir, "warehouse_sessions", schemas.WAREHOUSE_SESSIONS)


def staged_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated session facts staged for loading."""
    return _table(spark, data_dir, "staged_sessions", schemas.SESSION_FACTS)


def run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the run requests, each specifying a date to process."""
    return _table(spark, data_dir, "run_requests", schemas.RUN_REQUESTS)


def requested_days(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the distinct requested run dates."""
    return distinct_days(run_requests(spark, data_dir), "run_date")


def lake(spark: SparkSession, data_dir: str) -> FrameByDay:
    """Return the lake events as the ``DailySource`` that the jobs expect."""
    return FrameByDay(lake_events(spark, data_dir), "event_date")
