"""Parquet tables that are read and overwritten by date partition."""

import hashlib
from collections.abc import Iterable, Sequence
from datetime import date
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import DateType, StringType, StructType

from shoptrail import schemas
from shoptrail.functions.times import is_in_days
from shoptrail.operators.columns import (
    quoted,
    escape_reserved_columns,
    unescape_reserved_columns,
)
from shoptrail.sources.extra_columns import ExtraColumns
from shoptrail.sources.files import Folder
from shoptrail.sources.scratch import distinct_days, create_local_df

# A batch is identified by its date or, if it spans several days, by a label such as "2024-05".
Batch = date | str


class DailySource(Protocol):
    """A source that can list its available dates and read rows by date."""

    def days(self) -> list[date]:
        """Return the available dates in ascending order."""

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the rows for the given dates, or all rows by default."""


class FrameByDay:
    """Adapts a DataFrame with a date column to the ``DailySource`` protocol."""

    def __init__(self, rows: DataFrame, day_column: str):
        self._rows = rows
        self._day_column = day_column

    def days(self) -> list[date]:
        """Return the available dates in ascending order."""
        return distinct_days(self._rows, self._day_column)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the rows for the given dates, or all rows by default."""
        return (
            self._rows
            if days is None
            else self._rows.filter(is_in_days(self._day_column, days))
        )


class DayTable:
    """A Snappy-compressed Parquet table partitioned by date, e.g. ``column=2024-05-01``.

    Additional ``partition_by`` columns subpartition each date. The first may also be a string
    column, for batches identified by a label. Only one job may write to a date at a time.

    With ``gather``, rows are rebalanced by the partition columns before a write, so that not every
    task writes a file to every partition; Spark still splits a large partition across tasks.
    Disable it when each task already holds only a few dates.

    An ``open_ended`` table also preserves columns outside its schema; see ``ExtraColumns``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        gather: bool = True,
        open_ended: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.day_column = self.partition_by[0]
        self.gather = gather
        self.open_ended = open_ended

    def days(self) -> list[Batch]:
        """List the partition dates in ascending order without reading any data."""
        prefix = f"{self.day_column}="
        names = Folder(self.spark, self.path).names()
        values = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        if isinstance(self.schema[self.day_column].dataType, DateType):
            return [date.fromisoformat(value) for value in values]
        return values

    def read(self, days: Iterable[Batch] | None = None) -> DataFrame:
        """Read the given dates, or all by default. Files in other partitions are not listed."""
        available = self.days()
        selected = (
            available if days is None else sorted(set(days).intersection(available))
        )
        return self.read_folders([f"{self.day_column}={day}" for day in selected])

    def read_folders(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partition directories, relative to the table root."""
        extra = self.extra_columns() if self.open_ended else None
        schema = StructType([*self.schema, *(extra.stored_fields() if extra else ())])
        if partitions:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            rows = reader.parquet(
                *(f"{self.path}/{partition}" for partition in partitions)
            )
        else:
            rows = create_local_df(self.spark, [], schema)
        return rows.select(
            *map(quoted, self.schema.names), *(extra.values() if extra else ())
        )

    def extra_columns(self) -> ExtraColumns:
        """Return the columns added to an ``open_ended`` table through schema evolution."""
        return ExtraColumns(self.spark, f"{self.path}/_columns")

    def day_versions(self) -> dict[Batch, str]:
        """Return a fingerprint of the file names in each date partition.

        Every write changes the fingerprint, since Spark generates new file names. This takes one
        listing per partition directory, which must contain the data files directly.
        """
        table_dir = Folder(self.spark, self.path)
        files_by_day = {
            day: table_dir.names(f"{self.day_column}={day}") for day in self.days()
        }
        return {day: _sha1_hex("/".join(files)) for day, files in files_by_day.items()}

    def row_counts(self, days: Iterable[Batch] | None = None) -> dict[Batch, int]:
        """Return the row count per date, omitting dates with no rows."""
        return dict(self.read(days).groupBy(self.day_column).count().collect())

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing data."""
        self._writer(rows).mode("append").parquet(self.path)

    def stage(self, rows: DataFrame, staging_path: str) -> None:
        """Write rows to a new staging directory in the table's layout, for ``adopt`` to commit."""
        self._writer(rows).parquet(staging_path)

    def adopt(self, staging_path: str) -> None:
        """Move staged files into the table. Unlike ``append``, this is idempotent."""
        Folder(self.spark, staging_path).move_files(self.path)

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def replace(self, rows: DataFrame, days: Iterable[Batch]) -> None:
        """Fully overwrite ``days`` with ``rows``, writing all dates in one Spark job.

        Spark's dynamic overwrite skips partitions that receive no rows, so a date or event
        type missing from a rerun would keep stale rows. Those partitions are emptied explicitly.
        """
        days = list(days)
        old_files = self._files(days)
        self.overwrite_partitions(rows)
        if old_files:
            empty_df = create_local_df(self.spark, [], self.schema).drop(
                *self.partition_by
            )
            for stale_dir in {
                path.rpartition("/")[0] for path in old_files & self._files(days)
            }:
                empty_df.write.mode("overwrite").parquet(stale_dir)

    def _files(self, days: list[Batch]) -> set[str]:
        return {unquote(uri) for uri in self.read(days).inputFiles()}

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Apply the table's physical layout to the rows before writing."""
        return rows.hint("rebalance", *self.partition_by) if self.gather else rows

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        output_df = self._arrange(rows)
        if self.open_ended:
            output_df = self.extra_columns().register(output_df, self.schema.names)
        return output_df.write.partitionBy(*self.partition_by).option(
            "compression", "snappy"
        )


class EventTypeTable(DayTable):
    """A ``DayTable`` of events subpartitioned by ``event_type``.

    Event types are free text. Values that are unsafe as directory names share the partition
    ``event_type=(other)`` and are preserved in the ``other_type`` column, from which ``read``
    restores them. An input column that is also named ``other_type`` is escaped in storage.

    Events come from daily files or lake partitions, so they are written without a shuffle.
    """

    _FOLDER_NAME = r"^[A-Za-z0-9][A-Za-z0-9_ -]{0,63}\z"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ):
        storage_schema = schemas.schema_of(
            **schemas.types_of(schema), other_type=StringType()
        )
        partition_cols = [*partition_by, "event_type"]
        super().__init__(
            spark, path, storage_schema, partition_cols, gather=False, open_ended=True
        )

    def read_folders(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions and restore each event's original type."""
        original_type = expr("if(event_type = '(other)', other_type, event_type)")
        events = (
            super().read_folders(partitions).withColumn("event_type", original_type)
        )
        return unescape_reserved_columns(events.drop("other_type"), "other_type")

    def _arrange(self, rows: DataFrame) -> DataFrame:
        event_type = col("event_type")
        is_unsafe_name = ~event_type.rlike(self._FOLDER_NAME)
        return escape_reserved_columns(rows, "other_type").withColumns(
            {
                "other_type": when(is_unsafe_name, event_type),
                "event_type": when(is_unsafe_name, "(other)").otherwise(event_type),
            }
        )


def lake_table(spark: SparkSession, path: str) -> DayTable:
    """Return the lake table of typed, uncleaned events, partitioned by UTC event date."""
    return DayTable(spark, path, schemas.LAKE_EVENTS, ["event_date"], open_ended=True)


def _sha1_hex(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()
