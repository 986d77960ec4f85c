"""Crash-safe rewrites of a table's date partitions with rows derived from those partitions."""

import logging
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from shoptrail.sources.files import Folder
from shoptrail.sources.journal import Journal
from shoptrail.sources.tables import DayTable
from shoptrail.sources.warehouse import Warehouse, verify_counts

log = logging.getLogger(__name__)


class Rewriter:
    """Stages new rows, verifies their counts and journals the write before replacing old rows."""

    def __init__(self, table: DayTable):
        self._table = table
        self._journal = Journal(table.spark, f"{table.path}/_rewrites")
        self._drafts = Folder(table.spark, f"{table.path}/_drafts")

    def settle(self) -> None:
        """Complete interrupted rewrites and empty the staging directories left by failed jobs."""
        spark = self._table.spark
        if isinstance(self._table, Warehouse):
            # Recover interrupted loads first, since they still need their staged data.
            self._table.prepare()
        for entry, metadata in self._journal.unfinished().items():
            log.warning(
                "completing the interrupted rewrite %s of %s", entry, self._table.path
            )
            expected = {
                date.fromisoformat(day): count
                for day, count in metadata["rows"].items()
            }
            self._publish(spark.read.parquet(metadata["draft"]), expected)
            self._journal.finish(entry)
        for name in self._drafts.names():
            self._table.read([]).write.mode("overwrite").parquet(
                f"{self._drafts.path}/{name}"
            )

    def rewrite(
        self,
        df: DataFrame,
        expected: Mapping[date, int],
        apply_layout: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Overwrite the dates in ``expected`` with ``df``, provided that the row counts match."""
        with self._drafts.draft() as staging_path:
            df.write.parquet(staging_path)
            staged = self._table.spark.read.schema(df.schema).parquet(staging_path)
            verify_counts(
                expected, dict(staged.groupBy(self._table.day_column).count().collect())
            )
            metadata = {
                "draft": staging_path,
                "rows": {str(day): n for day, n in expected.items()},
            }
            entry = self._journal.begin("rewrite", metadata)
            self._publish(apply_layout(staged), expected)
            self._journal.finish(entry)

    def _publish(self, df: DataFrame, expected: Mapping[date, int]) -> None:
        self._table.replace(df, expected)
        verify_counts(expected, self._table.row_counts(expected))
