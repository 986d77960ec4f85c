"""The session warehouse, backed by a Parquet table."""

import logging
from collections.abc import Iterable, Mapping
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.errors import LoadMismatchError
from shoptrail.sources.files import Folder
from shoptrail.sources.journal import Journal
from shoptrail.sources.tables import DayTable

log = logging.getLogger(__name__)

RowCounts = Mapping[date, int]

# Journal operation for a write that retains none of its partitions' previous rows.
LOAD = "load"


class SessionStore(Protocol):
    """A store for warehouse sessions that loads each date on an all-or-nothing basis."""

    def prepare(self) -> None:
        """Prepare the store for a load."""

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the sessions for the given dates, or all sessions by default."""

    def row_counts(self, days: Iterable[date] | None = None) -> dict[date, int]:
        """Return the row count per date, omitting dates with no rows."""

    def add_days(self, sessions: DataFrame, source_counts: RowCounts) -> None:
        """Append sessions. ``source_counts`` gives their row count per date."""

    def replace_days(self, sessions: DataFrame, source_counts: RowCounts) -> None:
        """Overwrite the dates in ``source_counts`` with the given sessions."""


def verify_counts(expected: RowCounts, actual: RowCounts) -> None:
    """Raise ``LoadMismatchError`` if row counts differ, listing each date and both counts."""
    mismatches = [
        f"{day}: {count} rows sent, {actual.get(day, 0)} stored"
        for day, count in sorted(expected.items())
        if actual.get(day, 0) != count
    ]
    if mismatches:
        raise LoadMismatchError("; ".join(mismatches))


class Warehouse(DayTable):
    """A table with one row per session and ``etl_date``, in files sorted by user.

    Parquet writes are not atomic, so each write is journaled first and marked complete once the
    stored row counts are verified. ``prepare`` recovers from an interrupted write. If it was
    adding new partitions, the incomplete ones are emptied and treated as never loaded. If it was
    modifying existing partitions, it is rolled forward from previously staged data.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.WAREHOUSE_SESSIONS, ["etl_date"])
        self.journal = Journal(spark, f"{self.path}/_journal")

    def prepare(self) -> None:
        """Recover from interrupted writes so that no date is left partially loaded."""
        for entry, metadata in self.journal.unfinished().items():
            expected = {
                date.fromisoformat(day): count
                for day, count in metadata["rows"].items()
            }
            if metadata["draft"]:
                log.warning("completing the interrupted write %s", entry)
                self._publish(self._read_draft(metadata["draft"]), expected)
            else:
                actual = self.row_counts(expected)
                partial_days = [
                    day for day, count in actual.items() if count != expected[day]
                ]
                log.warning(
                    "write %s was interrupted; emptying %d days",
                    entry,
                    len(partial_days),
                )
                self.replace(self.read([]), partial_days)
            self.journal.finish(entry)

    def add_days(self, sessions: DataFrame, source_counts: RowCounts) -> None:
        """Append sessions. ``source_counts`` gives their row count per date."""
        existing = self.row_counts(source_counts)
        expected = {
            day: count + existing.get(day, 0) for day, count in source_counts.items()
        }
        if existing:
            self.rewrite_days(
                sessions.unionByName(self.read(existing)), expected, "append"
            )
        else:
            self._commit(sessions, expected, LOAD, {"draft": None})

    def replace_days(self, sessions: DataFrame, source_counts: RowCounts) -> None:
        """Overwrite the dates in ``source_counts`` with the given sessions."""
        if self.row_counts(source_counts):
            self.rewrite_days(sessions, source_counts)
        else:
            self._commit(sessions, source_counts, LOAD, {"draft": None})

    def rewrite_days(
        self,
        sessions: DataFrame,
        expected: RowCounts,
        operation: str = LOAD,
        **metadata: object,
    ) -> None:
        """Overwrite existing partitions with sessions that may be derived from them.

        ``metadata`` is journaled under ``operation`` in the same step that commits the write.
        """
        with Folder(self.spark, f"{self.path}/_drafts").draft() as staging_path:
            sessions.write.parquet(staging_path)
            staged = self._read_draft(staging_path)
            verify_counts(expected, dict(staged.groupBy("etl_date").count().collect()))
            self._commit(
                staged, expected, operation, {"draft": staging_path, **metadata}
            )

    def _commit(
        self, sessions: DataFrame, expected: RowCounts, operation: str, metadata: dict
    ) -> None:
        counts = {day.isoformat(): count for day, count in expected.items()}
        entry = self.journal.begin(operation, {"rows": counts, **metadata})
        self._publish(sessions, expected)
        self.journal.finish(entry)

    def _publish(self, sessions: DataFrame, expected: RowCounts) -> None:
        self.overwrite_partitions(sessions)
        verify_counts(expected, self.row_counts(expected))

    def _read_draft(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return super()._arrange(rows).sortWithinPartitions("etl_date", "user_id")
