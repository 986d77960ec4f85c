"""Tables partitioned by micro-batch ID for idempotent streaming writes.

When Spark replays an interrupted micro-batch, it overwrites the same partitions and reads only
earlier ones, so each batch takes effect exactly once. To upsert a row, a later batch writes the
same key again, and ``current`` selects the latest version.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import LongType, StructType

from shoptrail import schemas
from shoptrail.operators.ordered import top_per_key
from shoptrail.sources.files import Folder
from shoptrail.sources.tables import DayTable

FULL_COPY_EVERY = 50
MERGE_EVERY = 8


def current(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row version for each key."""
    latest_df = top_per_key(versions, key, [desc("micro_batch")], 1, "_position")
    return latest_df.drop("_position", "micro_batch")


def _with_micro_batch_field(schema: StructType | str) -> StructType:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return schemas.schema_of(**schemas.types_of(schema), micro_batch=LongType())


class DayLog:
    """A log partitioned by day, so a micro-batch reads and writes only the days it affects.

    Small partitions are merged by tiered compaction: every ``MERGE_EVERY``-th micro-batch writes
    its rows together with those of the batches since the last compaction, and compacted partitions
    are merged in the same way. Both the partitions read per day and the rewrites per row therefore
    grow logarithmically. A compacted partition supersedes its inputs for all later reads, so they
    can be removed by a retention policy.

    Args:
        merge: Reduces rows with a ``micro_batch`` column to the rows to retain, and drops that
            column. By default all rows are kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        day_column: str,
        table: type[DayTable] = DayTable,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows.drop("micro_batch"),
    ):
        self._table = table(
            spark, path, _with_micro_batch_field(schema), [day_column, "micro_batch"]
        )
        self._merge = merge

    def days(self) -> list[date]:
        """Return the days that contain rows, in ascending order."""
        return self._table.days()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, compacting earlier partitions when due."""
        batch_id_col = lit(batch_id).cast("long")
        if _compaction_span(batch_id) > 1:
            previous_df = self._read(
                None, batch_id - _compaction_span(batch_id) + 1, batch_id
            )
            rows = self._merge(
                previous_df.unionByName(rows.withColumn("micro_batch", batch_id_col))
            )
        self._table.overwrite_partitions(rows.withColumn("micro_batch", batch_id_col))

    def versions(
        self, days: Iterable[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Return row versions, optionally filtered to ``days`` and ``micro_batch < before``."""
        return self._read(days, 0, math.inf if before is None else before)

    def read(self) -> DataFrame:
        """Read all row versions and apply the merge function."""
        return self._merge(self.versions())

    def _read(
        self, days: Iterable[date] | None, start_batch: int, end_batch: float
    ) -> DataFrame:
        table, partition_dirs = self._table, []
        table_dir = Folder(table.spark, table.path)
        for day in table.days() if days is None else sorted(set(days)):
            day_dir, upper_bound = f"{table.day_column}={day}", end_batch
            batch_ids = (
                int(name.partition("=")[2]) for name in table_dir.names(day_dir)
            )
            for batch_id in sorted(batch_ids, reverse=True):
                if start_batch <= batch_id < upper_bound:
                    partition_dirs.append(f"{day_dir}/micro_batch={batch_id}")
                    upper_bound = batch_id - _compaction_span(batch_id) + 1
        return table.read_folders(partition_dirs)


def _compaction_span(batch_id: int) -> int:
    """Return how many micro-batches this batch's partitions cover, up to and including itself."""
    span = 1
    while (batch_id + 1) % (span * MERGE_EVERY) == 0:
        span *= MERGE_EVERY
    return span


class KeyedLog:
    """A changelog that resolves to one current row per key.

    Most micro-batches write only their changes. Every ``FULL_COPY_EVERY``-th writes a full
    snapshot. Reads start at the latest snapshot, so their cost does not grow with the stream's age.
    Partitions before the last two snapshots are never read again and can be left to expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        self._table = DayTable(
            spark, path, _with_micro_batch_field(schema), ["micro_batch"], gather=False
        )
        self.key = list(key)

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch's new or changed rows, writing a full snapshot when due."""
        batch_id_col = lit(batch_id)
        if batch_id and batch_id % FULL_COPY_EVERY == 0:
            latest_df = changes_df.withColumn("micro_batch", batch_id_col)
            changes_df = current(
                self.versions(before=batch_id).unionByName(latest_df), self.key
            )
        self._table.overwrite_partitions(
            changes_df.withColumn("micro_batch", batch_id_col)
        )

    def versions(self, before: int | None = None) -> DataFrame:
        """Return row versions from the latest snapshot on, ignoring ``micro_batch >= before``."""
        batch_ids = [int(name) for name in self._table.days()]
        prior_ids = [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]
        snapshot_id = max(
            (batch_id for batch_id in prior_ids if batch_id % FULL_COPY_EVERY == 0),
            default=0,
        )
        return self._table.read(
            str(batch_id) for batch_id in prior_ids if batch_id >= snapshot_id
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally as of just before the given micro-batch."""
        return current(self.versions(before), self.key)
