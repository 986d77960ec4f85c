"""Table maintenance: small-file compaction and user erasure requests."""

import copy
import logging
from collections.abc import Mapping
from datetime import date
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from shoptrail.errors import DataError
from shoptrail.operators.columns import unique_column_name, quoted
from shoptrail.operators.skew import FEW_KEYS
from shoptrail.sources.rewrites import Rewriter
from shoptrail.sources.scratch import (
    materialize,
    release,
    session_option,
    create_local_df,
    small_reads,
)
from shoptrail.sources.tables import DayTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

# With one concurrent writer per day partition, a task does not need to sort its rows by day.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_DAYS_PER_TASK = 16


class _FileStats(NamedTuple):
    files: int
    total_bytes: int
    largest: int

    def suit(self, target_bytes: int) -> bool:
        return (
            self.files <= 1 + 2 * self.total_bytes / target_bytes
            and self.largest <= 2 * target_bytes
        )

    def better_counts(self, target_bytes: int) -> list[int]:
        """Return candidate file counts: the ideal, then the maximum allowed for skewed row sizes."""
        return [
            -(-self.total_bytes // target_bytes),
            1 + 2 * self.total_bytes // target_bytes,
        ]


def compact(lake: DayTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite day partitions with too many or oversized files, and report on all partitions.

    A partition is skipped if its files average at least half the target size and none exceeds twice
    the target. Rows are unchanged. If interrupted, rerun before any other job writes to the lake.

    Merged files compress better than their inputs, so a partition may need several passes. Raises
    ``DataError`` if no candidate file count works, e.g. when a single row exceeds the size limit;
    the other partitions are still compacted.

    Each output file is sorted by time in a single task, so the target size bounds task memory.
    """
    rewriter = Rewriter(_without_repartition(lake))
    rewriter.settle()
    stats_before = stats_after = _file_stats_per_day(lake)
    attempted = set()
    while to_compact := {
        day: stats for day, stats in stats_after.items() if not stats.suit(target_bytes)
    }:
        file_counts = {
            day: count
            for day, stats in to_compact.items()
            for count in reversed(stats.better_counts(target_bytes))
            if (day, count) not in attempted
        }
        if not file_counts:
            days = ", ".join(map(str, sorted(to_compact)))
            raise DataError(
                f"{days} cannot be laid out in files of about {target_bytes} bytes"
            )
        attempted.update(file_counts.items())
        log.info("compacting %d days", len(file_counts))
        expected_counts = dict.fromkeys(file_counts, 0) | lake.row_counts(file_counts)
        repartition = partial(_one_task_per_file, wanted=file_counts)
        with small_reads(lake.spark):
            rewriter.rewrite(lake.read(file_counts), expected_counts, repartition)
        stats_after = _file_stats_per_day(lake)

    sizes_df = create_local_df(
        lake.spark,
        [
            (day, stats_before[day].files, stats.files, stats.total_bytes)
            for day, stats in stats_after.items()
        ],
        "event_date date, files_before long, files_after long, bytes_after long",
    )
    events_by_day = lake.read().groupBy("event_date")
    counts_df = events_by_day.agg(
        expr("count(*) AS day_rows"), expr("count(DISTINCT user_id) AS users")
    )
    return sizes_df.join(counts_df, "event_date")


def _without_repartition(table: DayTable) -> DayTable:
    """Return a copy of the table handle that does not repartition on write."""
    table_copy = copy.copy(table)
    table_copy.gather = False
    return table_copy


def _file_stats_per_day(lake: DayTable) -> dict[date, _FileStats]:
    partition_paths = [f"{lake.path}/{lake.day_column}={day}" for day in lake.days()]
    if not partition_paths:
        return {}
    files_df = lake.spark.read.format("binaryFile").load(partition_paths)
    day = expr(
        "date(right(substring_index(substring_index(path, '/', -2), '/', 1), 10))"
    )
    stats_df = files_df.groupBy(day).agg(F.count("*"), F.sum("length"), F.max("length"))
    return {day: _FileStats(*stats) for day, *stats in stats_df.collect()}


def _one_task_per_file(events: DataFrame, wanted: Mapping[date, int]) -> DataFrame:
    """Repartition each day's events evenly across ``wanted[day]`` tasks, one per output file."""
    offsets = accumulate(wanted.values(), initial=0)
    task_ranges = [
        (*entry, offset) for entry, offset in zip(wanted.items(), offsets, strict=False)
    ]
    file_count_col, partition_col = (
        unique_column_name(name, events.columns) for name in ("_files", "_first")
    )
    ranges_df = create_local_df(
        events.sparkSession,
        task_ranges,
        f"event_date date, {file_count_col} int, {partition_col} int",
    )
    partition_id = expr(
        f"int({partition_col} + pmod(xxhash64(monotonically_increasing_id()), {file_count_col}))"
    )
    return (
        events.join(broadcast(ranges_df), "event_date")
        .withColumn(partition_col, partition_id)
        .repartitionById(sum(wanted.values()), partition_col)
        .sortWithinPartitions("event_date", "event_time")
        .select(*map(quoted, events.columns))
    )


def erase_users(requests_df: DataFrame, tables: Mapping[str, DayTable]) -> DataFrame:
    """Delete all rows for each ``user_id`` in ``requests_df``, and report per table and day.

    Anonymous rows that share a session id and day with a requested user are also deleted, since
    they can be traced to that user. Only affected partitions are rewritten, and no previous version
    is retained. If interrupted, rerun before any other job writes to the tables.
    """
    users = materialize(requests_df.select("user_id").distinct())
    report_dfs = (
        _erase_from_table(users, table).select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, report_dfs)


def _erase_from_table(users: DataFrame, table: DayTable) -> DataFrame:
    rewriter = Rewriter(table)
    day_col = table.day_column
    rewriter.settle()
    session_col = (
        "user_session" if "user_session" in table.schema.names else "session_id"
    )
    can_broadcast_users = users.count() <= FEW_KEYS
    candidates_df = table.read()
    if can_broadcast_users:
        users = broadcast(users)
        anonymous_df = candidates_df.filter("user_id IS NULL")
        candidates_df = candidates_df.join(users, "user_id", "left_semi").unionByName(
            anonymous_df
        )
    # Pre-aggregate by key so that high-volume users do not skew the shuffles.
    key_counts_df = materialize(
        candidates_df.groupBy(day_col, session_col, "user_id").count()
    )
    user_keys_df = key_counts_df.join(users, "user_id", "left_semi")
    traceable_keys_df = key_counts_df.filter(
        f"user_id IS NULL AND {session_col} <> ''"
    ).join(user_keys_df, [day_col, session_col], "left_semi")
    to_erase_df = materialize(user_keys_df.unionByName(traceable_keys_df))
    counts_before = table.row_counts()
    erased_counts = dict(to_erase_df.groupBy(day_col).sum("count").collect())
    if erased_counts:
        log.info(
            "%s: erasing %d rows of %d days",
            table.path,
            sum(erased_counts.values()),
            len(erased_counts),
        )
        df = table.read(erased_counts)
        key_cols = [
            unique_column_name(name, df.columns)
            for name in ("_day", "_session", "_user")
        ]
        erase_keys_df = to_erase_df.select(day_col, session_col, "user_id").toDF(
            *key_cols
        )
        join_condition = expr(
            f"{day_col} = {key_cols[0]} AND {session_col} <=> {key_cols[1]} AND user_id <=> {key_cols[2]}"
        )
        expected_counts = {
            day: counts_before[day] - count for day, count in erased_counts.items()
        }
        anonymous_keys_df = erase_keys_df.filter(f"{key_cols[2]} IS NULL")
        if can_broadcast_users and anonymous_keys_df.count() <= FEW_KEYS:
            # Avoid a shuffle: rows are already grouped by day in the tasks that read them.
            other_users_df = df.join(users, "user_id", "left_anti").select(
                *map(quoted, df.columns)
            )
            retained_df = other_users_df.join(
                broadcast(anonymous_keys_df), join_condition, "left_anti"
            )
            with session_option(table.spark, _OPEN_FILES, str(_DAYS_PER_TASK)):
                Rewriter(_without_repartition(table)).rewrite(
                    retained_df, expected_counts
                )
        else:
            rewriter.rewrite(
                df.join(erase_keys_df, join_condition, "left_anti"), expected_counts
            )
    release(key_counts_df, to_erase_df)

    report_rows = [
        (day, count, erased_counts.get(day, 0)) for day, count in counts_before.items()
    ]
    report_df = create_local_df(
        table.spark, report_rows, "day date, rows_before long, rows_erased long"
    )
    rows_by_day = table.read().groupBy(col(day_col).alias("day"))
    counts_after_df = rows_by_day.agg(
        expr("count(*) AS rows_after"), expr("count(DISTINCT user_id) AS users_after")
    )
    return report_df.join(counts_after_df, "day", "left").fillna(0)
