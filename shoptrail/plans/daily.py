"""End-to-end pipeline from events to the warehouse, for nightly, backfill and catch-up runs."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoptrail.functions.times import is_in_days
from shoptrail.operators.slicing import to_feed_format, resolve_source_days, slice_days
from shoptrail.plans.export import export_days
from shoptrail.plans.layout import Layout
from shoptrail.plans.load import LoadMode, load_days, with_stored_totals
from shoptrail.plans.transform import BatchCounts, transform_days, transform_feed
from shoptrail.settings import Settings
from shoptrail.sources.scratch import create_local_df
from shoptrail.sources.tables import DailySource
from shoptrail.sources.warehouse import SessionStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DayRun:
    """The result of processing one day. ``problems`` is empty unless the load was rejected."""

    run_date: date
    source_date: date
    counts: BatchCounts
    problems: dict[str, int]

    @property
    def status(self) -> str:
        """The load status: ``loaded`` or ``refused``."""
        return "refused" if self.problems else "loaded"


@dataclass(frozen=True)
class DailyJob:
    """Clean, aggregate, load and validate daily batches.

    Clean events and session facts are written to ``layout``, and sessions to ``store``. Each stage
    overwrites its own output and the load rejects existing keys, so retries never create
    duplicates. Use ``replace`` mode to reload a stored day.
    """

    layout: Layout
    store: SessionStore
    settings: Settings
    mode: LoadMode = "append"

    def run_night(self, lake: DailySource, day: date) -> DayRun:
        """Process one day from the lake, keeping its CSV export for downstream consumers."""
        return self._load(
            *export_and_transform(lake, [day], self.layout, self.settings)
        )[0]

    def run_feed(self, feed: DailySource, days: Iterable[date]) -> list[DayRun]:
        """Process the shop's daily CSV files for the given days."""
        counts = transform_feed(feed, days, self.layout, self.settings)
        return self._load(counts, {batch.etl_date: batch.etl_date for batch in counts})

    def backfill(self, lake: DailySource, days: Iterable[date]) -> list[DayRun]:
        """Process multiple lake days at once, with the same result as separate nightly runs."""
        source_days = resolve_source_days(lake, days, self.settings.fill_missing_days)
        events = to_feed_format(slice_days(lake, source_days))
        counts = transform_days(events, list(source_days), self.layout, self.settings)
        return self._load(counts, source_days)

    def pending_days(self, days: Iterable[date]) -> list[date]:
        """Clean up partially written days, then return the requested days with no stored rows."""
        requested_days = set(days)
        self.store.prepare()
        return sorted(requested_days - set(self.store.row_counts(requested_days)))

    def catch_up(self, lake: DailySource, days: Iterable[date]) -> list[DayRun]:
        """Backfill only pending days. To resume an interrupted run, pass the same days again."""
        pending = self.pending_days(days)
        log.info("%d days are pending", len(pending))
        return self.backfill(lake, pending) if pending else []

    def _load(
        self, counts: Sequence[BatchCounts], source_days: Mapping[date, date]
    ) -> list[DayRun]:
        loads = load_days(
            self.layout.session_facts, source_days, self.store, self.settings, self.mode
        )
        problems = {load.etl_date: load.problems for load in loads}
        return [
            DayRun(
                batch.etl_date,
                source_days[batch.etl_date],
                batch,
                problems.get(batch.etl_date, {}),
            )
            for batch in counts
        ]


def export_and_transform(
    lake: DailySource, days: Iterable[date], layout: Layout, settings: Settings
) -> tuple[list[BatchCounts], dict[date, date]]:
    """Export lake days as CSV and transform the exported files, including any extra columns.

    Returns the counts for each day and a mapping from each day to its source day in the lake.
    """
    source_days = export_days(lake, days, layout.exports, settings)
    return (
        transform_days(
            layout.exports.read(source_days), list(source_days), layout, settings
        ),
        source_days,
    )


def build_run_log(
    spark: SparkSession, runs: Sequence[DayRun], store: SessionStore
) -> DataFrame:
    """Build a run log with one row per processed day, including its current stored totals."""
    rows = [
        (
            run.run_date,
            run.source_date,
            run.counts.raw_rows,
            run.counts.clean_rows,
            run.counts.sessions,
            run.counts.warned,
            run.status,
        )
        for run in runs
    ]
    schema = (
        "etl_date date, source_date date, raw_rows long, clean_rows long, sessions long,"
        " warned boolean, status string"
    )
    stored = store.read(run.run_date for run in runs)
    run_log = with_stored_totals(create_local_df(spark, rows, schema), stored)
    return run_log.withColumnRenamed("etl_date", "run_date").orderBy("run_date")


def build_catch_up_report(
    store: SessionStore, pending_days: Iterable[date]
) -> DataFrame:
    """Return the totals for every stored day, flagging days that were pending before catch-up."""
    daily_totals = (
        store.read()
        .groupBy("etl_date")
        .agg(
            expr("count(*) AS session_rows"),
            expr("coalesce(sum(event_count), 0) AS total_events"),
            expr("coalesce(sum(purchase_count), 0) AS total_purchases"),
        )
    )
    was_pending = is_in_days("etl_date", pending_days).alias("was_pending")
    return daily_totals.select("etl_date", was_pending, *daily_totals.columns[1:])
