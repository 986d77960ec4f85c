"""The command line: one command per job, for a scheduler or an operator to call.

Exit status: 0 if all went well, 1 if the job failed because of its data, 2 for wrong usage, and
3 if the job ran but refused a file or a day.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from shoptrail.catalog import all_queries
from shoptrail.errors import DataError
from shoptrail.operators import bulk_lines
from shoptrail.operators.summary import register_views
from shoptrail.plans import (
    corrections,
    daily,
    export,
    ingest,
    load,
    reporting,
    transform,
    upkeep,
)
from shoptrail.plans.layout import Layout
from shoptrail.plans.replay import replay_rejected, resume_interrupted_replays
from shoptrail.session import build_session
from shoptrail.settings import DROP_RATE_THRESHOLD, Settings
from shoptrail.sources.bulk_files import read_export_lines
from shoptrail.sources.csv_days import CsvDays, read_event_files
from shoptrail.sources.database import BATCH_SIZE, SqlWarehouse
from shoptrail.sources.tables import DayTable, lake_table
from shoptrail.sources.warehouse import SessionStore
from shoptrail.streaming import ingest as stream_ingest
from shoptrail.streaming import journeys, totals
from shoptrail.streaming.base import StreamJob, parquet_stream

log = logging.getLogger(__name__)

OK, FAILED, REFUSED = 0, 1, 3


@dataclass(frozen=True)
class Call:
    """The parsed arguments, and the things that they name."""

    args: argparse.Namespace
    layout: Layout
    settings: Settings

    @property
    def days(self) -> list[date]:
        """The days given, with ranges written out."""
        return sorted({day for days in self.args.days for day in days})

    @property
    def lake(self) -> DayTable:
        """The lake named by ``--lake``, or the one under the root."""
        return (
            lake_table(self.layout.spark, self.args.lake)
            if self.args.lake
            else self.layout.lake
        )

    @property
    def feed(self) -> CsvDays:
        """The folder of daily CSV files named by ``--feed``, or the exports under the root."""
        if not self.args.feed:
            return self.layout.exports
        return CsvDays(self.layout.spark, self.args.feed, self.args.multiline)

    @property
    def store(self) -> SessionStore:
        """The database named by ``--jdbc-url``, or the Parquet warehouse under the root."""
        args = self.args
        if not args.jdbc_url:
            return self.layout.warehouse
        lines = (
            args.jdbc_properties.read_text().splitlines()
            if args.jdbc_properties
            else []
        )
        properties = dict(line.split("=", 1) for line in lines if "=" in line)
        return SqlWarehouse(
            self.layout.spark,
            args.jdbc_url,
            args.jdbc_table,
            properties,
            args.jdbc_batch_size,
        )

    @property
    def job(self) -> daily.DailyJob:
        """The daily job with these tables and settings."""
        return daily.DailyJob(self.layout, self.store, self.settings, self.args.mode)

    def deliver(self, result: DataFrame) -> int:
        """Write a result to ``--output``, or show its first rows."""
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show(self.args.rows, truncate=False)
        return OK

    def report(self, runs: Sequence[daily.DayRun]) -> int:
        """Deliver the log of the daily job."""
        self.deliver(daily.build_run_log(self.layout.spark, runs, self.store))
        return REFUSED if any(run.problems for run in runs) else OK


def _ingest(call: Call) -> int:
    """Write bulk CSV exports to the lake, replacing the days they contain."""
    args = call.args
    report = ingest.ingest_exports(
        args.source, call.lake, args.multiline, args.infer_types
    )
    if args.infer_types:
        call.deliver(
            ingest.column_types(report, call.lake).orderBy("column_name", "day")
        )
    return OK if report.refused_files.isEmpty() else REFUSED


def _records(call: Call) -> int:
    """Decode CSV files of any layout, or tell at which line each breaks."""
    records = ingest.read_exports(call.layout.spark, call.args.source)
    call.deliver(records)
    return OK if records.filter("status = 'refused'").isEmpty() else REFUSED


def _bad_lines(call: Call) -> int:
    """List the lines that make bulk CSV exports fail."""
    lines = read_export_lines(call.layout.spark, call.args.source, call.args.multiline)
    return call.deliver(bulk_lines.bad_lines(bulk_lines.check_by_header(lines)))


def _export(call: Call) -> int:
    """Export days of the lake as CSV."""
    folder = call.args.output
    exports = CsvDays(call.layout.spark, folder) if folder else call.layout.exports
    export.export_days(call.lake, call.days, exports, call.settings)
    return OK


def _transform(call: Call) -> int:
    """Clean daily CSV files and roll them up into session facts."""
    transform.transform_feed(call.feed, call.days, call.layout, call.settings)
    return OK


def _transform_batch(call: Call) -> int:
    """Clean and roll up CSV files as one labelled batch, so that sessions stay whole."""
    raw = read_event_files(call.layout.spark, call.args.files, call.args.multiline)
    transform.transform_as_one_batch(raw, call.args.label, call.layout, call.settings)
    return OK


def _quarantine(call: Call) -> int:
    """Keep the events that cleaning drops from daily CSV files, with the reason."""
    transform.quarantine_rejected(
        call.feed.read(call.days), call.days, call.layout, call.settings
    )
    return OK


def _replay(call: Call) -> int:
    """Recover quarantined events whose only fault is their time format, and mend their sessions."""
    return call.deliver(replay_rejected(call.days, call.layout, call.settings))


def _load(call: Call) -> int:
    """Check staged session facts and load the sound days."""
    staged = call.layout.staged_sessions(call.settings.clock)
    store = call.store
    loads = load.load_days(staged, call.days, store, call.settings, call.args.mode)
    call.deliver(load.load_report(call.layout.spark, loads, store))
    return REFUSED if any(day.problems for day in loads) else OK


def _validate(call: Call) -> int:
    """Fail unless each day has as many stored rows as staged ones."""
    load.validate_days(call.layout.session_facts, call.days, call.store)
    return OK


def _daily_run(call: Call) -> int:
    """The nightly job: export, clean, roll up, load and verify a day; by default yesterday."""
    day = call.args.day or call.settings.clock.astimezone(UTC).date() - timedelta(1)
    return call.report([call.job.run_night(call.lake, day)])


def _feed_run(call: Call) -> int:
    """Clean, roll up, load and verify daily CSV files."""
    return call.report(call.job.run_feed(call.feed, call.days))


def _backfill(call: Call) -> int:
    """Run the daily job for many days of the lake at once."""
    return call.report(call.job.backfill(call.lake, call.days))


def _catch_up(call: Call) -> int:
    """Run the daily job for those of the days that the warehouse lacks."""
    return call.report(call.job.catch_up(call.lake, call.days))


def _upsert(call: Call) -> int:
    """Merge staged session facts into the Parquet warehouse, the newest version winning."""
    staged = call.layout.staged_sessions(call.settings.clock)
    return call.deliver(
        corrections.upsert_days(staged, call.days, call.layout, call.settings)
    )


def _late_events(call: Call) -> int:
    """Fold the late events of daily CSV files into the Parquet warehouse."""
    return call.deliver(
        corrections.merge_late_events(call.feed, call.days, call.layout, call.settings)
    )


def _refresh_summary(call: Call) -> int:
    """Recompute the stored daily summary for the days that changed."""
    reporting.refresh_summary(call.store, reporting.summary_table(call.layout))
    return OK


def _dashboard(call: Call) -> int:
    """Write the dashboard's series and its table of the newest days."""
    return call.deliver(
        reporting.refresh_dashboard(call.store.read(), call.layout).newest_days
    )


def _sql(call: Call) -> int:
    """Run Spark SQL on the views session_stats and daily_summary."""
    register_views(call.store.read())
    return call.deliver(call.layout.spark.sql(call.args.statement))


def _compact(call: Call) -> int:
    """Merge the small files of each day of the lake."""
    return call.deliver(upkeep.compact(call.lake, call.args.target_mb << 20))


def _erase(call: Call) -> int:
    """Erase the users of a Parquet table of user_id from the Parquet tables under the root."""
    layout = call.layout
    resume_interrupted_replays(layout)
    tables = {
        "lake": call.lake,
        "clean_events": layout.clean_events,
        "rejected_events": layout.rejected_events,
        "session_facts": layout.session_facts,
        "warehouse": layout.warehouse,
    }
    return call.deliver(
        upkeep.erase_users(layout.spark.read.parquet(call.args.requests), tables)
    )


def _query(call: Call) -> int:
    """Run a named query on a snapshot folder."""
    return call.deliver(
        all_queries()[call.args.name](call.layout.spark, call.args.snapshot)
    )


# Each stream with whatever it takes beyond the session and its folder.
_STREAMS: dict[str, tuple[type[StreamJob], Callable[[Call], tuple]]] = {
    "lake-ingest": (stream_ingest.LakeIngest, lambda call: ()),
    "clean-feed": (stream_ingest.CleanFeed, lambda call: (call.settings,)),
    "dedupe-events": (stream_ingest.DedupeEvents, lambda call: ()),
    "session-facts": (totals.SessionFacts, lambda call: (call.settings,)),
    "daily-summary": (totals.DailySummary, lambda call: ()),
    "sliding-traffic": (totals.SlidingTraffic, lambda call: ()),
    "first-time-buyers": (totals.FirstTimeBuyers, lambda call: (call.store.read(),)),
    "visits": (journeys.InactivityVisits, lambda call: ()),
    "cart-to-purchase": (journeys.CartToPurchase, lambda call: ()),
}


def _stream(call: Call) -> int:
    """Process the Parquet files that have landed in a folder since the last call."""
    kind, arguments = _STREAMS[call.args.name]
    job = kind(
        call.layout.spark,
        call.layout.path(f"streams/{call.args.name}"),
        *arguments(call),
    )
    job.catch_up(
        parquet_stream(
            job.spark, call.args.source, job.input_schema, call.args.files_per_batch
        )
    )
    return call.deliver(job.result())


def day_range(text: str) -> list[date]:
    """The days of ``2024-05-01`` or ``2024-05-01..2024-05-07``."""
    first, _, last = text.partition("..")
    start = date.fromisoformat(first)
    end = date.fromisoformat(last or first)
    if end < start:
        raise ValueError(text)
    return [start + timedelta(days) for days in range((end - start).days + 1)]


def instant(text: str) -> datetime:
    """An ISO time, in UTC unless it names a zone."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def share(text: str) -> float:
    """A number from 0 to 1."""
    if not 0 <= float(text) <= 1:
        raise ValueError(text)
    return float(text)


def _common_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    add = options.add_argument_group("locations").add_argument
    add("--root", default="data", help="folder of all tables (default: %(default)s)")
    add("--lake", help="the lake, if it is not ROOT/lake")
    add("--feed", help="folder of daily CSV files, if it is not ROOT/exports")
    add("--output", help="folder for the result, instead of showing it")
    add("--rows", type=int, default=50, help="rows to show (default: %(default)s)")
    add("--master", help="Spark master, if spark-submit does not set one")

    add = options.add_argument_group("rules").add_argument
    add("--clock", type=instant, help="the time to take as now")
    add(
        "--threshold",
        type=share,
        default=DROP_RATE_THRESHOLD,
        help="drop rate to warn above",
    )
    add("--strict", action="store_true", help="fail above the threshold")
    add("--no-fill", action="store_true", help="fail on a day that the lake lacks")
    add("--time-pattern", help="Spark datetime pattern of the feed, if it has changed")
    add("--multiline", action="store_true", help="CSV values may hold line breaks")
    add("--infer-types", action="store_true", help="type extra columns by their values")
    add(
        "--mode",
        choices=["append", "replace"],
        default="append",
        help="how to load a day",
    )

    add = options.add_argument_group("warehouse in a database").add_argument
    add("--jdbc-url", help="use this database instead of ROOT/warehouse")
    add("--jdbc-table", default="session_stats")
    add(
        "--jdbc-properties",
        type=Path,
        help="file of name=value lines, such as user and password",
    )
    add("--jdbc-batch-size", type=int, default=BATCH_SIZE)
    return options


# The options that each command acts on, besides --root and --master. Any other is an error.
_RESULT = {"output", "rows"}
_CLEANING = {"clock", "time_pattern"}
_DROP_RATE = {*_CLEANING, "threshold", "strict"}
_FILES = {"feed", "multiline"}
_DATABASE = {"jdbc_url", "jdbc_table", "jdbc_properties", "jdbc_batch_size"}
_FROM_LAKE = {*_RESULT, *_DROP_RATE, *_DATABASE, "lake", "no_fill", "mode"}
_OPTIONS = {
    _ingest: {"lake", "multiline", "infer_types"},
    _records: _RESULT,
    _bad_lines: {*_RESULT, "multiline"},
    _export: {"lake", "output", "no_fill"},
    _transform: {*_DROP_RATE, *_FILES},
    _transform_batch: {*_DROP_RATE, "multiline"},
    _quarantine: {*_CLEANING, *_FILES},
    _replay: {*_RESULT, "clock"},
    _load: {*_RESULT, *_DATABASE, "clock", "mode"},
    _validate: _DATABASE,
    _daily_run: _FROM_LAKE,
    _backfill: _FROM_LAKE,
    _catch_up: _FROM_LAKE,
    _feed_run: {*_RESULT, *_DROP_RATE, *_DATABASE, *_FILES, "mode"},
    _upsert: {*_RESULT, "clock"},
    _late_events: {*_RESULT, *_CLEANING, *_FILES},
    _refresh_summary: _DATABASE,
    _dashboard: {*_RESULT, *_DATABASE},
    _sql: {*_RESULT, *_DATABASE},
    _compact: {*_RESULT, "lake"},
    _erase: {*_RESULT, "lake"},
    _query: _RESULT,
    _stream: _RESULT,
}
_STREAM_OPTIONS = {
    "clean-feed": {*_CLEANING, "threshold"},
    "session-facts": _CLEANING,
    "first-time-buyers": _DATABASE,
}


def ignored_options(args: argparse.Namespace) -> list[str]:
    """The options that were set although the command would not act on them."""
    used = {"root", "master", *_OPTIONS[args.handler]}
    if args.handler is _stream:
        used |= _STREAM_OPTIONS.get(args.name, set())
    if args.handler is _ingest and args.infer_types:
        used |= _RESULT
    defaults = vars(_common_options().parse_args([]))
    given = (
        name for name, default in defaults.items() if getattr(args, name) != default
    )
    return [f"--{name.replace('_', '-')}" for name in given if name not in used]


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands; each sets ``handler`` to the function that carries it out."""
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    common = _common_options()

    def command(handler: Callable[[Call], int]) -> Callable[..., argparse.Action]:
        name = handler.__name__.strip("_").replace("_", "-")
        summary = inspect.getdoc(handler)
        sub = commands.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        sub.set_defaults(handler=handler)
        return sub.add_argument

    for handler in (_ingest, _bad_lines, _records):
        command(handler)("source", help="an export, or a folder of exports")
    command(_daily_run)("day", nargs="?", type=date.fromisoformat)
    by_days = (
        _backfill,
        _catch_up,
        _feed_run,
        _export,
        _transform,
        _quarantine,
        _load,
        _validate,
    )
    for handler in (*by_days, _replay, _upsert, _late_events):
        command(handler)("days", nargs="+", type=day_range, help="DAY or FIRST..LAST")
    add = command(_transform_batch)
    add("label")
    add("files", nargs="+")
    command(_refresh_summary)
    command(_dashboard)
    command(_compact)(
        "--target-mb", type=int, default=128, help="file size (default: %(default)s)"
    )
    command(_erase)("requests")
    command(_sql)("statement")
    add = command(_query)
    add(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add("snapshot")
    add = command(_stream)
    add("name", choices=list(_STREAMS))
    add("source", help="a folder to which Parquet files are only ever added")
    add("--files-per-batch", type=int, help="most files to take into one micro-batch")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if ignored := ignored_options(args):
        parser.error(f"this command does not take {', '.join(ignored)}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    settings = Settings(
        clock=args.clock or datetime.now(UTC),
        drop_rate_threshold=args.threshold,
        strict=args.strict,
        fill_missing_days=not args.no_fill,
        time_pattern=args.time_pattern,
    )
    try:
        return args.handler(
            Call(args, Layout(build_session(args.master), args.root), settings)
        )
    except DataError as error:
        log.error("%s", error)
        return FAILED
