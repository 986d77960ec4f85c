"""Clean batches of raw events and aggregate them into session facts."""

import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit

from shoptrail.errors import DropRateError
from shoptrail.functions.times import day_literal
from shoptrail.operators import cleaning
from shoptrail.operators.sessions import session_facts
from shoptrail.plans.layout import Layout
from shoptrail.settings import Settings
from shoptrail.sources.scratch import create_local_df
from shoptrail.sources.tables import Batch, DailySource, DayTable

log = logging.getLogger(__name__)

# Observed counts cost one comparison per row per batch. Above this limit, count in a separate pass.
OBSERVED_BATCHES = 100


@dataclass(frozen=True)
class BatchCounts:
    """Row counts for each stage of a batch, and whether its drop rate exceeded the threshold."""

    etl_date: Batch
    raw_rows: int
    clean_rows: int
    sessions: int
    drop_rate: float
    warned: bool


def transform_feed(
    feed: DailySource, days: Iterable[date], layout: Layout, settings: Settings
) -> list[BatchCounts]:
    """Transform the feed files for the given days, skipping days with no file."""
    requested_days = set(days)
    available_days = set(feed.days())
    for day in sorted(requested_days - available_days):
        log.warning("the feed has no file for %s", day)
    return transform_days(
        feed.read(requested_days),
        sorted(requested_days & available_days),
        layout,
        settings,
    )


def transform_days(
    raw_df: DataFrame, days: list[date], layout: Layout, settings: Settings
) -> list[BatchCounts]:
    """Overwrite clean events and session facts for ``days``, the input's ``batch_date`` values.

    Sessions are split at batch boundaries.
    """
    return _transform(raw_df, days, layout.clean_events, layout.session_facts, settings)


def transform_as_one_batch(
    raw_df: DataFrame, label: str, layout: Layout, settings: Settings
) -> BatchCounts:
    """Transform all events as a single labelled batch so that sessions are not split."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", label):
        raise ValueError(f"the label {label!r} cannot name a folder")
    labelled_df = raw_df.withColumn("batch_date", lit(label))
    tables = layout.labelled_clean_events, layout.labelled_session_facts
    return _transform(labelled_df, [label], *tables, settings)[0]


def quarantine_rejected(
    raw_df: DataFrame, days: Iterable[date], layout: Layout, settings: Settings
) -> None:
    """Quarantine the rejected events for the given days, with their rejection reasons."""
    layout.rejected_events.replace(cleaning.rejected_events(raw_df, settings), days)


def drop_rates(
    raw_df: DataFrame, expected_days: Iterable[date], settings: Settings
) -> DataFrame:
    """Return the counts and drop rate warnings of a transform as a dry run.

    Expected days with no rows are included so that missing files show up in the report.
    """
    counts = _count_batches(
        _raw_batch_counts(raw_df, settings), list(expected_days), settings
    )
    return create_local_df(
        raw_df.sparkSession,
        [vars(batch).values() for batch in counts],
        "etl_date date, raw_rows long, clean_rows long, sessions long, drop_rate double,"
        " warned boolean",
    )


def _raw_batch_counts(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute partial counts for ``_count_batches`` directly from raw events."""
    session_counts_df = (
        cleaning.with_rejection_reason(raw_df, settings)
        .selectExpr(
            "batch_date AS etl_date",
            "reason IS NULL AS is_clean",
            "if(reason IS NULL, user_session, NULL) AS session_id",
            "if(reason IS NULL, user_id, NULL) AS user_id",
        )
        .groupBy("etl_date", "is_clean", "session_id", "user_id")
        .count()
    )
    return session_counts_df.selectExpr(
        "etl_date", "count", "if(is_clean, count, 0)", "if(is_clean, 1L, 0L)"
    )


def _transform(
    raw_df: DataFrame,
    batches: list[Batch],
    clean_table: DayTable,
    facts_table: DayTable,
    settings: Settings,
) -> list[BatchCounts]:
    # Strict mode checks drop rates first, so it fails before overwriting existing output.
    counts = (
        _count_batches(_raw_batch_counts(raw_df, settings), batches, settings)
        if settings.strict
        else None
    )
    row_counts_df = _write_clean(raw_df, batches, clean_table, settings)
    # Build sessions from the Parquet just written to avoid parsing the raw text again.
    facts_table.replace(
        session_facts(clean_table.read(batches), settings.clock), batches
    )
    if counts is not None:
        return counts
    raw_counts_df = row_counts_df.selectExpr("*", "0L", "0L")
    clean_counts_df = facts_table.read(batches).selectExpr(
        "etl_date", "0L", "event_count", "1L"
    )
    return _count_batches(raw_counts_df.union(clean_counts_df), batches, settings)


def _write_clean(
    raw_df: DataFrame, batches: list[Batch], clean_table: DayTable, settings: Settings
) -> DataFrame:
    """Overwrite clean events and return (batch, raw rows) counts, observed on write if possible."""
    if not 0 < len(batches) <= OBSERVED_BATCHES:
        clean_table.replace(cleaning.clean_events(raw_df, settings), batches)
        return raw_df.selectExpr("batch_date", "1L")
    observation = Observation()
    literals = (
        lit(batch) if isinstance(batch, str) else day_literal(batch)
        for batch in batches
    )
    batch_counts = array(
        *(count_if(col("batch_date") == literal) for literal in literals)
    )
    observed_df = raw_df.observe(observation, batch_counts.alias("rows"))
    clean_table.replace(cleaning.clean_events(observed_df, settings), batches)
    schema = f"batch {dict(raw_df.dtypes)['batch_date']}, rows long"
    return create_local_df(
        raw_df.sparkSession, zip(batches, observation.get["rows"], strict=True), schema
    )


def _count_batches(
    partial_counts_df: DataFrame, expected_batches: list[Batch], settings: Settings
) -> list[BatchCounts]:
    """Sum partial (batch, raw rows, clean rows, sessions) counts and report on each batch."""
    stages = ("raw_rows", "clean_rows", "sessions")
    totals_df = (
        partial_counts_df.toDF("etl_date", *stages)
        .groupBy("etl_date")
        .agg(*(F.sum(stage).alias(stage) for stage in stages))
    )
    rates_df = cleaning.with_drop_rate(totals_df, settings.drop_rate_threshold)
    counts = {
        batch: BatchCounts(batch, 0, 0, 0, 0.0, False) for batch in expected_batches
    }
    counts |= {row.etl_date: BatchCounts(**row.asDict()) for row in rates_df.collect()}
    report = [counts[batch] for batch in sorted(counts)]
    for batch in report:
        log.log(
            logging.WARNING if batch.warned else logging.INFO,
            "%s: %d raw rows, %d clean rows, %d sessions; cleaning dropped %.2f%%",
            batch.etl_date,
            batch.raw_rows,
            batch.clean_rows,
            batch.sessions,
            100 * batch.drop_rate,
        )
    if settings.strict and (
        failed_batches := [str(batch.etl_date) for batch in report if batch.warned]
    ):
        raise DropRateError(f"cleaning dropped too much of {', '.join(failed_batches)}")
    return report
