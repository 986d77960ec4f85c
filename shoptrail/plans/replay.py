"""Replay quarantined events that were rejected only for their timestamp format.

A replay updates three tables: clean events, session facts and the quarantine. The new rows are
staged and the operation is recorded in a write-ahead journal; every later step is idempotent.
"""

import logging
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from shoptrail.operators import cleaning
from shoptrail.operators.sessions import SESSION_KEY, add_to_facts, session_measures
from shoptrail.plans.layout import Layout
from shoptrail.settings import Settings
from shoptrail.sources.files import Folder
from shoptrail.sources.journal import Journal
from shoptrail.sources.scratch import distinct_days, materialize, release
from shoptrail.sources.warehouse import RowCounts, verify_counts

log = logging.getLogger(__name__)


def replay_rejected(
    days: Iterable[date], layout: Layout, settings: Settings
) -> DataFrame:
    """Move recoverable events for the given days from the quarantine to the clean events table.

    Their sessions are upserted and stamped with the run timestamp, so ``upsert_days`` propagates
    them to the warehouse. Returns the stored facts for those sessions with a ``recovered_events``
    count. Neither the feed nor the existing clean events are read or rewritten.

    Replay is idempotent. If interrupted, rerun it before any other job writes to these tables.
    To reprocess a replayed day, rerun both the transform and the quarantine step, never just one.
    """
    resumed_dfs = resume_interrupted_replays(layout)
    recovered_df, _ = cleaning.recover_times(
        layout.rejected_events.read(days), settings
    )
    recovered_df = materialize(recovered_df)
    deltas_df = materialize(session_measures(recovered_df))
    if recovered_counts := dict(
        deltas_df.groupBy("etl_date").sum("event_count").collect()
    ):
        _move_recovered_events(
            recovered_df, deltas_df, recovered_counts, layout, settings
        )
    release(recovered_df)
    log.info(
        "recovered %d events of %d days",
        sum(recovered_counts.values()),
        len(recovered_counts),
    )

    all_deltas_df = reduce(DataFrame.unionByName, resumed_dfs, deltas_df)
    counts_df = all_deltas_df.selectExpr(
        *SESSION_KEY, "event_count AS recovered_events"
    )
    facts_df = layout.session_facts.read(distinct_days(counts_df, "etl_date"))
    return counts_df.join(facts_df, list(SESSION_KEY))


def resume_interrupted_replays(layout: Layout) -> list[DataFrame]:
    """Complete interrupted replays and return the session deltas from each."""
    journal, delta_dfs = _journal(layout), []
    for entry, payload in journal.unfinished().items():
        log.warning("completing the interrupted replay in %s", payload["draft"])
        _publish(payload, layout)
        journal.finish(entry)
        delta_dfs.append(layout.spark.read.parquet(f"{payload['draft']}/added"))
    return delta_dfs


def _journal(layout: Layout) -> Journal:
    return Journal(layout.spark, f"{layout.rejected_events.path}/_replays")


def _move_recovered_events(
    recovered_df: DataFrame,
    deltas_df: DataFrame,
    recovered_counts: RowCounts,
    layout: Layout,
    settings: Settings,
) -> None:
    quarantine = layout.rejected_events
    journal = _journal(layout)
    _, remaining_df = cleaning.recover_times(
        quarantine.read(recovered_counts), settings
    )
    facts_df = add_to_facts(
        layout.session_facts.read(recovered_counts), deltas_df, settings.clock
    )
    remaining_counts = {
        str(day): count - recovered_counts[day]
        for day, count in quarantine.row_counts(recovered_counts).items()
    }
    with Folder(layout.spark, f"{quarantine.path}/_drafts").draft() as staging_path:
        layout.clean_events.stage(recovered_df, f"{staging_path}/clean")
        for name, df in {
            "added": deltas_df,
            "facts": facts_df,
            "remaining": remaining_df,
        }.items():
            df.write.parquet(f"{staging_path}/{name}")
        payload = {"draft": staging_path, "left": remaining_counts}
        entry = journal.begin("replay", payload)
        _publish(payload, layout)
        journal.finish(entry)


def _publish(payload: dict, layout: Layout) -> None:
    remaining_counts = {
        date.fromisoformat(day): count for day, count in payload["left"].items()
    }
    layout.clean_events.adopt(f"{payload['draft']}/clean")
    for name, table in {
        "facts": layout.session_facts,
        "remaining": layout.rejected_events,
    }.items():
        table.replace(
            layout.spark.read.parquet(f"{payload['draft']}/{name}"), remaining_counts
        )
    verify_counts(remaining_counts, layout.rejected_events.row_counts(remaining_counts))
