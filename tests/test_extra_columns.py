"""Extra columns are preserved by every job, regardless of their names."""

import csv
import io

from shoptrail import schemas
from shoptrail.plans import transform
from shoptrail.plans.daily import DailyJob
from shoptrail.plans.replay import replay_rejected
from shoptrail.sources.csv_days import CsvDays
from tests.support import may

EXTRA_COLUMN_NAMES = """source_path other_type extra_other_type session_id ETL_date batch_date extra_batch_date
    source_date reason _files _first _day _user _time _price _computed _metadata _corrupt_record
    file_name line_no event count a.b a`b ${x}""".split() + [
    'say "hi", é',
    " padded ",
]
RENAMED_COLUMNS = {"session_id": "extra_session_id", "ETL_date": "extra_ETL_date"}
EXPECTED_EXTRA_VALUES = {
    RENAMED_COLUMNS.get(name, name): f' "{name}",\n' for name in EXTRA_COLUMN_NAMES
}


def build_csv_with_extra_columns(*events: tuple[str, str, str]) -> str:
    buffer = io.StringIO()
    rows = (
        [time, event_type, *"pccb1", user, user, *EXPECTED_EXTRA_VALUES.values()]
        for time, event_type, user in events
    )
    csv.writer(buffer, lineterminator="\n").writerows(
        [[*schemas.EVENT_COLUMNS, *EXTRA_COLUMN_NAMES], *rows]
    )
    return buffer.getvalue()


def read_extra_columns(layout) -> list[tuple]:
    """Return the event type and extra column values of each stored clean event."""
    table = layout.clean_events.read().toArrow()
    extra_values = table.drop_columns(schemas.CLEAN_EVENTS.names).to_pylist()
    return sorted(
        zip(table["event_type"].to_pylist(), extra_values, strict=True),
        key=lambda row: row[0],
    )


def test_quarantine_and_replay_preserve_extra_columns(spark, layout, settings, exports):
    text = build_csv_with_extra_columns(("2024-05-01T10:00:00Z", "view", "u1"))
    feed = CsvDays(spark, exports(**{"events_2024-05-01": text}), multiline=True)
    transform.quarantine_rejected(feed.read(), [may(1)], layout, settings)
    replay_rejected([may(1)], layout, settings)
    assert read_extra_columns(layout) == [("view", EXPECTED_EXTRA_VALUES)]
