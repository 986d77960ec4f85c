"""Generates a small snapshot of edge cases: ties, boundary values and invalid data.

All rows are synthetic, including the deliberately corrupted ones.
"""

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail.schemas import EVENT_COLUMNS
from tests.support import (
    TABLE_SCHEMAS,
    parse_utc,
    make_lake_event,
    may,
    make_raw_event,
    make_staged_session,
    make_stored_session,
)

NAN, INFINITY = float("nan"), float("inf")

TEXTS = [
    "acme",
    "Acme ",
    'the "best", really',
    "back\\slash",
    "ｚorvａk",
    "🌿",
    " ",
    "",
    None,
]
CODES = ["a.b.c", "a.b", "a", "b.c", "B.c", "a..c", ".x", "x.", "(none)", "", None]
TYPES = (
    ["view"] * 8
    + ["cart"] * 4
    + ["purchase"] * 4
    + ["remove_from_cart", "Purchase", "", None]
)
PRICES = [9.99] * 6 + [10.005, 0.1, 0.2, 250.0, 0.01, 0.0, -5.0, NAN, None]
PRICE_TEXTS = ["9.99"] * 9 + [
    " 1.005 ",
    "+1e1",
    ".5",
    "0",
    "-5",
    "12,50",
    "1d",
    "inf",
    "",
    None,
]
BAD_TIMES = [
    "2024-02-30 10:00:00+00:00",
    "2024-05-01 24:00:00+00:00",
    "2024-05-01 10:00:00Z",
    "2024-05-01T10:00:00+00:00",
    "2024-05-01 10:00:00.5+00:00",
    "2024-05-15 02:00:00+00:00",
    "2024-05-15 02:00:01+00:00",
    "2024-05-15 11:00:00+09:00",
    "",
    None,
]

# The gaps between these times fall exactly on each threshold, or one microsecond off it.
_START_TIMES = [
    parse_utc("2024-04-28 23:30:00") + timedelta(days) for days in (0, 1, 3, 7, 8)
]
_OFFSETS = [timedelta(seconds=s) for s in (0, 0, 1, 59, 60, 599, 600, 1800, 3600, 7200)]
_JITTERS = [timedelta(0)] * 3 + [timedelta(microseconds=1)]


def write_edge_case_snapshot(folder: Path, seed: int = 1) -> str:
    """Write the six snapshot tables to ``folder`` as Parquet and return its path."""
    rng = random.Random(seed)
    stored_sessions = _generate_stored_sessions(rng)
    tables = {
        "lake_events": _generate_lake_events(rng),
        "feed_events": _generate_feed_events(rng),
        "bulk_csv_lines": _generate_bulk_lines(rng),
        "warehouse_sessions": stored_sessions,
        "staged_sessions": _generate_staged_sessions(rng, stored_sessions),
        "run_requests": [
            {
                "run_id": n,
                "run_date": day,
                "run_type": "manual",
                "requested_at": _START_TIMES[0],
            }
            for n, day in enumerate(
                [may(1), may(1), may(4), may(15), may(20), date(2024, 4, 29)]
            )
        ],
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            rng.sample(rows, len(rows)), to_arrow_schema(TABLE_SCHEMAS[name])
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _generate_lake_events(rng: random.Random) -> list[dict]:
    events = []
    for _ in range(900):
        user = rng.choice([*"abcdefghijkl", "007", "7", "", None])
        events.append(
            make_lake_event(
                rng.choice(_START_TIMES) + rng.choice(_OFFSETS) + rng.choice(_JITTERS),
                event_type=rng.choice(TYPES),
                product_id=rng.choice(
                    ["1", "1", "10", "2", "3", "4", "$", "é", "", None]
                ),
                category_id=rng.choice(["c1", "c2", "", None]),
                category_code=rng.choice(CODES),
                brand=rng.choice(TEXTS),
                price=rng.choice(PRICES),
                user_id=user,
                user_session=rng.choice([f"s{user}"] * 8 + [f"t{user}", "", None]),
            )
        )
    burst_start = parse_utc("2024-05-01 23:59:30")
    events += [
        make_lake_event(burst_start + timedelta(seconds=3 * n), user_id="bot")
        for n in range(21)
    ]
    events += [make_lake_event(burst_start, user_id="flood", user_session="f")] * 25
    events += [
        make_lake_event("2024-04-29 12:00:00", user_id=user, user_session=session)
        for user, session in ["ax", "bx", "by", "cy", "cz", "mz"]
    ]
    events.append(
        make_lake_event("1969-12-31 23:59:59.5", event_type="purchase", price=INFINITY)
    )
    return events + rng.sample(events, 40)


def _generate_feed_events(rng: random.Random) -> list[dict]:
    events = []
    for _ in range(400):
        batch_date = rng.choice([may(1), may(2), may(3)])
        user = rng.choice([*"abcdefgh", "", None])
        event_date = batch_date - timedelta(rng.choice([0, 0, 0, 1, 2]))
        event_time = f"{event_date} {rng.choice(['00:00:30', '12:00:00', '23:59:59'])}"
        event_time += rng.choice(["+00:00", "+00:00", "-05:00", "+05:30"])
        events.append(
            make_raw_event(
                batch_date=batch_date,
                event_time=rng.choice([event_time] * 50 + BAD_TIMES),
                event_type=rng.choice([*TYPES, "a/b=c%"]),
                brand=rng.choice([*TEXTS, "two\nlines"]),
                price=rng.choice(PRICE_TEXTS),
                user_id=user,
                user_session=rng.choice([f"s{user}"] * 8 + ["", None]),
            )
        )
    late_fields = {"batch_date": may(4), "event_time": "2024-04-30 10:00:00+00:00"}
    events.append(make_raw_event(**late_fields, user_session="sa", user_id="b"))
    events.append(
        make_raw_event(
            **late_fields, event_type="purchase", price="NaN", user_session="nan"
        )
    )
    events.append(
        make_raw_event(
            **late_fields, event_type="purchase", price="1e10", user_session="big"
        )
    )
    return events


def _generate_bulk_lines(rng: random.Random) -> list[dict]:
    def make_valid_line() -> str:
        event_time = f"2024-04-{rng.choice([27, 28])}{rng.choice(' T')}23:30:00"
        event_time += rng.choice(["", ".5", ".123456"]) + rng.choice(
            ["", "Z", " UTC", "-05:00"]
        )
        row = make_raw_event(
            event_time=event_time,
            brand=rng.choice(TEXTS),
            price=rng.choice(PRICE_TEXTS),
        )
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            row[c] for c in EVENT_COLUMNS
        )
        return buffer.getvalue()

    trailing_fields = ",view,p,c,a.b,acme,1,u,s"
    malformed_lines = [
        " ",
        trailing_fields,
        f'""{trailing_fields}',
        f"2024-02-30 10:00:00{trailing_fields}",
        f"2024-04-27 10:00:00.1234567{trailing_fields}",
        f"2024-04-27 10:00:00{trailing_fields},extra",
        '2024-04-27 10:00:00,view,p,c,a.b,"cut off',
        '2024-04-27 10:00:00,view,p,c,a.b,ac"me,1,u,s',
        '2024-04-27 10:00:00,view,p,c,a.b,"ac"me,1,u,s',
    ]
    files = {"good.csv": [""], "also good+.csv": [], "bad.csv": malformed_lines}
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, edge_case_lines in files.items()
        for line_no, text in enumerate(
            [
                ",".join(EVENT_COLUMNS),
                *edge_case_lines,
                *(make_valid_line() for _ in range(30)),
            ],
            start=1,
        )
    ]


def _generate_stored_sessions(rng: random.Random) -> list[dict]:
    days = [
        date(2024, 4, 30) - timedelta(n)
        for n in (0, 1, 2, 7, 8, 14, 17, 21, 28, 30, 56, 57)
    ]
    sessions = []
    for day in days:
        for user in rng.sample("abcdefghijklmnop", 9):
            start = (
                parse_utc(f"{day} 23:00:00")
                + rng.choice(_OFFSETS)
                + rng.choice(_JITTERS)
            )
            sessions.append(
                make_stored_session(
                    etl_date=day,
                    session_id=f"s{user}",
                    user_id=rng.choice([user] * 9 + ["A", "", "bot"]),
                    event_count=rng.choice([1, 1, 2, 30, None]),
                    purchase_count=rng.choice([0, 1, None]),
                    total_revenue=rng.choice([0, 0, 10, 10, 0.25, 99.5, -3, None]),
                    session_start=rng.choice([start] * 9 + [None]),
                    session_end=rng.choice(
                        [start + d for d in _OFFSETS] + [_START_TIMES[0], None]
                    ),
                    session_duration_min=rng.choice([0, 0, 0.02, 5, 400, None]),
                    converted=rng.choice([True, False, False, None]),
                    loaded_at=parse_utc(f"{day} 02:00:00")
                    + timedelta(rng.choice([1] * 20 + [5])),
                )
            )
    duplicates = [row | {"etl_date": date(2024, 4, 20)} for row in sessions[:7]]
    return sessions + duplicates


def _generate_staged_sessions(
    rng: random.Random, stored_sessions: list[dict]
) -> list[dict]:
    reruns = []
    for row in stored_sessions[:14]:
        amounts = {
            name: (
                None
                if row[name] is None
                else float(row[name]) + rng.choice([0, 0.004, 0.005])
            )
            for name in ("total_revenue", "session_duration_min")
        }
        offset = timedelta(rng.choice([-1, 0, 1]))
        reruns.append(row | amounts | {"loaded_at": row["loaded_at"] + offset})
    edge_cases = [
        {},
        {"total_revenue": 10.001},
        {"total_revenue": 11.0},
        {"session_id": "s1 ", "total_revenue": -1.005, "device": "tablet"},
        {"session_id": None},
        {"session_id": "x", "user_id": None},
        {"session_id": "x", "loaded_at": None},
        {"session_id": "x", "event_count": 2**31},
        {
            "session_id": "x",
            "purchase_count": -(2**31),
            "total_revenue": 9999999999.994,
        },
        {"session_id": "x", "total_revenue": 9999999999.995},
        {"session_id": "x", "total_revenue": NAN},
        {"session_id": "x", "session_duration_min": -INFINITY},
    ]
    new_sessions = [
        make_staged_session(**overrides, etl_date=may(day))
        for day, edge_case in enumerate(edge_cases, start=1)
        for overrides in ({}, edge_case)
    ]
    return [
        *reruns,
        *new_sessions,
        make_staged_session(etl_date=date(2024, 4, 28), session_id="new"),
    ]
