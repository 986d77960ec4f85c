"""Tests for reading multiline CSV across input splits. The malformed files are synthetic."""

import csv
import io
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from shoptrail.errors import DataError
from shoptrail.operators import skew
from shoptrail.sources.bulk_files import read_export_lines
from shoptrail.sources.csv_days import CsvDays
from shoptrail.sources.quoting import ParserState, advance_state
from tests.support import CSV_HEADER, may, collect_sorted_rows

EVENT_TIME = "2024-05-01 10:00:00"
CSV_FIELD_VALUES = [
    "",
    "a",
    " é ",
    '"',
    '""',
    ",",
    '","',
    "\n",
    "\n\n",
    '"\n"',
    ',"\n',
    "a\r\nb",
]
CSV_FIELD_VALUES += ["x,y\n" * 40]
LINES_STRATEGY = st.lists(
    st.tuples(st.booleans(), st.booleans(), st.integers(1, 9)), min_size=1
)


def build_csv_text(rows: list[list[str]], line_end: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue()


def parse_csv_sequentially(file_name: str, text: str) -> list[tuple]:
    """Parse LF-terminated CSV text sequentially, as a strict reference implementation."""
    records = []
    fields = [""]
    state = "start"
    line_no = 1
    start_line = 1
    for char in text:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == '"' and state != "plain":
            fields[-1] += char * (state == "closed")
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == "\n":
            if (fields, state) != ([""], "start"):
                if records and len(fields) != len(records[0][3]):
                    return [(file_name, start_line, "refused", None)]
                records.append((file_name, start_line, "read", fields))
            fields = [""]
            state = "start"
            start_line = line_no + 1
        elif char == '"' or state == "closed":
            return [(file_name, start_line, "refused", None)]
        else:
            fields[-1], state = fields[-1] + char, "plain"
        line_no += char == "\n"
    return (
        [(file_name, start_line, "refused", None)] if state == "quoted" else records[1:]
    )


@given(LINES_STRATEGY, st.booleans())
@settings(deadline=None, database=None)
def test_vectorized_parser_state_matches_sequential_scan(lines, in_quotes):
    state = initial_state = ParserState(in_quotes, in_quotes, 3, 30)
    expected = []
    for *ends_in_quotes, size in lines:
        _, is_continuation, line_count, total_size = (
            state if state.open else ParserState(False, False, 0, 0)
        )
        state = ParserState(
            ends_in_quotes[state.open],
            is_continuation,
            line_count + 1,
            total_size + size,
        )
        expected.append(state)
    actual = advance_state(initial_state, *map(np.array, zip(*lines, strict=True)))
    assert list(zip(*actual, strict=True)) == expected


def use_large_splits_for_stored_copy(conf):
    """Return a materialize wrapper that switches to large input splits afterwards.

    Only the source text needs tiny splits; using them for the materialized copy would just be slow.
    """

    def materialize(df):
        materialized_df = skew.materialize(df)
        conf("spark.sql.files.maxPartitionBytes", "128m")
        return materialized_df

    return materialize


def test_malformed_quotes_do_not_produce_oversized_records(spark, exports):
    trailing_text = f"{EVENT_TIME},acme\n" * 5000
    source = exports(
        stray=f'event_time,brand\n{EVENT_TIME},5" tv\n{trailing_text}',
        unclosed=f'event_time,brand\n{EVENT_TIME},"acme\n{trailing_text}',
        closed_wrongly=f'event_time,brand\n{EVENT_TIME},"acme\n{trailing_text[:2500]}{EVENT_TIME},"a"\n',
        closed_late=f'event_time,brand\n{EVENT_TIME},"acme\n{trailing_text}"\n{EVENT_TIME},last\n',
    )
    lines = read_export_lines(spark, source, multiline=True, max_record_bytes=10_000)
    file_stats = lines.groupBy("file_name").agg(count("*"), F.max(length("line_text")))
    assert collect_sorted_rows(file_stats) == [
        ("closed_late.csv", 3, 25),
        ("closed_wrongly.csv", 2, 25),
        ("stray.csv", 5002, 25),
        ("unclosed.csv", 2, 25),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parallel_read_of_large_daily_file_matches_single_task_read(
    spark, exports, conf, line_end
):
    rng = random.Random(0)
    rows = [
        CSV_HEADER.split(","),
        *(rng.choices(CSV_FIELD_VALUES, k=9) for _ in range(600)),
    ]
    malformed_records = [
        "",
        't,5" tv,"two\nlines"',
        "short,row",
        "1,2,3,4,5,6,7,8,9,10",
        "",
    ]
    text = build_csv_text(rows, line_end) + line_end.join(malformed_records)
    feed = CsvDays(spark, exports(**{"events_2024-05-01": text}), multiline=True)
    single_task_rows = collect_sorted_rows(
        CsvDays(spark, feed.path, multiline=True, own_parts=True).read()
    )

    conf("spark.sql.files.maxPartitionBytes", "16000")
    events = feed.read()

    assert len(events.inputFiles()) > 5
    assert (
        collect_sorted_rows(events) == single_task_rows and len(single_task_rows) == 603
    )


@pytest.mark.parametrize("lines_after", [0, 2, 5000])
def test_unclosed_quote_in_daily_file_raises_regardless_of_size(
    spark, exports, conf, lines_after
):
    text = (
        f'{CSV_HEADER}\n{EVENT_TIME}\n{EVENT_TIME},"open\n'
        + f"{EVENT_TIME}\n" * lines_after
    )
    conf("spark.sql.files.maxPartitionBytes", "16000")
    with pytest.raises(DataError, match="open at line 3"):
        CsvDays(spark, exports(**{"events_2024-05-01": text}), multiline=True).read()


def test_bare_carriage_return_after_header_raises_error(spark, exports):
    text = f'{CSV_HEADER}\r{EVENT_TIME},"two\rlines"\r{EVENT_TIME},view\r'
    with pytest.raises(DataError, match="bare carriage return"):
        CsvDays(spark, exports(**{"events_2024-05-01": text}), multiline=True).read()


def test_only_daily_files_with_multiline_values_are_copied(spark, exports):
    single_line_csv = f'{CSV_HEADER}\n{EVENT_TIME},"a,""b"\n \n{EVENT_TIME},5" tv\n'
    files = {
        "events_2024-05-01": single_line_csv,
        "é +%20_2024-05-02": f'{single_line_csv}{EVENT_TIME},"two\nlines"\n',
        "events_2024-05-03": f'{single_line_csv}{EVENT_TIME},"bare\rreturn"\n',
    }

    events = CsvDays(spark, exports(**files), multiline=True).read()

    expected = [(may(day), value) for day in (1, 2, 3) for value in ('a,"b', '5" tv')]
    expected += [(may(2), "two\nlines"), (may(3), "bare\rreturn")]
    assert collect_sorted_rows(events, "batch_date", "event_type") == sorted(
        expected, key=repr
    )
    files_read_in_place = [
        uri.rpartition("/")[2] for uri in events.inputFiles() if uri.endswith(".csv")
    ]
    assert files_read_in_place == ["events_2024-05-01.csv"]
