"""Detect record boundaries in multiline CSV files that are read in splits.

At a line break, the parser is either between records or inside quotes. Each line, and each sequence
of lines, defines a transition on these two states. A task cannot know its split's initial state,
so it tracks both. Composing the splits' transitions in file order then resolves the actual state.

A quote opens a value only at the start of a field. Anywhere else it corrupts only its own record,
whereas simply counting quotes would misparse the following lines too.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lag,
    last,
    lit,
    octet_length,
    struct,
)

from shoptrail.functions.text import QUOTED_TEXT

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TERMINATED_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_TERMINATED_FIELD_PATTERN})*+"{QUOTED_TEXT}\z'
_PARSER_STATE_TYPE = "struct<open: boolean, carried: boolean, lines: long, bytes: long>"


class ParserState(NamedTuple):
    """The parser state after one line (scalars) or after each line of a batch (arrays).

    Attributes:
        open: Whether the parser is inside quotes.
        carried: Whether the current record started before this split.
        lines: The record's line count in this split so far, including the current line.
        bytes: The total size of those lines.
    """

    open: np.ndarray | bool
    carried: np.ndarray | bool
    lines: np.ndarray | int
    bytes: np.ndarray | int


def advance_state(
    initial: ParserState,
    from_outside: np.ndarray,
    from_inside: np.ndarray,
    line_sizes: np.ndarray,
) -> ParserState:
    """Return the state after each line, given whether it ends inside quotes from either state.

    A line preserves, toggles or resets the quote state. The current state is therefore the value
    at the last reset, flipped once for each toggle since.
    """
    indices = np.arange(len(line_sizes) + 1)
    outside = np.append(initial.open, from_outside)
    inside = np.append(initial.open, from_inside)
    toggles = np.cumsum(outside & ~inside)
    last_reset = np.maximum.accumulate(np.where(outside == inside, indices, 0))
    is_open = outside[last_reset] ^ ((toggles - toggles[last_reset]) % 2 == 1)

    record_starts = np.maximum.accumulate(np.where(is_open[:-1], -1, indices[:-1]))
    started_earlier = record_starts < 0
    byte_offsets = np.append(0, np.cumsum(line_sizes))
    return ParserState(
        is_open[1:],
        started_earlier & initial.carried,
        indices[1:] - np.where(started_earlier, -initial.lines, record_starts),
        byte_offsets[1:]
        - np.where(started_earlier, -initial.bytes, byte_offsets[record_starts]),
    )


def _track_split_states(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    current_split, states = None, []
    for batch in batches:
        splits, *line_arrays = (
            array.to_numpy(zero_copy_only=False) for array in batch.flatten()
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(splits)) + 1, len(splits)]
        ):
            if splits[start] != current_split:
                current_split = splits[start]
                states = [ParserState(inside, inside, 0, 0) for inside in (False, True)]
            traces = [
                advance_state(state, *(a[start:end] for a in line_arrays))
                for state in states
            ]
            states = [ParserState(*(field[-1] for field in trace)) for trace in traces]
            is_boundary = np.zeros(end - start, bool)
            is_boundary[[0, -1]] = True
            structs = (
                pa.StructArray.from_arrays(trace, ParserState._fields)
                for trace in traces
            )
            yield pa.StructArray.from_arrays(
                [is_boundary, *structs], ["edge", "outside", "inside"]
            )


def leaves_quote_open(line: Column) -> Column:
    """Return whether a line that starts a record ends inside quotes."""
    return line.contains('"') & line.rlike(f"^{_UNCLOSED_QUOTE_PATTERN}")


def track_quote_state(line: Column, split: Column) -> Column:
    """Return each line's ``ParserState`` for a split starting outside and inside quotes.

    Lines must be in scan order. ``edge`` flags a few lines, including the first and last of each
    split. The text stays in the JVM; Python receives only two flags and two numbers per line.
    """
    from_outside = leaves_quote_open(line)
    from_inside = ~line.contains('"') | line.rlike(
        rf'^{QUOTED_TEXT}(?:\z|"[^,]*+,{_UNCLOSED_QUOTE_PATTERN})'
    )
    return_type = f"struct<edge: boolean, outside: {_PARSER_STATE_TYPE}, inside: {_PARSER_STATE_TYPE}>"
    udf = arrow_udf(_track_split_states, return_type).asNondeterministic()
    return udf(
        struct(split, from_outside, from_inside, octet_length(line).cast("long") + 1)
    )


def resolve_split_states(splits: DataFrame, file_window: WindowSpec) -> DataFrame:
    """Resolve the initial parser state of each split.

    Uses ``lines_so_far`` and the split's final ``outside`` and ``inside`` states. Adds
    ``starts_inside``; ``carried_from`` and ``carried_bytes``, the first line and size so far of
    the record that the split continues; and ``unclosed_from``, the first line of a record that
    is still open at the end of the file, or 0.
    """
    running = file_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reset_state = expr(
        "if(outside.open = inside.open, int(outside.open) + swaps, NULL)"
    )
    last_reset = coalesce(last(reset_state, ignorenulls=True).over(running), lit(0))
    record_start = expr(
        "if(tail.carried, NULL,"
        " struct(lines_so_far - tail.lines + 1 AS line, bytes_so_far - tail.bytes AS byte))"
    )
    unclosed_from = last(expr("if(ends_inside, last_record.line, 0)")).over(unbounded)
    previous_record = lag("last_record").over(file_window)
    return (
        splits.withColumn(
            "swaps", expr("count_if(outside.open > inside.open)").over(running)
        )
        .withColumn("ends_inside", (last_reset + col("swaps")) % 2 == 1)
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(file_window))
        .withColumn("tail", expr("if(starts_inside, inside, outside)"))
        .withColumn("bytes_so_far", F.sum("tail.bytes").over(running))
        .withColumn("last_record", last(record_start, ignorenulls=True).over(running))
        .select(
            *(name for name in splits.columns if name not in ("outside", "inside")),
            "starts_inside",
            previous_record["line"].alias("carried_from"),
            (expr("bytes_so_far - tail.bytes") - previous_record["byte"]).alias(
                "carried_bytes"
            ),
            unclosed_from.alias("unclosed_from"),
        )
    )
