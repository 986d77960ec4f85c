"""Sequence packing with the minimum bin slack heuristic (Gupta and Ho, 1999).

Each sequence starts with the longest remaining piece (Fleszar and Hindi, 2002). A bitset subset-sum
search then selects the lengths that best fill the remaining capacity. Pieces of equal length are
interchangeable, so the search needs only a length histogram, and each pattern is repeated while
enough pieces remain. The plan's size therefore depends on the capacity rather than the corpus size.
The corpus is packed globally: each piece is assigned by its rank among pieces of the same length.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, when, xxhash64

from shoptrail.llm.columns import unique_column_names
from shoptrail.llm.numbering import ROWS_PER_BUCKET, add_row_numbers
from shoptrail.operators.columns import quoted
from shoptrail.sources.scratch import materialize, create_local_df

# Minimum number of buckets used to rank pieces of the same length in parallel.
_MIN_BUCKETS = 16


class PackingPattern(NamedTuple):
    """Piece counts by length for one sequence, and the number of sequences packed that way."""

    pieces: Counter[int]
    sequences: int


class _Placement(NamedTuple):
    """Sequence and offset assignment for same-length pieces ranked ``[first_rank, end_rank)``."""

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Select pieces from (length, count) pairs to best fill ``capacity`` without exceeding it.

    Bit ``s`` of the bitset is set if the lengths seen so far can sum to ``s``. Ties are broken in
    favour of the combination that uses the fewest pieces from later entries.
    """
    mask = (2 << capacity) - 1
    reachable = 1
    history = []
    for length, available in length_counts:
        # Binary splitting: chunks of 1, 2, 4, ... pieces can represent any count.
        remaining = min(available, capacity // length)
        chunk_size = 1
        while remaining:
            chunk_size = min(chunk_size, remaining)
            history.append((length, chunk_size, reachable))
            reachable |= (reachable << length * chunk_size) & mask
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size
        if reachable >> capacity:
            break
    selected = Counter()
    target_sum = reachable.bit_length() - 1
    for length, chunk_size, previous_reachable in reversed(history):
        if not previous_reachable >> target_sum & 1:
            selected[length] += chunk_size
            target_sum -= length * chunk_size
    return selected


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that cover all pieces in the length histogram.

    Long pieces are tried first, leaving short ones for gaps that nothing else can fill.
    """
    remaining = {length: count for length, count in length_counts.items() if count}
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        eligible = reversed(lengths[: bisect_right(lengths, capacity - longest)])
        candidates = (
            (length, remaining[length] - (length == longest)) for length in eligible
        )
        pieces = Counter([longest]) + solve_subset_sum(candidates, capacity - longest)
        num_sequences = min(
            remaining[length] // count for length, count in pieces.items()
        )
        for length, count in pieces.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield PackingPattern(pieces, num_sequences)


def _iter_placements(patterns: Iterable[PackingPattern]) -> Iterator[_Placement]:
    next_rank, first_sequence = Counter(), 0
    for pieces, num_sequences in patterns:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += count * num_sequences
            yield _Placement(
                length, first_rank, next_rank[length], count, first_sequence, offset
            )
            offset += length * count
        first_sequence += num_sequences


def pack_pieces(
    pieces: DataFrame, capacity: int, key: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both zero-based with no gaps.

    The total ``length`` of a sequence's pieces is at most ``capacity``. A length that is null,
    below 1 or above the capacity raises ``ValueError``. Every row gets its own position, including
    duplicates and rows with null keys, and keeps its other columns. Empty input gives empty output.

    Args:
        key: Columns hashed to order pieces of equal length, so the result does not depend on
            partitioning. The order of rows with equal keys is nondeterministic.
    """
    input_df = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(input_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )

    (rank_col,) = unique_column_names(input_df, "rank")
    key_hash = xxhash64(*key)
    num_buckets = max(counts.values(), default=0) // ROWS_PER_BUCKET + _MIN_BUCKETS
    ranked = add_row_numbers(
        input_df,
        ["length"],
        pmod(key_hash, lit(num_buckets)),
        [key_hash, *key],
        rank_col,
    )

    # Each pattern nearly exhausts one length, so this table's size is bounded by the capacity.
    schema = ", ".join(f"{name} long" for name in _Placement._fields)
    plan = create_local_df(
        input_df.sparkSession,
        _iter_placements(plan_sequences(counts, capacity)),
        schema,
    )
    join_condition = f"p.length = plan.length AND p.{rank_col} BETWEEN plan.first_rank AND plan.end_rank - 1"
    relative_rank = f"(p.{rank_col} - plan.first_rank)"
    return (
        ranked.alias("p")
        .join(broadcast(plan).alias("plan"), expr(join_condition))
        .selectExpr(
            *(f"p.{quoted(name)}" for name in input_df.columns),
            f"plan.first_sequence + {relative_rank} div plan.per_sequence AS sequence_id",
            f"plan.first_offset + {relative_rank} % plan.per_sequence * plan.length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed token pieces into one training row per ``sequence_id``.

    ``ids`` holds the concatenated, unpadded token ids and ``length`` their count. ``pieces`` lists
    ``offset``, ``length``, ``doc_id`` and ``piece``, which can be used to build an attention mask.
    """
    parts = (
        "sort_array(collect_list(struct(offset, length, doc_id, piece, ids))) AS parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), expr(parts))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, X'', (so_far, next) -> concat(so_far, next)) AS ids",
            "transform(parts, p -> struct(p.offset, p.length, p.doc_id, p.piece)) AS pieces",
        )
    )
