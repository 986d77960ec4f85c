"""Detect and remove benchmark contamination using a generalised suffix automaton.

Automata are built once on the executors, one shard of the benchmark at a time, and then broadcast
so that the corpus can be scanned without a shuffle.
"""

import math
import pickle
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit, sha2, struct

from shoptrail.llm.automaton import SuffixAutomaton
from shoptrail.llm.columns import pack_row, unique_column_names, with_computed
from shoptrail.llm.words import (
    ALPHANUMERIC_LOWER,
    SPANS_TYPE,
    TokenizedTexts,
    coverage_mask,
    find_runs,
    window_hashes,
)
from shoptrail.sources.scratch import materialize

_HITS_SCHEMA = f"longest_match long, item_ids array<string>, spans {SPANS_TYPE}"
_FINDINGS_SCHEMA = f"n_words long, n_hit long, {_HITS_SCHEMA}, clean_text string"
# Prefilter n-gram size. The automaton only scans spans whose n-grams may all occur in an item.
_NGRAM_SIZE = 3


class _Matcher(NamedTuple):
    """An index of benchmark items, each with a window size: its minimum match length in words.

    Attributes:
        grams: Bitmap of the items' word trigram hashes (shorter n-grams if a window is smaller).
        states, windows, items: Sorted parallel arrays giving the accepting state, window size and
            item index of each window.
        reports: For each state, the nearest accepting state along its suffix links, or 0.
    """

    automaton: SuffixAutomaton
    shortest: int
    grams: np.ndarray
    states: array
    windows: array
    items: array
    reports: array
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: Sequence[tuple[str | None, np.ndarray, int]]) -> "_Matcher":
        """Build a matcher from (item id, word hashes, window size) tuples."""
        item_ids, sequences, windows = zip(*items, strict=True)
        automaton = SuffixAutomaton.of(sequence.tolist() for sequence in sequences)
        window_ends = set()
        for item_idx, (_, sequence, window) in enumerate(items):
            state = 0
            for length, token in enumerate(sequence.tolist(), 1):
                state = automaton.suffix_state(
                    automaton.move(state, token), min(length, window)
                )
                if length >= window:
                    window_ends.add((state, window, item_idx))
        columns = [
            array("i", column) for column in zip(*sorted(window_ends), strict=True)
        ]

        output_links = array("i", [0]) * len(automaton.links)
        accepting = set(columns[0])
        for state in np.argsort(automaton.lengths)[1:].tolist():
            output_links[state] = (
                state if state in accepting else output_links[automaton.links[state]]
            )
        hashes = window_hashes(np.concatenate(sequences), min(_NGRAM_SIZE, *windows))
        flags = np.zeros(16 << len(hashes).bit_length(), bool)
        flags[hashes.view(np.int64) & (len(flags) - 1)] = True
        ngram_bitmap = np.packbits(flags, bitorder="little")
        return cls(
            automaton,
            min(windows),
            ngram_bitmap,
            *columns,
            output_links,
            list(item_ids),
        )

    def matches(self, ngram_hashes: Callable[[int], np.ndarray]) -> Iterator[tuple]:
        """Yield (start, end, full match length, item ids) for each matching window of words.

        ``ngram_hashes(n)`` must return the hashes of the input's word n-grams.
        """
        ngram_size = min(_NGRAM_SIZE, self.shortest)
        bits = ngram_hashes(ngram_size).view(np.int64) & (8 * len(self.grams) - 1)
        starts, ends = find_runs((self.grams[bits >> 3] >> (bits & 7) & 1).astype(bool))
        ends = ends + ngram_size - 1
        eligible = ends - starts >= self.shortest
        for start, end in zip(
            starts[eligible].tolist(), ends[eligible].tolist(), strict=True
        ):
            steps = self.automaton.scan(ngram_hashes(1)[start:end].tolist())
            for match_end, (state, length) in enumerate(steps, start + 1):
                # Follow suffix links to also report windows that are suffixes of this match.
                while state := self.reports[state]:
                    lo, hi = bisect_left(self.states, state), bisect_right(
                        self.states, state
                    )
                    hi = bisect_right(self.windows, length, lo, hi)
                    if lo < hi:
                        item_ids = [
                            self.item_ids[item_idx] for item_idx in self.items[lo:hi]
                        ]
                        yield match_end - self.windows[
                            hi - 1
                        ], match_end, length, item_ids
                    state = self.automaton.links[state]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    chars_per_pass: int = 24_000_000,
    chars_per_part: int = 1_000_000,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A match
    must have at least ``min_words`` words or cover at least ``min_coverage`` of an item.

    Adds ``n_words``, ``n_hit`` (matched word count), ``longest_match``, ``item_ids`` (sorted
    strings), ``spans`` (zero-based word offsets, end exclusive) and ``clean_text`` (the text with
    those spans removed).

    Null and empty texts have no words and are unchanged; items without words match nothing.
    Items with a null id still match but are omitted from ``item_ids``, and duplicate items count
    once. Returns one row per input row, regardless of its id.

    Args:
        chars_per_pass: Limits the broadcast size, which is about ten bytes per character of item
            text. Larger benchmarks take multiple passes, with only the hits materialised in between.
        chars_per_part: Approximate size of the shard from which one task builds an automaton.
            Longer items are not split.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    items_df = benchmark.selectExpr(
        "cast(item_id AS string) AS item_id", "text"
    ).distinct()
    total_chars = items_df.select(F.sum(F.length("text"))).first()[0] or 1
    num_passes = -(-total_chars // chars_per_pass)
    num_shards = num_passes * -(-total_chars // (num_passes * chars_per_part))
    items_df = items_df.withColumn(
        "part", expr(f"pmod(xxhash64(item_id, text), {num_shards})")
    )
    join_key, prior_hits_col = unique_column_names(documents, "key", "earlier")

    def run_pass(df: DataFrame, pass_idx: int) -> DataFrame:
        prepare = _build_scanner(
            items_df.filter(f"part % {num_passes} = {pass_idx}"),
            min_words,
            min_coverage,
        )
        return with_computed(df, ["text", prior_hits_col], _FINDINGS_SCHEMA, prepare)

    input_df = documents.withColumn(
        prior_hits_col, lit(None).cast(f"array<struct<{_HITS_SCHEMA}>>")
    )
    if num_passes > 1:
        digest = sha2("text", 256)
        hits = struct("longest_match", "item_ids", "spans")
        findings = (
            materialize(
                run_pass(input_df, pass_idx)
                .filter("n_hit > 0")
                .select(digest, hits)
                .distinct()
            )
            for pass_idx in range(1, num_passes)
        )
        hits_by_digest = (
            reduce(DataFrame.union, findings).toDF(join_key, "hits").groupBy(join_key)
        )
        prior_hits_df = hits_by_digest.agg(collect_list("hits").alias(prior_hits_col))
        input_df = documents.withColumn(join_key, digest).join(
            prior_hits_df, join_key, "left"
        )
    findings = run_pass(input_df, 0).drop(join_key, prior_hits_col)
    return findings.withColumn("clean_text", coalesce("clean_text", "text"))


def _build_scanner(
    items_df: DataFrame, min_words: int, min_coverage: float
) -> Callable:
    """Build and broadcast the matchers for each ``part``, and return a scan function factory."""

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch[0]):
            for automaton, *rest in _build_matchers(
                *shard.values.flatten(), min_words, min_coverage
            ):
                yield pa.record_batch(
                    [[pickle.dumps((tuple(automaton), *rest))]], ["arrays"]
                )

    shards_df = (
        items_df.groupBy("part")
        .agg(expr("collect_list(struct(item_id, text))"))
        .drop("part")
    )
    matcher_data = [
        pickle.loads(row.arrays)
        for row in shards_df.mapInArrow(build_shards, "arrays binary").collect()
    ]
    matchers_bc = items_df.sparkSession.sparkContext.broadcast(matcher_data)

    def prepare() -> Callable:
        matchers = [
            _Matcher(SuffixAutomaton(*arrays), *rest)
            for arrays, *rest in matchers_bc.value
        ]
        return partial(_scan, matchers)

    return prepare


def _build_matchers(
    ids: pa.Array, texts: pa.Array, min_words: int, min_coverage: float
) -> list[_Matcher]:
    """Build matchers, isolating short-window items because their prefilter is less selective."""
    words = TokenizedTexts(texts, ALPHANUMERIC_LOWER)
    short_items = []
    long_items = []
    sequences = np.split(words.hashes(), words.bounds[1:-1])
    for item_id, sequence in zip(ids.to_pylist(), sequences, strict=True):
        if window := min(min_words, math.ceil(min_coverage * len(sequence))):
            (short_items if window < _NGRAM_SIZE else long_items).append(
                (item_id, sequence, window)
            )
    return [_Matcher.of(items) for items in (short_items, long_items) if items]


def _scan(matchers: Sequence[_Matcher], texts: pa.Array, earlier: pa.Array) -> tuple:
    words = TokenizedTexts(texts, ALPHANUMERIC_LOWER)
    longest = [0] * len(texts)
    matched_ids = [set() for _ in range(len(texts))]
    hits = []
    for text_idx, prior_hits in enumerate(earlier.to_pylist()):
        for findings in prior_hits or ():
            offset = words.bounds[text_idx]
            longest[text_idx] = max(longest[text_idx], findings["longest_match"])
            matched_ids[text_idx].update(findings["item_ids"])
            hits += [
                (offset + span["start"], offset + span["end"])
                for span in findings["spans"]
            ]
    # Insert a sentinel after each text. It matches no item word, so it resets the automaton.
    ngram_hashes = cache(
        partial(window_hashes, np.insert(words.hashes(), words.bounds[1:], 0))
    )
    sentinel_positions = (words.bounds[1:] + np.arange(len(texts))).tolist()
    for matcher in matchers:
        for start, end, length, item_ids in matcher.matches(ngram_hashes):
            text_idx = bisect_left(sentinel_positions, start)
            longest[text_idx] = max(longest[text_idx], length)
            matched_ids[text_idx].update(item_ids)
            hits.append((start - text_idx, end - text_idx))
    hit_mask = coverage_mask(*np.array(hits, np.int64).reshape(-1, 2).T, len(words))
    item_ids = [sorted(ids - {None}) for ids in matched_ids]
    return (
        words.counts,
        words.per_text(hit_mask),
        longest,
        item_ids,
        *words.cut(hit_mask),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0.5,
    **kwargs: float,
) -> DataFrame:
    """Remove benchmark passages from ``text``, preserving the input columns.

    A document is dropped if more than ``max_hit_share`` of its words match. All others are kept,
    including those with null or empty text. ``kwargs`` are passed to ``find_contamination``.
    """
    findings_df = find_contamination(pack_row(documents, "text"), benchmark, **kwargs)
    retained_df = findings_df.filter(col("n_hit") <= max_hit_share * col("n_words"))
    cleaned_row = col("row").withField("text", col("clean_text"))
    return retained_df.select(cleaned_row.alias("row")).select("row.*")
