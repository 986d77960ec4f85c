"""Exact substring deduplication using difference-cover anchors.

A difference cover is a set of residues in which every difference modulo the period occurs. As a
result, any two copies of a passage reach a covered position at the same word within one period
(Burkhardt and Kärkkäinen, 2003). Only the short windows at these positions, called anchors,
are hashed and shuffled for the whole corpus. Each shared anchor is then extended to the full
windows that contain it. Counting those windows avoids a pairwise comparison of duplicates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, collect_set, count, expr

from shoptrail.llm.columns import iter_text_slices, unique_column_names, with_computed
from shoptrail.llm.words import (
    NOT_BLANK,
    SPANS_TYPE,
    TokenizedTexts,
    combine_hashes,
    coverage_mask,
    mix64,
    window_hashes,
)
from shoptrail.sources.scratch import materialize, release

# Perfect difference sets keyed by period: each difference occurs exactly once.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter anchors would often match by chance.
_MIN_ANCHOR_WORDS = 10


@dataclass(frozen=True)
class _Cover:
    window: int
    period: int
    residues: Sequence[int]

    @classmethod
    def sparsest_for(cls, window: int) -> "_Cover":
        max_period = max(1, window - _MIN_ANCHOR_WORDS + 1)
        period = max(period for period in DIFFERENCE_COVERS if period <= max_period)
        return cls(window, period, DIFFERENCE_COVERS[period])

    def anchors(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return anchor hashes, text indices and positions. Skips texts shorter than a window."""
        width = self.window - self.period + 1
        text_indices, positions = words.places()
        is_covered = np.isin(np.arange(self.period), self.residues)[
            positions % self.period
        ]
        starts = np.flatnonzero(is_covered)
        word_counts = words.counts[text_indices[starts]]
        starts = starts[
            (positions[starts] + width <= word_counts) & (word_counts >= self.window)
        ]
        return (
            window_hashes(words.hashes(), width)[starts],
            text_indices[starts],
            positions[starts],
        )

    def extensions(
        self, words: TokenizedTexts, anchors: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset in ``words`` of each window with an anchor."""
        text_indices = pc.list_parent_indices(anchors).to_numpy()
        positions = pc.list_flatten(anchors).to_numpy()
        starts = np.maximum(positions - self.period + 1, 0)
        ends = np.minimum(positions, words.counts[text_indices] - self.window) + 1
        offsets = words.bounds[text_indices]
        is_valid = starts < ends
        window_starts = np.flatnonzero(
            coverage_mask(
                (offsets + starts)[is_valid], (offsets + ends)[is_valid], len(words)
            )
        )
        return np.searchsorted(words.bounds, window_starts, "right") - 1, window_starts


def remove_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove passages that are duplicated within or across documents.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if
    it is in a run of ``window`` words that also occurs at any other position in the input. All
    occurrences are removed, including the first. Windows are compared by a 96-bit hash.

    Adds ``n_words``, ``n_removed``, ``spans`` (0-based, half-open word ranges) and ``clean_text``.

    Null, empty and short texts are unchanged. Returns one row per input row, even if its ID is
    null, duplicated or non-numeric. Repeated rows of the same document count as duplicates of
    each other.
    """
    if window < 1:
        raise ValueError("window must be positive")
    cover = _Cover.sparsest_for(window)
    join_key, anchors_col, unique_col = unique_column_names(
        documents, "home", "anchors", "single"
    )
    # The key only joins results back to rows. Collisions just cause redundant anchor checks.
    keyed_docs = documents.withColumn(
        join_key, expr("nvl(try_cast(doc_id AS long), xxhash64(text))")
    )

    # Materialize each step so that its shuffle files are freed before the next one starts.
    shared_anchors = materialize(
        _shared_anchors(keyed_docs.select("text", join_key), cover).toDF(
            join_key, anchors_col
        )
    )
    candidates = keyed_docs.select("text", join_key).join(
        shared_anchors.hint("shuffle_hash"), join_key
    )
    unique_windows = _unique_window_hashes(
        candidates.select("text", join_key, anchors_col), cover
    ).toDF(join_key, unique_col)
    matches = materialize(shared_anchors.join(unique_windows, join_key, "left"))
    release(shared_anchors)
    annotated_docs = keyed_docs.join(matches.hint("shuffle_hash"), join_key, "left")

    def remove_spans(
        texts: pa.Array, anchor_lists: pa.Array, unique_hash_lists: pa.Array
    ) -> tuple:
        words = TokenizedTexts(texts, NOT_BLANK)
        text_indices, starts = cover.extensions(words, anchor_lists)
        hashes = window_hashes(words.hashes(), window)[starts]
        parent_indices = (
            pc.list_parent_indices(unique_hash_lists).to_numpy().astype(np.uint64)
        )
        unique_hashes = pc.list_flatten(unique_hash_lists).to_numpy().view(np.uint64)
        is_unique = np.isin(
            combine_hashes(text_indices.astype(np.uint64), hashes),
            combine_hashes(parent_indices, unique_hashes),
        )
        removal_mask = coverage_mask(
            starts[~is_unique], starts[~is_unique] + window, len(words)
        )
        return words.counts, words.per_text(removal_mask), *words.cut(removal_mask)

    schema = f"n_words long, n_removed long, spans {SPANS_TYPE}, clean_text string"
    result = with_computed(
        annotated_docs, ["text", anchors_col, unique_col], schema, lambda: remove_spans
    )
    result = result.withColumn("clean_text", coalesce("clean_text", "text"))
    return result.drop(join_key, anchors_col, unique_col)


def _shared_anchors(keyed_docs: DataFrame, cover: _Cover) -> DataFrame:
    """Collect the positions of anchors that occur more than once, per join key (``home``)."""

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, join_keys = batch[0], batch[1].to_numpy()
            chunks = []
            for text_slice in iter_text_slices(texts):
                hashes, doc_refs, positions = cover.anchors(
                    TokenizedTexts(texts[text_slice], NOT_BLANK)
                )
                chunks.append(
                    (
                        hashes,
                        join_keys[text_slice][doc_refs],
                        positions.astype(np.int32),
                    )
                )
            hashes, doc_refs, positions = map(np.concatenate, zip(*chunks, strict=True))
            # Flag duplicates within the batch before the shuffle. One occurrence keeps its hash
            # to match against other batches; the rest are salted to avoid hot keys.
            order = np.argsort(hashes)
            match_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
            is_duplicate = np.zeros(len(hashes), bool)
            is_duplicate[order[match_indices]] = is_duplicate[
                order[match_indices + 1]
            ] = True
            salt_indices = order[match_indices + 1]
            hashes[salt_indices] = combine_hashes(
                hashes[salt_indices], salt_indices.astype(np.uint64)
            )
            columns = [hashes.view(np.int64), doc_refs, positions, is_duplicate]
            yield pa.record_batch(columns, ["hash", "home", "position", "settled"])

    return (
        keyed_docs.mapInArrow(
            hash_anchors, "hash long, home long, position int, settled boolean"
        )
        .withColumn("places", count("*").over(Window.partitionBy("hash")))
        .filter("settled OR places > 1")
        .groupBy("home")
        .agg(collect_set("position"))
    )


def _unique_window_hashes(candidates: DataFrame, cover: _Cover) -> DataFrame:
    """Collect hashes of windows that contain a shared anchor but occur only once, per join key."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, join_keys, anchors = batch.columns
            for text_slice in iter_text_slices(texts):
                words = TokenizedTexts(texts[text_slice], NOT_BLANK)
                text_indices, starts = cover.extensions(words, anchors[text_slice])
                hashes = words.hashes()
                primary_hashes = window_hashes(hashes, cover.window)[starts].view(
                    np.int64
                )
                check_hashes = window_hashes(mix64(~hashes), cover.window)[
                    starts
                ].astype(np.int32)
                columns = [
                    primary_hashes,
                    check_hashes,
                    join_keys[text_slice].to_numpy()[text_indices],
                ]
                yield pa.record_batch(columns, ["hash", "check", "home"])

    return (
        candidates.mapInArrow(hash_windows, "hash long, check int, home long")
        .groupBy("hash", "check")
        .agg(count("*").alias("places"), F.min("home").alias("home"))
        .filter("places = 1")
        .groupBy("home")
        .agg(collect_list("hash"))
    )
