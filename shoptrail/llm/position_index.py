"""Bit-sliced position index for finding words at edit distance 1, 64 words at a time.

For each position and letter, a bitset records which words have that letter at that position. A
search maintains two more bitsets, for words whose prefix matches exactly and for those that match
with one error, and updates both at every position (based on Wu and Manber, 1992). After an
insertion or deletion, positions in the two words are offset by one.
"""

from typing import NamedTuple

import numpy as np

from shoptrail.llm.words import expand_counts

_LOW_BITS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


class LookupResult(NamedTuple):
    """The match count and lowest matching word id for each query (id -1 if there is no match)."""

    counts: np.ndarray
    firsts: np.ndarray


class PositionIndex:
    """An index over words, each given as a row of letters padded with a non-letter sentinel.

    The last column is only read by shifted comparisons, so edits are found in the earlier columns.
    """

    def __init__(self, letters: np.ndarray):
        num_words, num_positions = letters.shape
        alphabet, codes = np.unique(letters, return_inverse=True)
        self._codes = np.ascontiguousarray(codes.reshape(num_words, num_positions).T)
        # Allocate bitsets only for (position, letter) pairs that occur. Others share an empty one.
        occurs = np.zeros((num_positions, len(alphabet)), bool)
        np.put_along_axis(occurs, self._codes, True, axis=1)
        self._slots = np.where(occurs, occurs.cumsum().reshape(occurs.shape), 0)
        self._bitsets = np.zeros((occurs.sum() + 1, num_words // 64 + 1), np.uint64)
        word_ids = np.arange(num_words)
        bits = np.uint64(1) << (word_ids % 64).astype(np.uint64)
        for slots, column in zip(self._slots, self._codes, strict=True):
            np.bitwise_or.at(self._bitsets, (slots[column], word_ids // 64), bits)

    def search(
        self,
        queries: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        length_diff: int,
    ) -> LookupResult:
        """For each query word id, find words at edit distance 1 with ids in ``[start, end)``.

        Args:
            length_diff: Length of the candidate words relative to their query: equal (0), one
                letter longer (1) or one letter shorter (-1).
        """
        chunk_counts = np.where(starts < ends, (ends - 1) // 64 - starts // 64 + 1, 0)
        query_idx, chunk_offsets = expand_counts(chunk_counts)
        query_words = queries[query_idx]
        chunks = starts[query_idx] // 64 + chunk_offsets
        start_bit, end_bit = (
            (bound[query_idx] - 64 * chunks).clip(0, 64) for bound in (starts, ends)
        )
        exact = _LOW_BITS[end_bit] & ~_LOW_BITS[start_bit]
        one_error = np.zeros(len(query_idx), np.uint64)

        def match_letter(word_pos: int, query_pos: int) -> np.ndarray:
            return self._bitsets[
                self._slots[word_pos][self._codes[query_pos][query_words]], chunks
            ]

        for position in range(len(self._codes) - 1):
            matches = match_letter(position, position)
            first_mismatch = exact & ~matches
            if length_diff:
                shifted = match_letter(
                    position + (length_diff > 0), position + (length_diff < 0)
                )
                one_error = (one_error | first_mismatch) & shifted
            else:
                one_error = (one_error & matches) | first_mismatch
            exact &= matches

        hits = np.flatnonzero(one_error)
        bits = one_error[hits]
        hit_queries = query_idx[hits]
        min_word_ids = 64 * chunks[hits] + np.bitwise_count(
            ~bits & (bits - np.uint64(1))
        )
        matched_queries, first_hits = np.unique(hit_queries, return_index=True)
        first_matches = np.full(len(queries), -1)
        first_matches[matched_queries] = min_word_ids[first_hits]
        counts = np.bincount(hit_queries, np.bitwise_count(bits), len(queries))
        return LookupResult(counts.astype(np.int64), first_matches)
