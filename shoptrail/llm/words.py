"""Vectorised tokenisation and word hashing that avoids creating a Python object per word."""

import numpy as np
import pyarrow as pa

_SPACE = 0x20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Translation tables map each byte to itself, to its lower case or, for delimiters, to a space.
NOT_BLANK = bytes(_SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256))
NOT_BLANK_LOWER = NOT_BLANK.lower()
ALPHANUMERIC_LOWER = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

# Spark SQL equivalent of tokenising the ``text`` column with ``NOT_BLANK``.
WORDS_SQL = r"array_remove(split(coalesce(text, ''), '[ \\t-\\r]'), '')"

SPANS_TYPE = "array<struct<start: long, end: long>>"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two 64-bit values into an order-sensitive hash."""
    return mix64(first * _HASH_MULTIPLIER + second)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index repeated by its count, and the matching positions 0 to count - 1."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


class TokenizedTexts:
    """A batch of tokenised texts, with words indexed consecutively across the batch.

    A null text has no words. ``bounds[i]`` is the index of the first word of text ``i``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self._texts = [
            text or b"" for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        self._offsets = np.cumsum([1, *(len(text) + 1 for text in self._texts)])
        buffer = b" ".join([b"", *self._texts, b" " * 8]).translate(translation_table)
        # Strided view that reads the eight bytes at each offset as one uint64.
        self._eights = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
        self._starts, self._ends = find_runs(np.frombuffer(buffer, np.uint8) != _SPACE)
        self.bounds = np.searchsorted(self._starts, self._offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and its position within that text."""
        return expand_counts(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, regardless of its length."""
        lengths = self._ends - self._starts
        hashes = combine_hashes(
            lengths.astype(np.uint64), self._bytes(self._starts, lengths)
        )
        long_idx = np.flatnonzero(lengths > 8)
        idx, chunk_idx = expand_counts((lengths[long_idx] - 1) // 8)
        offsets = 8 * (chunk_idx + 1)
        tails = self._bytes(
            self._starts[long_idx][idx] + offsets, lengths[long_idx][idx] - offsets
        )
        np.add.at(
            hashes,
            long_idx[idx],
            combine_hashes(mix64(tails), offsets.astype(np.uint64)),
        )
        return hashes

    def stem_hashes(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes of each word, up to a maximum of eight."""
        return mix64(
            ~self._bytes(self._starts, np.minimum(self._ends - self._starts, size))
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        sums = np.zeros(len(self.counts), np.result_type(values, np.int64))
        has_words = self.counts > 0
        sums[has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], dtype=sums.dtype
        )
        return sums

    def cut(
        self, removal_mask: np.ndarray
    ) -> tuple[list[list[tuple]], list[str | None]]:
        """Remove the masked words and return the removed spans and remaining content of each text.

        Spans are zero-based, end-exclusive word ranges. The content is null for an unchanged text.
        """
        spans = [[] for _ in self._texts]
        cleaned_texts = [None] * len(self._texts)
        for index in np.flatnonzero(self.per_text(removal_mask)):
            first_word = self.bounds[index]
            offset = self._offsets[index]
            starts, ends = find_runs(removal_mask[first_word : self.bounds[index + 1]])
            spans[index] = list(zip(starts.tolist(), ends.tolist(), strict=True))
            keep_starts = [0, *(self._ends[first_word + ends - 1] - offset)]
            keep_ends = [*(self._starts[first_word + starts] - offset), None]
            chunks = (
                self._texts[index][a:b]
                for a, b in zip(keep_starts, keep_ends, strict=True)
            )
            cleaned_texts[index] = b"".join(chunks).decode(errors="replace")
        return spans, cleaned_texts

    def _bytes(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
