"""Text shingling, MinHash and parity sketches, and set similarity checks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from shoptrail.llm.words import NOT_BLANK_LOWER, TokenizedTexts, mix64, window_hashes

NUM_MINHASHES = 128
SKETCH_SCHEMA = "n_shingles long, digest binary, minhashes binary, parity binary"

# Shingle hashes are already uniform, so multiplying by an odd number is an adequate permutation.
_PERMUTATIONS = mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_SHINGLE_BATCH_SIZE = 1024


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width``
    words is a single shingle, and a text with no words has none.
    """
    words = TokenizedTexts(texts, NOT_BLANK_LOWER)
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width)
    for start, count in zip(words.bounds.tolist(), words.counts.tolist(), strict=False):
        if count < width:
            yield window_hashes(word_hashes[start : start + count], count)
        else:
            sorted_hashes = np.sort(shingle_hashes[start : start + count - width + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]


def sketch(
    shingles: np.ndarray,
) -> tuple[int, bytes | None, bytes | None, bytes | None]:
    """Return a shingle set's size, digest, MinHash signature and parity bitmap.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on
    the size of their sets' symmetric difference (Mitzenmacher, Pagh and Pham, 2014).
    """
    if not len(shingles):
        return 0, None, None, None
    hashes32 = (shingles >> np.uint64(32)).astype(np.uint32)
    minhashes = np.full(NUM_MINHASHES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
        permuted = hashes32[start : start + _SHINGLE_BATCH_SIZE, None] * _PERMUTATIONS
        minhashes = np.minimum(minhashes, permuted.min(axis=0))
    num_bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    flip_counts = np.bincount(
        shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    digest = xxhash.xxh3_128_digest(shingles.tobytes())
    signature = minhashes.astype(np.uint16)
    parity = np.packbits(flip_counts & 1)
    return len(shingles), digest, signature.tobytes(), parity.tobytes()


def are_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    """Return whether two sets overlap with a Jaccard similarity of at least ``min_percent``."""
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return overlap > 0 and 100 * overlap >= min_percent * (
        len(left) + len(right) - overlap
    )


class ParityBitmaps:
    """Parity bitmaps with power-of-two lengths. XOR-folding one gives its half-length bitmap."""

    def __init__(self, bitmaps: list[bytes]):
        self._lengths = np.array([len(bitmap) // 8 for bitmap in bitmaps])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._words = np.frombuffer(b"".join(bitmaps), np.uint64)

    def least_differences(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the symmetric difference size for each pair of indices."""
        differences = np.zeros(len(left_indices), np.int64)
        lengths = np.minimum(self._lengths[left_indices], self._lengths[right_indices])
        for length in np.unique(lengths):
            pairs = np.flatnonzero(lengths == length)
            indices, inverse = np.unique(
                [left_indices[pairs], right_indices[pairs]], return_inverse=True
            )
            folded = self._folded(indices, length)
            left, right = inverse.reshape(2, -1)
            differences[pairs] = np.bitwise_count(folded[left] ^ folded[right]).sum(
                axis=1
            )
        return differences

    def _folded(self, indices: np.ndarray, length: int) -> np.ndarray:
        folded = np.empty((len(indices), length), np.uint64)
        for source_length in np.unique(self._lengths[indices]):
            mask = self._lengths[indices] == source_length
            words = self._words[
                self._starts[indices[mask], None] + np.arange(source_length)
            ]
            folded[mask] = np.bitwise_xor.reduce(
                words.reshape(-1, source_length // length, length), axis=1
            )
        return folded
