"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shoptrail.llm.columns import iter_text_slices
from shoptrail.llm.words import expand_counts

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECES_SCHEMA = "piece int, start long, length long, ids binary"
# Approximate amount of text a task buffers. Each distinct word is encoded once per buffer.
_BATCH_BYTES = 32 << 20
_WORDS_PER_CALL = 400
# Delimits words encoded in a single call, so their boundaries can be recovered.
_SEPARATOR = " \x01 "

# The concatenated token ids of a batch of texts, and the token count of each text.
_Encoded = tuple[np.ndarray, np.ndarray]


class _Encoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(_SEPARATOR)

    def whole(self, texts: pa.Array) -> Iterator[tuple[slice, _Encoded]]:
        """Encode each text with a single tokenizer call."""
        return (
            (rows, self._one_by_one(texts[rows])) for rows in iter_text_slices(texts)
        )

    def by_word(self, texts: pa.Array) -> Iterator[tuple[slice, _Encoded]]:
        """Encode each distinct word once, then assemble each text's token ids by lookup."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        offsets = word_lists.offsets.to_numpy()
        starts = range(0, len(words.dictionary), _WORDS_PER_CALL)
        encoded = (
            self._together(words.dictionary.slice(start, _WORDS_PER_CALL))
            for start in starts
        )
        ids, sizes = map(np.concatenate, zip(*encoded, strict=True))
        ids_by_word = pa.LargeListArray.from_arrays(np.append(0, sizes.cumsum()), ids)
        for rows in iter_text_slices(texts):
            slice_offsets = offsets[rows.start : rows.stop + 1]
            slice_ids = ids_by_word.take(
                words.indices[slice_offsets[0] : slice_offsets[-1]]
            )
            counts = np.diff(
                slice_ids.offsets.to_numpy()[slice_offsets - slice_offsets[0]]
            )
            yield rows, (slice_ids.flatten().to_numpy(), counts)

    def _together(self, words: pa.Array) -> _Encoded:
        """Encode words in one call, falling back to per-word calls if separators are ambiguous."""
        ids = self._ids(_SEPARATOR.join(words.to_numpy(zero_copy_only=False)))
        word_ends = np.flatnonzero(np.isin(ids, self._separator))
        if len(self._separator) != 1 or len(word_ends) != len(words) - 1:
            return self._one_by_one(words)
        return (
            np.delete(ids, word_ends),
            np.diff(word_ends, prepend=-1, append=len(ids)) - 1,
        )

    def _one_by_one(self, texts: pa.Array) -> _Encoded:
        encoded = [self._ids(text) for text in texts.to_pylist()]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def _ids(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, TOKEN_ID_DTYPE)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id`` and split into pieces of ``max_length``.

    Only documents longer than ``max_length`` are split, and only the last piece may be shorter.
    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (packed as little-endian uint32).

    Null or empty text produces one piece containing only ``end_id``. Every row produces its own
    pieces, including duplicates and rows with a null id. Other columns are ignored.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file. Read on the driver only.
        by_word: Encode each distinct word only once, which is several times faster. The ids are
            identical provided the tokenizer drops whitespace and no token spans it.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    texts = documents.select("doc_id", coalesce("text", lit("")))
    schema = StructType([texts.schema[0], *StructType.fromDDL(_PIECES_SCHEMA)])
    names = schema.names

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in _coalesce_batches(batches):
            encoder = encoder or _Encoder(tokenizer_broadcast.value)
            for rows, (ids, counts) in (encoder.by_word if by_word else encoder.whole)(
                batch[1]
            ):
                ids, counts = np.insert(ids, counts.cumsum(), end_id), counts + 1
                doc_indices, piece_indices = expand_counts(-(-counts // max_length))
                starts = piece_indices * max_length
                lengths = np.minimum(counts[doc_indices] - starts, max_length)
                id_bytes = [
                    piece.tobytes() for piece in np.split(ids, lengths.cumsum()[:-1])
                ]
                doc_ids = batch[0][rows].take(doc_indices)
                yield pa.record_batch(
                    [doc_ids, np.int32(piece_indices), starts, lengths, id_bytes], names
                )

    return texts.mapInArrow(tokenize_partition, schema)
