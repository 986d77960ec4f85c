"""Identify languages by comparing compressed sizes under per-language Zstandard dictionaries."""

from collections import defaultdict
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from shoptrail.llm.columns import with_computed
from shoptrail.sources.scratch import create_local_df

UNDETERMINED = "und"
# Limits the data collected and broadcast, since there is one dictionary per language.
MAX_LANGUAGES = 500

_HAS_LETTER = r"coalesce(text RLIKE '\\p{L}', false)"
_SAMPLE_CHARS = 256
# Applied after lowercasing. Digits and punctuation reflect the site more than the language.
_LETTERS_ONLY = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
# Compress in chunks, or long texts would match their own earlier content instead of the dictionary.
_CHUNK_BYTES = 2048
# Margin smoothing term: on a short text, a difference this small is barely better than chance.
_NOISE_BYTES = 16


def build_dictionaries(
    labelled_df: DataFrame, num_samples: int = 384
) -> dict[str, bytes]:
    """Build a raw-content dictionary per ``lang`` from normalised chunks of its ``text`` lines.

    Lines shared by several texts rank last, since boilerplate and quotations span languages.
    Rows with no language or no letters are skipped, and identical texts are deduplicated.
    The result does not depend on row order or partitioning.

    Args:
        num_samples: Number of hash buckets per language. The text with the minimum hash is sampled
            from each bucket, and a dictionary holds up to 256 bytes per bucket.
    """
    valid_df = labelled_df.select("lang", "text").filter(
        f"lang IS NOT NULL AND {_HAS_LETTER}"
    )
    hashed_df = valid_df.withColumn("draw", xxhash64("text"))
    min_hashes_df = hashed_df.groupBy("lang", pmod("draw", lit(num_samples))).agg(
        F.min("draw").alias("draw")
    )
    lang_hashes = (
        min_hashes_df.groupBy("lang")
        .agg(collect_list("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_hashes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not lang_hashes:
        return {}
    sample_keys = [
        (lang, text_hash) for lang, hashes in lang_hashes for text_hash in hashes
    ]
    sample_keys_df = create_local_df(
        labelled_df.sparkSession, sample_keys, "lang string, draw long"
    )
    sampled_df = hashed_df.join(
        broadcast(sample_keys_df), ["lang", "draw"], "left_semi"
    ).distinct()
    chunks_sql = f"regexp_extract_all(text, '.{{1,{_SAMPLE_CHARS}}}', 0)"
    chunks_df = sampled_df.selectExpr(
        "lang", f"posexplode({chunks_sql}) AS (position, piece)"
    )
    sort_keys = [
        "copies",
        expr(f"length(piece) < {_SAMPLE_CHARS // 4}"),
        "position",
        "piece",
    ]
    top_chunks_df = (
        chunks_df.groupBy("piece")
        .agg(expr("count(*) AS copies"), expr("min(struct(position, lang)) AS first"))
        .select("piece", "copies", "first.*")
        .withColumn(
            "turn", row_number().over(Window.partitionBy("lang").orderBy(*sort_keys))
        )
        .filter(col("turn") <= 4 * num_samples)
    )
    chunks_by_lang = defaultdict(list)
    for row in sorted(top_chunks_df.collect(), key=lambda row: (row.lang, row.turn)):
        chunks_by_lang[row.lang].append(_normalise_text(row.piece))
    return {
        lang: b" ".join(chunks)[: num_samples * _SAMPLE_CHARS]
        for lang, chunks in chunks_by_lang.items()
    }


def _normalise_text(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())


def identify_language(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Label each document with the language whose dictionary best compresses its full text.

    Adds ``nearest_lang``; ``margin``, the size reduction relative to the second-best language;
    ``score``, a confidence from 0 to 1 that increases with the margin; and ``language``, which
    is ``nearest_lang``, or ``und`` if the margin is below ``min_margin``.

    Null texts and texts without letters get ``und`` and zeros, as do all texts if there are no
    dictionaries. Ties go to the language that sorts first, with a margin of 0. A single dictionary
    is compared against a blank baseline. Returns one row per input row.
    """
    dictionaries_bc = documents.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )

    def prepare() -> Callable:
        languages = list(dictionaries_bc.value)
        compressors = [
            _compressor(content) for content in dictionaries_bc.value.values()
        ]

        def classify(texts: pa.Array, has_letter: pa.Array) -> tuple:
            nearest = [UNDETERMINED] * len(texts)
            margins = np.zeros(len(texts))
            for index in np.flatnonzero(has_letter) if languages else ():
                data = _normalise_text(texts[index].as_py())
                sizes = [
                    _compressed_size(compressor, data) for compressor in compressors
                ]
                other_sizes = sorted(sizes)[1:] or [
                    _compressed_size(_compressor(b" " * 8), data)
                ]
                nearest[index] = languages[sizes.index(min(sizes))]
                margins[index] = max(0, other_sizes[0] - min(sizes)) / (
                    other_sizes[0] + _NOISE_BYTES
                )
            predicted = np.where(margins >= min_margin, nearest, UNDETERMINED)
            return (
                nearest,
                margins,
                margins / (margins + max(min_margin, 1e-6)),
                predicted.tolist(),
            )

        return classify

    schema = "nearest_lang string, margin double, score double, language string"
    return with_computed(documents, ["text", expr(_HAS_LETTER)], schema, prepare)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Use a minimum match length of four bytes so that short words contribute.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=_CHUNK_BYTES, dict_size=len(content), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    starts = range(0, len(data), _CHUNK_BYTES)
    return sum(
        len(compressor.compress(data[start : start + _CHUNK_BYTES])) for start in starts
    )
