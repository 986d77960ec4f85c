"""Group rare spelling variants of a word under its canonical form.

Two words are neighbours if their edit distance is 1: one code point inserted, deleted or replaced.
If they first differ within a segment, they share the prefix before it and the suffix after it. The
vocabulary is therefore blocked on the text outside the first or second half of each word, and
oversized blocks are split by halving the segment again. Each pair of neighbours is matched in
exactly one block, where a bit-sliced position index counts each word's neighbours and selects the
most frequent without enumerating the pairs.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    translate,
    when,
)

from shoptrail.llm.position_index import PositionIndex
from shoptrail.llm.words import expand_counts
from shoptrail.sources.scratch import materialize, materialize_result, release

# Body of a regex character class matching A-Z, a-z and the upper quarter of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# A block holds words of ``size`` or ``size + 1`` code points that first differ within the segment
# [``start``, ``end``). ``frame`` is their shared prefix and suffix outside that segment.
_BLOCK_KEY = ["size", "start", "end", "frame"]
# Wider segments are split like oversized blocks, since a search takes one step per position.
_MAX_SEGMENT_WIDTH = 2048
_LETTERS_PER_BATCH = 1 << 16
_NO_LETTER = -1


def word_occurrences(
    documents: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Explode ``text`` into one (``doc_id``, ``word``) row per word occurrence.

    A word is a maximal run of at least ``min_length`` letters. Only A-Z are lowercased. Null text
    produces no rows, and other columns are ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"[{letters}]{{{max(1, min_length)},}}+"), 0
    )
    lowered = translate("run", ascii_uppercase, ascii_lowercase)
    return documents.select("doc_id", explode(matches).alias("run")).select(
        "doc_id",
        when(col("run").rlike("[A-Z]"), lowered).otherwise(col("run")).alias("word"),
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_frequency_ratio: float = 10,
    block_size: int = 4096,
) -> DataFrame:
    """Map each distinct ``word`` meeting ``min_length`` and ``min_count`` to its canonical form.

    ``n`` is the word's frequency and ``n_near`` its neighbour count. ``form`` is the most frequent
    neighbour (ties broken by code point order) and ``form_n`` its frequency. Both are null unless
    that neighbour is at least ``min_frequency_ratio`` times as frequent as the word. ``root`` is
    the end of the ``form`` chain, or the word itself if it has no ``form``.

    Null and empty words are skipped, duplicate rows count as occurrences, and words are compared
    without truncation. Other columns are ignored. Empty input produces empty output.

    Args:
        block_size: Maximum number of words per block, unless they differ in only one position.
            Does not affect the result.
    """
    if min_frequency_ratio <= 1 or block_size < 1:
        raise ValueError("dominance must be above 1, and block_size positive")
    vocabulary = materialize(
        occurrences.groupBy("word")
        .agg(count("*").alias("n"))
        .filter((col("n") >= min_count) & (length("word") >= max(1, min_length)))
    )
    neighbour_stats = materialize_result(_neighbour_stats, vocabulary, block_size)
    is_variant = col("best_n") >= col("n") * min_frequency_ratio
    forms = neighbour_stats.select(
        "word",
        "n_near",
        when(is_variant, col("best")).alias("form"),
        when(is_variant, col("best_n")).alias("form_n"),
    )
    roots = _resolve_roots(forms.filter("form IS NOT NULL").select("word", "form"))
    return (
        vocabulary.join(forms, "word", "left")
        .join(roots, "word", "left")
        .selectExpr(
            "word",
            "form",
            "nvl(root, word) AS root",
            "n",
            "nvl(n_near, 0) AS n_near",
            "form_n",
        )
    )


def _neighbour_stats(vocabulary: DataFrame, block_size: int) -> DataFrame:
    """Return ``word``, ``n``, ``n_near``, ``best`` and ``best_n`` for words with a neighbour."""
    # Include the position just past the shorter word to cover insertions at the end.
    members = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS size"
    ).selectExpr("*", "0 AS start", "size + 1 AS end")
    too_large = f"count > {block_size} AND end - start > 1"
    too_wide = f"count > 1 AND end - start > {_MAX_SEGMENT_WIDTH}"
    finalized = []
    while True:
        members = _split_blocks(members)
        oversized = materialize(
            members.groupBy(*_BLOCK_KEY).count().filter(f"{too_large} OR {too_wide}")
        )
        if oversized.isEmpty():
            break
        finalized.append(materialize(members.join(oversized, _BLOCK_KEY, "left_anti")))
        members = materialize(members.join(oversized, _BLOCK_KEY, "left_semi"))

    fields = "length(word) > size AS longer, -n AS rank, word, substr(word, start + 1, width) AS s"
    return (
        reduce(DataFrame.unionByName, finalized, members)
        .withColumn("width", expr("end - start + 1"))
        .groupBy(*_BLOCK_KEY, "width")
        .agg(expr(f"sort_array(collect_list(struct({fields}))) AS members"))
        .filter("size(members) > 1 AND NOT members[0].longer")
        .select("width", "members")
        .mapInArrow(
            _search_blocks, "word string, n long, n_near long, best string, best_n long"
        )
        .groupBy("word", "n")
        .agg(
            F.sum("n_near").alias("n_near"),
            expr("min(struct(-best_n, best)).best AS best"),
            F.max("best_n").alias("best_n"),
        )
    )


def _split_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to two child blocks, one for each half of its segment."""
    midpoint = "int((start + end) div 2)"
    halves = f"stack(2, start, {midpoint}, {midpoint}, end) AS (start, end)"
    return members.selectExpr("word", "n", "size", halves).withColumn(
        "frame", expr("left(word, start) || right(word, size - end)")
    )


def _search_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search blocks of equal width in a shared index, so small blocks share machine words."""
    for batch in batches:
        widths = batch[0].to_numpy()
        for width in np.unique(widths).tolist():
            blocks = batch[1].filter(widths == width)
            chunk_ids = (
                pc.list_value_length(blocks).to_numpy().cumsum()
                * width
                // _LETTERS_PER_BATCH
            )
            for chunk in np.split(
                np.arange(len(blocks)), np.flatnonzero(np.diff(chunk_ids)) + 1
            ):
                yield from _find_near_words(blocks.take(chunk), width)


def _find_near_words(blocks: pa.Array, width: int) -> Iterator[pa.RecordBatch]:
    """Find neighbours within blocks sorted by word length, then by descending frequency."""
    is_longer, ranks, words, segments = pc.list_flatten(blocks).flatten()
    is_longer = is_longer.to_numpy(zero_copy_only=False)
    counts = -ranks.to_numpy()
    letters = np.full((len(words), width), _NO_LETTER, np.int32)
    code_points = np.frombuffer(
        "".join(segments.to_pylist()).encode("utf-32-le"), "<i4"
    )
    letters[expand_counts(pc.utf8_length(segments).to_numpy())] = code_points
    index = PositionIndex(letters)
    group_ids = 2 * pc.list_parent_indices(blocks).to_numpy() + is_longer
    for shift, query_mask in ((0, ~is_longer), (1, ~is_longer), (-1, is_longer)):
        queries = np.flatnonzero(query_mask)
        starts, ends = (
            np.searchsorted(group_ids, group_ids[queries] + shift + k) for k in (0, 1)
        )
        n_near, first_matches = index.search(queries, starts, ends, shift)
        matched = queries[n_near > 0]
        best = first_matches[n_near > 0]
        columns = [
            words.take(matched),
            counts[matched],
            n_near[n_near > 0],
            words.take(best),
            counts[best],
        ]
        yield pa.record_batch(columns, ["word", "n", "n_near", "best", "best_n"])


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve (``word``, ``form``) links to (``word``, ``root``) by pointer jumping.

    Each iteration doubles the number of links followed. Frequencies grow geometrically along a
    chain, so chains are short and acyclic.
    """
    roots = materialized = forms.toDF("word", "root")
    while True:
        joined = roots.join(roots.toDF("root", "next"), "root", "left")
        previous = materialized
        materialized = materialize(joined)
        release(previous)
        roots = materialized.selectExpr("word", "nvl(next, root) AS root")
        if materialized.filter("next IS NOT NULL").isEmpty():
            return roots
