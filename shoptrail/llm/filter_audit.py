"""Audit what each filter in a cleaning pipeline removes, for every possible filter order.

A document's outcome under every order is determined by the bitmask of filters it fails. Each mask
is mapped to a packed integer with one field per measure, order and step. Summing these integers
updates all counters at once, so the corpus is scanned once rather than once per order.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from shoptrail.llm.words import WORDS_SQL
from shoptrail.operators.columns import with_computed
from shoptrail.sources.scratch import materialize

# Seven filters would produce 35,280 rows per group.
MAX_FILTERS = 6

_FIELD_DTYPE = np.dtype("<i8")


class PackedCounters:
    """Packs counters into one integer as 64-bit fields, laid out by measure, order and step.

    The low bits of a mask flag the filters a document fails, and the higher bits flag its tags.
    """

    def __init__(self, filters: Sequence[str], tags: Sequence[str]):
        self._orders = np.array(list(permutations(range(len(filters)))))
        self._tag_bits = range(len(filters), len(filters) + len(tags))
        separator = "" if all(len(name) == 1 for name in filters) else ">"
        names = [separator.join(order) for order in permutations(filters)]
        self.order_names = [name for name in names for _ in filters]
        self.steps = [step for _ in names for step in range(1, len(filters) + 1)]
        tag_measures = (f"{tag}_lost" for tag in tags)
        self.measures = [
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *tag_measures,
            "shapley",
        ]

    def pack(self, mask: int) -> int:
        """Return the packed counter increments for one document with this mask."""
        num_filters = self._orders.shape[1]
        failed_filters = (mask >> np.arange(num_filters) & 1).astype(bool)
        failed_steps = failed_filters[self._orders]
        cumulative_failures = failed_steps.cumsum(axis=1)
        removed = failed_steps & (cumulative_failures == 1)
        fields = [
            cumulative_failures == 0,
            removed,
            failed_steps & ~removed,
            failed_steps & (failed_filters.sum() == 1),
            *(removed & bool(mask >> bit & 1) for bit in self._tag_bits),
            np.bincount(self._orders[removed], minlength=num_filters)[self._orders],
        ]
        return int.from_bytes(np.array(fields, _FIELD_DTYPE).tobytes(), "little")

    def unpack(self, total: int, num_documents: int) -> np.ndarray:
        """Unpack a sum over ``num_documents`` documents into an array with one row per measure.

        Each document increments a field by at most the number of orders. That bound is used to
        check that no field has overflowed into the next.
        """
        if num_documents * len(self._orders) > np.iinfo(_FIELD_DTYPE).max:
            raise OverflowError(
                f"the counts of {num_documents} documents do not fit 64 bits"
            )
        shape = len(self.measures), self._orders.size
        buffer = total.to_bytes(math.prod(shape) * _FIELD_DTYPE.itemsize, "little")
        return np.frombuffer(buffer, _FIELD_DTYPE).reshape(shape)


def audit_filters(
    documents: DataFrame,
    failures: Mapping[str, Column],
    group_col: Column | str,
    tags: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return counts per group (``part``), ``filter_order`` and 1-based ``step``, including zeros.

    Counts the group's documents that are ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter but were already removed) and ``unique_fails`` (fail only its
    filter). ``shapley`` is the total that the step's filter removes across all orders; dividing it
    by the number of orders gives the filter's Shapley value.

    Null conditions are treated as false, and null group keys as the empty string. Duplicate rows
    are counted. Empty input produces empty output, and unreferenced columns are ignored.

    Args:
        failures: Maps each filter name to its failure condition. ``filter_order`` concatenates the
            names, separated by ``>`` unless all are single characters.
        tags: Document categories to track. ``<tag>_lost`` counts those removed at each step.
    """
    if not 1 <= len(failures) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    tags = tags or {}
    counters = PackedCounters(list(failures), list(tags))
    schema = StructType.fromDDL("part string, filter_order string, step int")
    for measure in counters.measures:
        schema.add(measure, LongType())
    arrow_schema = to_arrow_schema(schema)

    def aggregate_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = cache(counters.pack)
        orders = pa.array(counters.order_names)
        steps = pa.array(counters.steps, pa.int32())
        for row in (row for batch in batches for row in batch.to_pylist()):
            total = sum(
                pack(entry["mask"]) * entry["count"] for entry in row["tallies"]
            )
            fields = counters.unpack(
                total, sum(entry["count"] for entry in row["tallies"])
            )
            columns = [pa.repeat(row["part"], len(steps)), orders, steps, *fields]
            yield pa.record_batch(columns, schema=arrow_schema)

    conditions = enumerate([*failures.values(), *tags.values()])
    mask = sum(when(condition, 1 << bit).otherwise(0) for bit, condition in conditions)
    group_key = coalesce(
        (col(group_col) if isinstance(group_col, str) else group_col).cast("string"),
        lit(""),
    )
    # Map-side aggregation reduces even a large group to one count per mask before the shuffle.
    return (
        documents.select(group_key.alias("part"), mask.alias("mask"))
        .groupBy("part", "mask")
        .count()
        .groupBy("part")
        .agg(expr("collect_list(struct(mask, count)) AS tallies"))
        .mapInArrow(aggregate_counts, schema)
    )


def standard_failures(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and failure flags for five standard filters on the full text.

    ``short``: under 50 words, split on ASCII whitespace. ``repetitive``: under 65% of the words
    are distinct. ``shouting``: over 5% of the code points are A-Z. ``symbols``: contains any
    of ``#$%&*|``. ``duplicate``: a row with a smaller id has the same text, compared by SHA-256.

    Null text is treated as empty, and a ratio exactly at its threshold passes. Rows tied for a
    text's minimum id are not duplicates, and null ids are excluded from duplicate detection.
    """
    texts_df = documents.selectExpr("doc_id", "source", "coalesce(text, '') AS text")
    flags_df = materialize(
        with_computed(texts_df, words=expr(WORDS_SQL)).selectExpr(
            "doc_id",
            "source",
            "size(words) < 50 AS short",
            "100L * size(array_distinct(words)) < 65L * size(words) AS repetitive",
            "100L * regexp_count(text, '[A-Z]') > 5L * length(text) AS shouting",
            "text RLIKE '[#$%&*|]' AS symbols",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    # Include doc_id in the join key to avoid skew from heavily duplicated texts.
    with_id_df = flags_df.where("doc_id IS NOT NULL")
    min_ids_df = with_id_df.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return (
        with_id_df.join(
            min_ids_df.withColumn("duplicate", lit(False)), ["doc_id", "digest"], "left"
        )
        .fillna({"duplicate": True})
        .unionByName(
            flags_df.where("doc_id IS NULL").withColumn("duplicate", lit(False))
        )
        .drop("digest")
    )


def audit_standard_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Run ``audit_filters`` per source, using ``standard_failures`` as filters A to E.

    ``good_lost`` and ``toxic_lost`` count documents with ``quality`` or ``toxic`` equal to 1 in any
    of their ``labels``. Labels with no matching document are ignored.
    """
    tags_df = labels.groupBy("doc_id").agg(
        expr("bool_or(quality = 1) AS good"), expr("bool_or(toxic = 1) AS toxic")
    )
    filters = ("short", "repetitive", "shouting", "symbols", "duplicate")
    return audit_filters(
        standard_failures(documents).join(tags_df, "doc_id", "left"),
        dict(zip("ABCDE", map(col, filters), strict=True)),
        "source",
        {tag: col(tag) for tag in ("good", "toxic")},
    )
