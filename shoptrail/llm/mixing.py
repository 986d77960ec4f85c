"""Mix sources to target weights by Poisson sampling documents with replacement."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    xxhash64,
)

from shoptrail.llm.columns import unique_column_names
from shoptrail.operators.skew import skew_join
from shoptrail.sources.scratch import materialize, create_local_df

# Above this many sources, only the rates of the largest sources are broadcast.
BROADCAST_SOURCES = 100_000
# Maximum number of copies generated from one row in a single explode.
_COPIES_PER_BLOCK = 1000

_SOURCE_KEY = "coalesce('=' || source, '')"


def source_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    budget: float = 1.0,
) -> DataFrame:
    """Compute ``documents``, ``bytes``, target ``weight`` and sampling ``rate`` per ``source``.

    Args:
        weights: Target share of bytes per source; need not be normalized. Unlisted sources get
            weight 0, and listed sources with no text are excluded from the normalization.
        temperature: If ``weights`` is omitted, a source's share is proportional to
            ``bytes ** (1 / temperature)``. 1 preserves the input mix; higher values flatten it.
        budget: Expected output size as a multiple of the input size.

    Documents with a null source are treated as one source. A source with no text has rate 0.
    """
    if temperature <= 0 or budget < 0 or any(w < 0 for w in (weights or {}).values()):
        raise ValueError(
            "temperature must be positive, and budget and weights not negative"
        )
    source_sizes = documents.groupBy("source").agg(
        count("*").alias("documents"),
        expr("coalesce(sum(octet_length(text)), 0) AS bytes"),
    )
    if weights is None:
        weighted = source_sizes.withColumn("wish", F.pow("bytes", 1 / temperature))
    else:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = create_local_df(
            documents.sparkSession, rows, "name string, wish double"
        )
        weighted = source_sizes.join(weights_df, expr("source <=> name"), "left").drop(
            "name"
        )
    weighted = materialize(
        weighted.withColumn("wish", expr("if(bytes > 0, nvl(wish, 0), 0)"))
    )
    total_bytes, total_weight = weighted.selectExpr("sum(bytes)", "sum(wish)").first()
    # Round so that floating-point summation order does not change a sampled count.
    weight = F.round(col("wish") / (total_weight or 1.0), 14)
    rate = weight * (budget * (total_bytes or 0)) / greatest("bytes", lit(1))
    return weighted.withColumns({"weight": weight, "rate": rate}).drop("wish")


def poisson_quantile(rate: float, probabilities: np.ndarray) -> np.ndarray:
    """Return the smallest count whose Poisson CDF exceeds each probability (inverse CDF)."""
    if rate <= 0:
        return np.zeros(len(probabilities), np.int64)
    # Truncate the tails, whose probability is below the resolution of a 53-bit uniform sample.
    half_width = 10 * math.sqrt(rate) + 20
    counts = np.arange(max(0, int(rate - half_width)), int(rate + half_width))
    log_mass = np.cumsum(math.log(rate) - np.log(np.maximum(counts, 1)))
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return counts[
        np.searchsorted(cumulative[:-1] / cumulative[-1], probabilities, "right")
    ]


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample and shuffle documents using the ``rates`` from ``source_rates``.

    Each document's copy count is Poisson-distributed with its source's rate as the mean, and may
    be 0. The count is derived from a hash of seed, id and text, so the output is deterministic
    across task retries and partitionings, and increasing a rate never removes copies.

    Adds a zero-based ``copy`` index and sorts by a new ``shuffle_key`` column. Null ids and texts
    are sampled normally. Duplicate rows get the same copy count and shuffle keys. Documents whose
    source is missing from ``rates`` are dropped.
    """
    temp_cols = unique_column_names(
        documents, "source", "documents", "rate", "draw", "copies", "block"
    )
    join_key, count_col, rate_col, hash_col, copies_col, block_col = temp_cols
    rate_lookup = rates.selectExpr(_SOURCE_KEY, "documents", "rate").toDF(
        join_key, count_col, rate_col
    )
    num_sources, max_rate = rates.selectExpr("count(*)", "max(rate)").first()
    keyed = documents.withColumn(join_key, expr(_SOURCE_KEY))
    if num_sources <= BROADCAST_SOURCES:
        with_rates = keyed.join(broadcast(rate_lookup), join_key)
    else:
        with_rates = skew_join(keyed, rate_lookup, [join_key], count_col)

    @arrow_udf("long")
    def draw_copies(rate_array: pa.Array, hashes: pa.Array) -> pa.Array:
        uniforms = (hashes.to_numpy().view(np.uint64) >> np.uint64(11)) / 2.0**53
        means = rate_array.to_numpy()
        order = np.argsort(means)
        counts = np.zeros(len(means), np.int64)
        for indices in np.split(order, np.flatnonzero(np.diff(means[order])) + 1):
            counts[indices] = poisson_quantile(
                means[indices].max(initial=0), uniforms[indices]
            )
        return pa.array(counts)

    # Emit block 0 even for zero copies: filtering on the count would evaluate the UDF twice.
    blocks = (
        with_rates.withColumn(hash_col, xxhash64(lit(seed), "doc_id", "text"))
        .withColumn(copies_col, draw_copies(rate_col, hash_col))
        .withColumn(
            block_col, expr(f"explode(sequence(0, {copies_col}, {_COPIES_PER_BLOCK}))")
        )
    )
    if (max_rate or 0) > _COPIES_PER_BLOCK:
        blocks = blocks.repartition(hash_col, block_col)
    last_copy = f"least({copies_col}, {block_col} + {_COPIES_PER_BLOCK}) - 1"
    copy_ids = expr(
        f"if({copies_col} > {block_col}, sequence({block_col}, {last_copy}), array())"
    )
    mixed = blocks.withColumn("copy", explode(copy_ids))
    return _sort_by_shuffle_key(
        mixed.withColumn("shuffle_key", xxhash64(hash_col, "copy")).drop(*temp_cols)
    )


def _sort_by_shuffle_key(df: DataFrame) -> DataFrame:
    """Sort by ``shuffle_key``, using equal-width range partitions since it is a uniform hash.

    ``orderBy`` would scan and resample all documents a second time just to estimate range bounds.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = expr(
        f"int((((shuffle_key >> 32) + (1L << 31)) * {num_partitions}) >> 32)"
    )
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
