"""Item co-occurrence within groups, such as products in baskets, sessions or audiences.

Pair generation is quadratic in the group size, and one crawler session can contain the whole
catalogue. Both searches here are exact, yet avoid enumerating all pairs of a wide (large) group.
``find_overlapping_pairs`` pairs only the items that also occur in enough other wide groups, and
``top_cooccurring_items`` compares distinct sets of wide groups rather than individual items.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)

from shoptrail.operators.ordered import top_per_key
from shoptrail.operators.skew import skew_join
from shoptrail.sources.scratch import materialize

# Maximum number of items paired within one row, which bounds the pairs generated per membership.
NARROW_GROUP = 256
# Number of items per side of one block matrix multiplication.
BLOCK_ITEMS = 2048
# Number of a single item's groups that are looked up in one task.
_LOOKUPS_PER_SHARD = 100_000


def memberships(rows: DataFrame, group_keys: Sequence[str], item: str) -> DataFrame:
    """Return the distinct items of each group as ``item``, ``group_no`` and ``group_size``."""
    group_items = materialize(
        rows.select(*group_keys, col(item).alias("item")).distinct()
    )
    groups = materialize(
        group_items.groupBy(*group_keys)
        .agg(F.count("*").alias("group_size"))
        .withColumn("group_no", monotonically_increasing_id())
    )
    with_group_ids = skew_join(group_items, groups, group_keys, "group_size")
    return materialize(with_group_ids.select("item", "group_no", "group_size"))


def find_overlapping_pairs(
    members: DataFrame, min_groups: int, least_shared: str, enough: str
) -> DataFrame:
    """Find all item pairs that share enough groups, using prefix filtering (Bayardo et al., 2007).

    A pair that shares n groups must share one outside the n - 1 largest of either item. Those
    largest groups (the suffix) are excluded from candidate generation. They are checked only for
    candidates from the smaller groups (the prefix) that can still meet the threshold.

    Args:
        members: The result of ``memberships``.
        min_groups: Items that occur in fewer groups are excluded.
        least_shared: SQL expression for an item's minimum overlap, given its ``groups`` count.
        enough: SQL predicate on ``shared``, ``groups_a`` and ``groups_b`` that a pair must satisfy.
            It must be monotonic: once true, it stays true for any greater ``shared``.

    Returns:
        Pairs ``item_a`` < ``item_b`` with the counts ``groups_a``, ``groups_b`` and ``shared``.
    """
    cutoffs = materialize(
        _group_size_cutoffs(members, least_shared).where(col("groups") >= min_groups)
    )
    with_cutoffs = materialize(skew_join(members, cutoffs, ["item"], "groups"))
    pair_cols = ["item_a", "item_b", "groups_a", "groups_b"]
    # Count shared groups up to the lower of the two cutoffs; that item's suffix is verified below.
    candidates = (
        _pairs_in_tiles(
            with_cutoffs.where("group_size <= cut"),
            ["item", "groups", "cut", "held_back"],
        )
        .selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "a.groups AS groups_a",
            "b.groups AS groups_b",
            "a.cut <= b.cut AS check_a",
            "if(a.cut <= b.cut, a.held_back, b.held_back) AS held_back",
        )
        # Size filter: prune pairs that fail even if the rarer item shares all of its groups.
        .withColumn("shared", least("groups_a", "groups_b"))
        .where(enough)
        .groupBy(*pair_cols, "check_a", "held_back")
        .agg(F.count("*").alias("counted"))
        .withColumn("shared", expr("counted + held_back"))
        .where(enough)
    )
    num_shards = f"held_back div {_LOOKUPS_PER_SHARD} + 1"
    suffix_groups = with_cutoffs.where("group_size > cut").selectExpr(
        "item AS checked", f"pmod(hash(group_no), {num_shards}) AS shard", "group_no"
    )
    membership_lookup = with_cutoffs.selectExpr("item AS other", "group_no", "1 AS hit")
    return (
        candidates.selectExpr(
            *pair_cols,
            "counted",
            "if(check_a, item_a, item_b) AS checked",
            "if(check_a, item_b, item_a) AS other",
            f"explode(sequence(0, {num_shards} - 1)) AS shard",
        )
        .join(suffix_groups, ["checked", "shard"], "left")
        .join(membership_lookup, ["other", "group_no"], "left")
        .groupBy(*pair_cols)
        .agg(expr("max(counted) + count(hit) AS shared"))
        .where(enough)
    )


def _group_size_cutoffs(members: DataFrame, least_shared: str) -> DataFrame:
    """Return each item's ``groups`` count, size cutoff ``cut`` and count above it ``held_back``."""
    # Each window partition has one row per distinct group size: at most sqrt(2 * memberships).
    size_counts = (
        members.groupBy("item", "group_size")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY item ORDER BY group_size DESC) - count AS larger",
            "sum(count) OVER (PARTITION BY item) AS groups",
        )
    )
    return (
        size_counts.where(f"larger < {least_shared}")
        .groupBy("item", "groups")
        .agg(expr("min(group_size) AS cut"), expr("max(larger) AS held_back"))
    )


def _pairs_in_tiles(members: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Pair each group's members as structs ``a`` and ``b``, tiling large groups across tasks."""
    chunks = (
        members.withColumn("chunks", expr(f"(group_size - 1) div {NARROW_GROUP} + 1"))
        .groupBy("group_no", "chunks", expr("pmod(hash(item), chunks) AS chunk"))
        .agg(collect_list(struct(*fields)).alias("members"))
        .selectExpr("*", "explode(sequence(0, chunks - 1)) AS partner")
    )
    row_chunks = chunks.where("chunk <= partner").selectExpr(
        "group_no", "chunk AS i", "partner AS j", "members AS rows"
    )
    column_chunks = chunks.where("partner <= chunk").selectExpr(
        "group_no", "partner AS i", "chunk AS j", "members AS columns"
    )
    return (
        row_chunks.join(column_chunks, ["group_no", "i", "j"])
        .selectExpr("i < j AS apart", "explode(rows) AS x", "columns")
        .selectExpr("apart", "x", "explode(columns) AS y")
        .where("apart OR x.item < y.item")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )


def top_cooccurring_items(
    members: DataFrame,
    count: int,
    narrow_limit: int = NARROW_GROUP,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each item's top ``count`` co-occurring items, breaking ties by smallest item ID.

    Groups of up to ``narrow_limit`` items are paired directly. Items that occur in the same set of
    wider groups share a signature (``kind``), and signatures are compared by block matrix
    multiplication. A few crawlers produce only a few signatures, however many items they visit.

    Returns:
        ``item``, ``other``, ``rank``, ``shared``, and both items' ``groups`` and ``other_groups``.
    """
    item_counts = materialize(members.groupBy("item").agg(F.count("*").alias("groups")))
    overlaps = _count_narrow_cooccurrences(
        members.where(col("group_size").between(2, narrow_limit))
    )
    wide_members = members.where(col("group_size") > narrow_limit)
    if not wide_members.isEmpty():
        lower_bounds = _with_wide_groups(
            materialize(overlaps), wide_members, count, block_items
        )
        overlaps = lower_bounds.groupBy("item", "other").agg(
            F.max("shared").alias("shared")
        )
    top_k = materialize(
        top_per_key(overlaps, ["item"], [desc("shared"), "other"], count, "rank")
    )
    joined = skew_join(
        top_k, item_counts.toDF("other", "other_groups"), ["other"], "other_groups"
    )
    return joined.join(item_counts, "item")


def _count_narrow_cooccurrences(members: DataFrame) -> DataFrame:
    pairs = (
        members.groupBy("group_no")
        .agg(collect_list("item").alias("items"))
        .selectExpr("explode(items) AS a", "items")
        .selectExpr("a", "explode(items) AS b")
        .where("a < b")
    )
    counts = pairs.groupBy("a", "b").count()
    return counts.selectExpr("stack(2, a, b, b, a) AS (item, other)", "count AS shared")


def _with_wide_groups(
    narrow_pairs: DataFrame, wide_members: DataFrame, count: int, block_items: int
) -> DataFrame:
    """Return lower bounds on ``shared`` whose maximum is exact for each item's top matches.

    A top match either shares a narrow group, and so is in ``narrow_pairs``, or ranks among the top
    on wide groups alone. Only the few smallest item IDs of each signature can do the latter.
    """
    checksums = "bit_xor(xxhash64(group_no)), bit_xor(xxhash64(group_no, 1))"
    signatures = materialize(
        wide_members.groupBy("item").agg(
            expr(f"concat_ws(':', {checksums}) AS kind"), expr("count(*) AS groups")
        )
    )
    smallest_items = top_per_key(signatures, ["kind"], ["item"], count + 1, "position")
    candidates = materialize(
        wide_members.select("item", "group_no").join(smallest_items, "item")
    )
    representatives = candidates.where("position = 1")

    pair_cols = ["kind", "other_kind"]
    with_signatures = narrow_pairs.join(signatures.select("item", "kind"), "item").join(
        signatures.selectExpr("item AS other", "kind AS other_kind"), "other"
    )
    overlaps = (
        with_signatures.select(*pair_cols)
        .distinct()
        .join(representatives.select("kind", "group_no"), "kind")
        .join(
            representatives.selectExpr("kind AS other_kind", "group_no"),
            ["other_kind", "group_no"],
        )
        .groupBy(*pair_cols)
        .count()
    )
    totals = with_signatures.join(materialize(overlaps), pair_cols).selectExpr(
        "item", "other", "shared + count"
    )

    # An item in a single wide group shares at most that one, so the fallback candidates cover it.
    rows = representatives.where("groups > 1").selectExpr("kind AS item", "group_no")
    columns = candidates.where("groups > 1").select("item", "group_no")
    block_top_k = _best_per_block(rows, columns, count + 1, block_items).toDF(
        "kind", "other", "shared"
    )
    top_k = top_per_key(
        block_top_k, ["kind"], [desc("shared"), "other"], count + 1, "position"
    )
    wide_pairs = signatures.join(materialize(top_k), "kind").where("item <> other")
    return (
        narrow_pairs.union(totals)
        .union(_fallback_candidates(wide_members, count))
        .union(wide_pairs.select(*narrow_pairs.columns))
    )


def _fallback_candidates(members: DataFrame, count: int) -> DataFrame:
    """Pair each item with the smallest item IDs in its groups, which win ties at ``shared = 1``."""
    smallest_items = (
        top_per_key(members, ["group_no"], ["item"], count + 1, "position")
        .groupBy("group_no")
        .agg(collect_list("item").alias("others"), F.max("group_size").alias("size"))
    )
    return (
        skew_join(members, materialize(smallest_items), ["group_no"], "size")
        .selectExpr("item", "explode(others) AS other", "1L AS shared")
        .where("item <> other")
    )


def _best_per_block(
    rows: DataFrame, columns: DataFrame, count: int, block_items: int
) -> DataFrame:
    """Return the top ``count`` matches for each item in ``rows``, per block of ``columns``."""

    def assign_blocks(members: DataFrame, block_col: str) -> DataFrame:
        num_blocks = max(
            1, math.ceil(members.select("item").distinct().count() / block_items)
        )
        return members.withColumn(block_col, pmod(F.hash("item"), lit(num_blocks)))

    # Replicate a membership only to the tiles whose other side contains the same group.
    left = assign_blocks(rows, "i")
    right = assign_blocks(columns, "j")
    rows = left.join(right.select("group_no", "j").distinct(), "group_no")
    columns = right.join(left.select("group_no", "i").distinct(), "group_no")
    # Materialize both sides because Spark cannot cogroup two DataFrames with shared lineage.
    rows = materialize(rows)
    columns = materialize(
        columns.selectExpr("i", "j", "item AS other", "group_no AS other_group_no")
    )
    tiles = rows.groupBy("i", "j").cogroup(columns.groupBy("i", "j"))
    return tiles.applyInPandas(
        _tile_multiplier(count, block_items), "item string, other string, shared long"
    )


def _tile_multiplier(count: int, batch_size: int) -> Callable[..., pd.DataFrame]:
    """Build the per-tile UDF as a closure so that executors need not import this module."""

    def build_incidence(
        item: np.ndarray, group: np.ndarray, num_items: int, batch: range
    ) -> np.ndarray:
        mask = (batch.start <= group) & (group < batch.stop)
        matrix = np.zeros((num_items, len(batch)), np.float32)
        matrix[item[mask], group[mask] - batch.start] = 1
        return matrix

    def find_top_matches(rows: pd.DataFrame, columns: pd.DataFrame) -> pd.DataFrame:
        row_item, items = pd.factorize(rows["item"])
        column_item, others = pd.factorize(columns["other"], sort=True)
        row_group, groups = pd.factorize(rows["group_no"])
        column_group = groups.get_indexer(columns["other_group_no"])

        overlaps = np.zeros((len(items), len(others)), np.int32)
        for start in range(0, len(groups), batch_size):
            batch = range(start, min(start + batch_size, len(groups)))
            left = build_incidence(row_item, row_group, len(items), batch)
            right = build_incidence(column_item, column_group, len(others), batch)
            np.add(overlaps, left @ right.T, out=overlaps, casting="unsafe")

        k = min(count, len(others))
        # Rank by overlap descending; ties go to the lower column index, i.e. the smaller item ID.
        tie_break = np.arange(len(others)) / len(others)
        j = np.concatenate(
            [np.argpartition(tie_break - row, k - 1)[:k] for row in overlaps]
        )
        i = np.repeat(np.arange(len(items)), k)
        top_k = pd.DataFrame(
            {"item": items[i], "other": others[j], "shared": overlaps[i, j]}
        )
        return top_k[top_k["shared"] > 0].astype({"shared": "int64"})

    return find_top_matches
