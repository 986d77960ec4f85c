"""Near-duplicate detection by a chosen-path similarity join (Christiani, Pagh, Sivertsen, 2018).

Each tree starts with all documents at the root. A node picks one or two MinHash functions and
routes each document to one child per function, keyed by its MinHash value. The probability that
two similar documents share a node decays slowly with depth, while dissimilar ones separate quickly.
Small nodes are compared exhaustively, and the number of trees is derived from the target recall.

Only connected components are needed, not every edge. Identical shingle sets are deduplicated first,
then each document is compared with its most frequent node leader, and after that only documents in
different components are compared. A million duplicates therefore cost about a million comparisons.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    first,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from shoptrail.llm.columns import unique_column_names, with_computed
from shoptrail.llm.components import EDGES_PER_TASK, smallest_reachable
from shoptrail.llm.shingles import (
    NUM_MINHASHES,
    SKETCH_SCHEMA,
    ParityBitmaps,
    are_similar,
    shingle_sets,
    sketch,
)
from shoptrail.llm.words import combine_hashes, expand_counts, mix64
from shoptrail.operators.columns import quoted
from shoptrail.operators.skew import skew_join
from shoptrail.sources.scratch import materialize, materialize_result, release

# Grow the candidate limit quickly: each extra pass shuffles the texts, and few documents remain.
_MORE_PARTNERS = 128
_DOCUMENTS_AT_ONCE = 1000
# Limits the bitmap bytes read by one vectorised comparison.
_SHINGLES_AT_ONCE = 1 << 23
# Documents in more pairs than this are salted across tasks, with the text replicated per salt.
_PAIRS_PER_COPY = 256
# Limits the broadcast of these hot keys. Any other document has a tiny share of all pairs.
_BUSY_DOCUMENTS = 200_000


@dataclass(frozen=True)
class SimilarityJoinConfig:
    """Configuration for the similarity join.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Jaccard similarity threshold for a match, as a percentage.
        recall: Minimum probability of finding a pair that is at the threshold and in the deepest
            nodes. Nearly all pairs are in shallower nodes, where recall is much higher.
        levels: Tree depths at which node sizes are checked. The last is the maximum depth.
        node_size: Split a node if more documents than this are outside its largest component.
        block_size: Approximate documents per block. A task compares two blocks of a node at a time.
        partners: Candidates per document to verify in the first pass. Any others are verified
            later, unless they are in the same component by then.
        links_per_task: Limit on the number of edges that one task merges in memory.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.999
    levels: tuple[int, ...] = (4, 7, 10)
    node_size: int = 4096
    block_size: int = 512
    partners: int = 32
    links_per_task: int = EDGES_PER_TASK

    def __post_init__(self):
        if not (
            50 <= self.percent <= 100 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "percent must be 50 to 100, recall below 1 and a shingle not empty"
            )

    @property
    def fork_chance(self) -> float:
        """Probability of using two hashes, so a threshold pair shares one child on average."""
        return 100 / self.percent - 1

    def miss_chance(self, num_trees: int, depth: int) -> float:
        """Return the probability that a threshold pair shares no node at ``depth`` in any tree."""
        similarity = self.percent / 100
        matches = np.arange(NUM_MINHASHES + 1)
        coeffs = np.array(
            [math.comb(NUM_MINHASHES, m) for m in range(NUM_MINHASHES + 1)], float
        )
        match_pmf = (
            coeffs * similarity**matches * (1 - similarity) ** (NUM_MINHASHES - matches)
        )
        miss_prob = np.zeros(len(matches))
        for _ in range(depth):
            branch_miss_prob = 1 - matches / NUM_MINHASHES * (1 - miss_prob)
            miss_prob = branch_miss_prob * (
                1 - self.fork_chance * (1 - branch_miss_prob)
            )
        return float(match_pmf @ miss_prob**num_trees)

    @property
    def trees(self) -> int:
        """Minimum number of trees needed to reach the target recall."""
        num_trees = 1
        while self.miss_chance(num_trees, self.levels[-1]) > 1 - self.recall:
            num_trees += 1
        return num_trees

    def descend(
        self, signatures: np.ndarray, doc_idx: np.ndarray, nodes: np.ndarray, steps: int
    ) -> tuple:
        """Route (document, node) pairs down ``steps`` levels; ``doc_idx`` indexes ``signatures``."""
        for _ in range(steps):
            forks = (mix64(nodes) >> np.uint64(11)) / 2.0**53 < self.fork_chance
            parents, branches = expand_counts(1 + forks)
            doc_idx = doc_idx[parents]
            seeds = combine_hashes(nodes[parents], branches.astype(np.uint64))
            nodes = combine_hashes(
                seeds, signatures[doc_idx, seeds % np.uint64(NUM_MINHASHES)]
            )
        return doc_idx, nodes


def near_duplicate_groups(
    documents: DataFrame, join: SimilarityJoinConfig = SimilarityJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` per row.

    Documents match if their shingle sets meet the similarity threshold; every match is verified on
    the full sets. ``component_id`` is the smallest id in the connected component, and that document
    is kept.

    Rows with null or empty text or a null id match nothing and are kept. Duplicate rows get the
    same result. If different texts share an id, the components labelled with that id are merged.
    Ids must be integers, and other columns are ignored. The result does not depend on row order or
    partitioning.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")

    def sketch_batch(batch: pa.Array) -> zip:
        return zip(*map(sketch, shingle_sets(batch, join.shingle_words)), strict=True)

    sketched = with_computed(texts, ["text"], SKETCH_SCHEMA, lambda: sketch_batch)
    sketches = materialize(
        sketched.withColumn("text_hash", xxhash64("text")).drop("text")
    )
    is_comparable = expr("doc_id IS NOT NULL AND n_shingles > 0")
    sets = materialize(
        sketches.filter(is_comparable)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("id"),
            count("*").alias("copies"),
            *(first(c).alias(c) for c in ("n_shingles", "minhashes", "parity")),
        )
    )
    groups = _cluster_similar_sets(sets, texts.toDF("id", "text"), join)
    labelled_sets = _with_component(sets.select("digest", "id", "copies"), groups)
    return (
        skew_join(
            sketches.filter(is_comparable),
            materialize(labelled_sets),
            ["digest"],
            "copies",
        )
        .unionByName(sketches.filter(~is_comparable), allowMissingColumns=True)
        .withColumn("component_id", coalesce("component", "doc_id"))
        .selectExpr(
            "doc_id",
            "n_shingles",
            "component_id",
            "doc_id <=> component_id AS kept",
            "text_hash",
        )
    )


def drop_near_duplicates(
    documents: DataFrame, join: SimilarityJoinConfig = SimilarityJoinConfig()
) -> DataFrame:
    """Return the documents kept by ``near_duplicate_groups``, with their original columns.

    Rows with the same id and text are deduplicated.
    """
    (hash_col,) = unique_column_names(documents, "text_hash")
    join_keys = ["doc_id", hash_col]
    duplicates = (
        near_duplicate_groups(documents, join)
        .filter("NOT kept")
        .select("doc_id", "text_hash")
    )
    return (
        documents.withColumn(hash_col, xxhash64("text"))
        .join(duplicates.toDF(*join_keys).hint("shuffle_hash"), join_keys, "left_anti")
        .dropDuplicates(join_keys)
        .select(*map(quoted, documents.columns))
    )


def _cluster_similar_sets(
    sets: DataFrame, texts: DataFrame, join: SimilarityJoinConfig
) -> DataFrame:
    """Return ``id`` and ``component`` for each distinct shingle set that matches another."""
    roots = sequence(lit(1).cast("long"), lit(join.trees))
    members = _shared_nodes(sets.select("id", "minhashes", roots), join, join.levels[0])
    leader_pairs = materialize(_pair_with_top_leader(members))
    edges = materialize_result(_verify_pairs, leader_pairs, texts, join)
    groups = smallest_reachable(edges, join.links_per_task)

    tiles = materialize_result(_build_tiles, members, sets, groups, join)
    release(members, leader_pairs)
    top_k = join.partners
    while True:
        candidates = materialize(
            _find_candidate_pairs(tiles, sets, groups, join.percent, top_k)
        )
        num_candidates, max_rank = candidates.selectExpr(
            "count(*)", "max(place)"
        ).first()
        if not num_candidates:
            return groups
        verified = materialize_result(
            _verify_pairs, candidates.select("a", "b"), texts, join
        )
        if not verified.isEmpty():
            edges = edges.union(verified)
            release(groups)
            groups = smallest_reachable(edges, join.links_per_task)
        if max_rank <= top_k:
            return groups
        pending_ids = candidates.filter(col("place") > top_k).selectExpr("a AS id")
        pending_tiles = tiles.filter("NOT inside").join(pending_ids, "id", "left_semi")
        previous_tiles = tiles
        tiles = materialize(tiles.join(pending_tiles, "tile", "left_semi"))
        release(previous_tiles, candidates)
        top_k *= _MORE_PARTNERS


def _with_component(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(groups, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _shared_nodes(
    frontier: DataFrame, join: SimilarityJoinConfig, steps: int
) -> DataFrame:
    """Route documents down ``steps`` levels and return ``node``, ``id`` and ``leader``.

    Each ``frontier`` row holds an id, a MinHash signature and a list of starting nodes. A node's
    leader is its smallest id. Nodes with a single document are dropped.
    """

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _DOCUMENTS_AT_ONCE):
                ids, minhashes, nodes = batch.slice(offset, _DOCUMENTS_AT_ONCE).columns
                signatures = np.frombuffer(b"".join(minhashes.to_pylist()), np.uint16)
                doc_idx, node_ids = join.descend(
                    signatures.reshape(-1, NUM_MINHASHES),
                    pc.list_parent_indices(nodes).to_numpy(),
                    pc.list_flatten(nodes).to_numpy().view(np.uint64),
                    steps,
                )
                yield pa.record_batch(
                    [node_ids.view(np.int64), ids.take(doc_idx)], ["node", "id"]
                )

    assignments = frontier.mapInArrow(traverse, "node long, id long")
    leaders = (
        assignments.groupBy("node")
        .agg(F.min("id").alias("leader"), F.max("id").alias("last"))
        .filter("leader < last")
        .drop("last")
    )
    # Materialize first so that the join can split a skewed node across tasks.
    leaders = materialize(leaders)
    members = materialize(assignments.join(leaders.hint("shuffle_hash"), "node"))
    release(leaders)
    return members


def _pair_with_top_leader(members: DataFrame) -> DataFrame:
    """Pair each document with the other document that leads most of its nodes (at least three)."""
    return (
        members.filter("id <> leader")
        .groupBy("id", "leader")
        .count()
        .filter("count >= 3")
        .groupBy(col("id").alias("a"))
        .agg(expr("min(struct(-count, leader)).leader AS b"))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, join: SimilarityJoinConfig
) -> DataFrame:
    """Filter materialized pairs ``a``, ``b`` by the exact similarity of their shingle sets."""

    def compare_texts(a_texts: pa.Array, b_texts: pa.Array) -> list[list[bool]]:
        sets = (
            shingle_sets(column, join.shingle_words) for column in (a_texts, b_texts)
        )
        return [[are_similar(*pair, join.percent) for pair in zip(*sets, strict=True)]]

    pair_counts = pairs.selectExpr("explode(array(a, b)) AS id").groupBy("id").count()
    skewed_ids = pair_counts.filter(col("count") > _PAIRS_PER_COPY).orderBy(
        desc("count"), "id"
    )
    hot_keys = materialize(skewed_ids.limit(_BUSY_DOCUMENTS))
    num_salts = f"(nvl(count, 0) div {_PAIRS_PER_COPY} + 1)"
    salted = texts.join(broadcast(hot_keys), "id", "left").selectExpr(
        "id", f"explode(sequence(0, {num_salts} - 1))", "text"
    )
    for side, other_side in ("ab", "ba"):
        with_counts = pairs.join(broadcast(hot_keys.toDF(side, "count")), side, "left")
        salt = f"nvl(pmod(xxhash64({other_side}), {num_salts}), 0) AS {side}_salt"
        pairs = with_counts.selectExpr(*pairs.columns, salt)
    joined = pairs.hint("shuffle_hash")
    for side in "ba":
        joined = joined.join(
            salted.toDF(side, f"{side}_salt", f"{side}_text"), [side, f"{side}_salt"]
        )
    compared = with_computed(
        joined, ["a_text", "b_text"], "similar boolean", lambda: compare_texts
    )
    return compared.filter("similar").select("a", "b")


def _build_tiles(
    members: DataFrame, sets: DataFrame, groups: DataFrame, join: SimilarityJoinConfig
) -> DataFrame:
    """Split leaves into bounded-size tiles that cover every cross-component pair in each leaf.

    Returns ``tile``, ``id`` and ``inside``, which flags members of the leaf's largest component.
    """
    leaves = []
    for depth, next_depth in zip(join.levels, [*join.levels[1:], None], strict=True):
        unresolved = materialize(
            _multi_group_nodes(_with_component(members.select("node", "id"), groups))
        )
        oversized = unresolved.filter(col("outsiders") > join.node_size)
        if next_depth is None or oversized.isEmpty():
            leaves.append(unresolved)
            break
        leaves.append(unresolved.filter(col("outsiders") <= join.node_size))
        nodes = oversized.groupBy("id").agg(collect_list("node").alias("nodes"))
        frontier = sets.join(nodes, "id").select("id", "minhashes", "nodes")
        members = _shared_nodes(frontier, join, next_depth - depth)

    # Documents outside the largest component are hashed to the first blocks, and those inside it to
    # the rest. A tile is a pair of blocks, at least one of which is outside that component.
    outside_blocks, inside_blocks = (
        f"ceil({n} / {join.block_size})" for n in ("outsiders", "insiders")
    )
    row_hash = "xxhash64(node, id)"
    return (
        _merge_leaves(reduce(DataFrame.union, leaves))
        .selectExpr(
            "node",
            "id",
            "inside",
            f"if(inside, {outside_blocks} + pmod({row_hash}, {inside_blocks}), pmod({row_hash}, {outside_blocks})) AS block",
            f"explode(sequence(0, {outside_blocks} + if(inside, 0, {inside_blocks}) - 1)) AS other",
        )
        .filter("block <> other")
        .withColumn(
            "tile", expr("xxhash64(node, least(block, other), greatest(block, other))")
        )
        .select("tile", "id", "inside")
    )


def _merge_leaves(leaves: DataFrame) -> DataFrame:
    """Merge leaves that have the same largest component when doing so saves comparisons.

    A large component and the documents similar to it co-occur in nearly every tree.
    """
    members = materialize(
        leaves.groupBy("largest", "id", "inside").agg(
            expr("sum(double(outsiders)) AS pairs")
        )
    )
    mergeable = materialize(
        members.groupBy("largest")
        .agg(
            expr("count_if(inside) AS insiders"),
            expr("count_if(NOT inside) AS outsiders"),
            expr("sum(pairs) AS pairs_apart"),
        )
        .filter("double(outsiders) * (insiders + outsiders) < pairs_apart")
    )
    merged = members.join(mergeable, "largest").withColumn("node", xxhash64("largest"))
    unmerged = leaves.join(mergeable, "largest", "left_anti")
    return unmerged.union(merged.select(*unmerged.columns))


def _multi_group_nodes(members: DataFrame) -> DataFrame:
    """Return members of multi-component nodes, with counts in and outside the largest component."""
    node_stats = materialize(
        members.groupBy("node", "component")
        .count()
        .groupBy("node")
        .agg(expr("max(struct(count, component)) AS top"), expr("sum(count) AS size"))
        .filter("top.count < size")
    )
    return members.join(node_stats.hint("shuffle_hash"), "node").selectExpr(
        "node",
        "id",
        "top.component AS largest",
        "component = top.component AS inside",
        "top.count AS insiders",
        "size - top.count AS outsiders",
    )


def _find_candidate_pairs(
    tiles: DataFrame, sets: DataFrame, groups: DataFrame, percent: int, partners: int
) -> DataFrame:
    """Return cross-component pairs ``a``, ``b`` that pass the bitmap filter.

    ``a`` is outside a leaf's largest component, so one edge resolves all its pairs with that
    component. ``place`` ranks the candidates of ``a`` by estimated distance. A rank of
    ``partners + 1`` indicates that more candidates exist than the limit allows.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_pairs_in_tiles(batch[0], percent, partners + 1)

    sketches = _with_component(sets.select("id", "n_shingles", "parity"), groups)
    pairs = (
        tiles.join(sketches, "id")
        .groupBy("tile")
        .agg(
            expr(
                "collect_list(struct(id, component, n_shingles, inside, parity)) AS members"
            )
        )
        .select("members")
        .mapInArrow(compare_tiles, "a long, b long, distance double")
    )
    rank = row_number().over(Window.partitionBy("a").orderBy("distance", "b"))
    return (
        pairs.distinct().withColumn("place", rank).filter(col("place") <= partners + 1)
    )


def _top_pairs_in_tiles(
    tiles: pa.Array, percent: int, top_k: int
) -> Iterator[pa.RecordBatch]:
    """Filter each tile's pairs by size and bitmap, and yield the ``top_k`` closest per member."""
    *fields, parity = pc.list_flatten(tiles).flatten()
    ids, components, sizes, inside = (
        column.to_numpy(zero_copy_only=False) for column in fields
    )
    bitmaps = ParityBitmaps(parity.to_pylist())
    # Sort by tile and size so that each member's size-compatible candidates are contiguous.
    tile_keys = pc.list_parent_indices(tiles).to_numpy() << 32
    order = np.argsort(tile_keys + sizes)
    keys = (tile_keys + sizes)[order]
    starts = np.searchsorted(keys, (tile_keys - (-percent * sizes // 100))[order])
    counts = (
        np.searchsorted(keys, (tile_keys + 100 * sizes // percent)[order], "right")
        - starts
    )
    counts[inside[order]] = 0
    batch_ids = np.cumsum(counts * (sizes[order] + 64)) // _SHINGLES_AT_ONCE
    for batch in np.split(
        np.arange(len(order)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        member_idx, offsets = expand_counts(counts[batch])
        a = order[batch[member_idx]]
        b = order[starts[batch][member_idx] + offsets]
        should_compare = (inside[b] | (ids[a] > ids[b])) & (
            components[a] != components[b]
        )
        a, b = a[should_compare], b[should_compare]
        min_diffs = bitmaps.least_differences(a, b)
        total_size = sizes[a] + sizes[b]
        is_candidate = min_diffs * (100 + percent) <= total_size * (100 - percent)
        a = a[is_candidate]
        b = b[is_candidate]
        distances = (min_diffs / total_size)[is_candidate]
        ranked = np.lexsort((ids[b], distances, a))
        top_idx = ranked[
            np.arange(len(a)) - np.searchsorted(a[ranked], a[ranked]) < top_k
        ]
        if len(top_idx):
            yield pa.record_batch(
                [ids[a[top_idx]], ids[b[top_idx]], distances[top_idx]],
                ["a", "b", "distance"],
            )
