"""Sharding by balanced label propagation (Ugander and Backstrom, 2013), using Spark built-ins.

Documents that share a link key are neighbours. They are initially assigned to shards in order of
their most frequent key. Each iteration then moves them to the shard with most of their neighbours,
provided it has spare capacity or other rows move out. Neighbours are counted per key and shard,
never enumerated as pairs. Documents without neighbours fill the remaining capacity.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    transform,
    xxhash64,
)

from shoptrail.llm.columns import unique_column_names
from shoptrail.llm.numbering import ROWS_PER_BUCKET, add_row_numbers
from shoptrail.sources.scratch import (
    materialize,
    materialize_result,
    release,
    create_local_df,
)

log = logging.getLogger(__name__)

# Bounds the quota table that is collected and broadcast, which has one entry per shard pair.
MAX_SHARDS = 1024

_MIN_BUCKETS = 1024


def equal_text_keys() -> Column:
    """Return link keys that connect documents with identical text. Null text gets no keys."""
    return expr("if(text IS NULL, array(), array(xxhash64(text)))")


def assign_shards(
    documents: DataFrame, shards: int, link_keys: Column | str, tolerance: float = 0.001
) -> DataFrame:
    """Assign each document a 0-based ``shard`` and a contiguous, 0-based ``slot`` within it.

    Shard row counts differ by at most one, and neighbours are mostly co-located. Slot order is
    random, including for duplicates. A group of neighbours larger than a shard is split, as are a
    few groups that do not fit in any shard's remaining capacity.

    Every input row gets a unique position, including duplicate rows and rows with a null ID. A
    null or empty key array means no neighbours. The result depends only on IDs and keys, except
    that rows with the same ID and keys may swap positions.

    Args:
        link_keys: Array of keys for each row. Two documents are linked if they share a key.
        tolerance: If an iteration reduces the edge cut by at most this fraction, fewer rows are
            sampled for the next one. Iteration stops when no sampled row can move.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    row_id_col, keys_col, hash_col = unique_column_names(
        documents, "row", "keys", "draw"
    )
    hashed_keys = array_distinct(
        transform(array_compact(link_keys), lambda k: xxhash64(k))
    )
    keyed_docs = materialize(
        documents.withColumn(keys_col, hashed_keys).withColumns(
            {
                row_id_col: monotonically_increasing_id(),
                hash_col: xxhash64("doc_id", keys_col),
            }
        )
    )
    nodes = keyed_docs.select(row_id_col, hash_col, keys_col).toDF(
        "row", "draw", "keys"
    )
    total_rows = nodes.count()
    num_buckets = max(_MIN_BUCKETS, total_rows // ROWS_PER_BUCKET)

    unassigned = materialize_result(_filter_linked_rows, nodes)
    loads = _balanced_shard_sizes(unassigned.count(), shards)
    capacity = [
        size - load
        for size, load in zip(
            _balanced_shard_sizes(total_rows, shards), loads, strict=True
        )
    ]
    linked, capacity = _propagate_labels(
        materialize(_assign_initial_shards(unassigned, loads, num_buckets)),
        capacity,
        tolerance,
    )
    unlinked = _add_random_row_numbers(
        nodes.select("row", "draw").join(linked, "row", "left_anti"), [], num_buckets
    )
    assigned = materialize(
        _fill_shards(unlinked, capacity).union(linked.select("row", "draw", "shard"))
    )
    # Rehash so that slot order does not correlate with assignment order.
    slots = _add_random_row_numbers(
        assigned.withColumn("draw", xxhash64("draw")), ["shard"], num_buckets
    )
    positions = slots.select("row", "shard", "number").toDF(row_id_col, "shard", "slot")
    release(unassigned, linked)
    payload = keyed_docs.drop("shard", "slot", keys_col, hash_col)
    return payload.join(positions.hint("shuffle_hash"), row_id_col).drop(row_id_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with a range of slots in each file."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _balanced_shard_sizes(rows: int, shards: int) -> list[int]:
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def _filter_linked_rows(nodes: DataFrame) -> DataFrame:
    """Return rows that have neighbours, with their shared keys and most frequent key."""
    memberships = nodes.selectExpr("row", "draw", "explode(keys) AS key")
    shared_keys = materialize(memberships.groupBy("key").count().filter("count > 1"))
    return (
        memberships.join(shared_keys, "key")
        .groupBy("row", "draw")
        .agg(
            expr("collect_list(key) AS keys"),
            expr("max(struct(count, key)) AS largest"),
        )
    )


def _assign_initial_shards(
    linked: DataFrame, loads: Sequence[int], num_buckets: int
) -> DataFrame:
    """Assign rows to shards by most frequent key, splitting groups only at shard boundaries."""
    # Low-frequency keys share buckets; each hot key gets its own consecutive buckets.
    buckets_per_key = f"largest.count div {ROWS_PER_BUCKET}"
    bucket = expr(
        f"if({buckets_per_key} = 0, array(0, pmod(largest.key, {num_buckets})),"
        f" array(1, largest.key, pmod(draw, {buckets_per_key})))"
    )
    numbered = add_row_numbers(linked, [], bucket, ["largest.key", "draw", "row"])
    # Duplicates share an ID and keys, so mix in the row number to give each a distinct hash.
    return _fill_shards(
        numbered.withColumn("draw", xxhash64("draw", "number")), loads, "keys"
    )


def _add_random_row_numbers(
    rows: DataFrame, group_cols: Sequence[str], num_buckets: int, priority: str = "0"
) -> DataFrame:
    """Add a 0-based ``number`` within each group, ordered by ``priority``, then by ``draw``."""
    if num_buckets == 1:
        window_spec = Window.partitionBy(*group_cols).orderBy(
            expr(priority), "draw", "row"
        )
        return rows.withColumn("number", row_number().over(window_spec) - 1)
    bucket = expr(f"struct({priority} AS tier, pmod(draw, {num_buckets}) AS part)")
    return add_row_numbers(rows, group_cols, bucket, ["draw", "row"])


def _propagate_labels(
    linked: DataFrame, capacity: list[int], tolerance: float
) -> tuple[DataFrame, list[int]]:
    """Run label propagation and return the best assignment and each shard's remaining capacity."""
    distribution, edge_cut = _key_shard_distribution(linked)
    # Simultaneous moves can cancel out, so sample fewer rows whenever progress stalls.
    sample_modulus, iteration = 1, 0
    while edge_cut:
        iteration += 1
        proposals = materialize(
            _propose_moves(linked, distribution, capacity, sample_modulus, iteration)
        )
        requested = {
            (s, t): n
            for s, t, n in proposals.groupBy("shard", "target").count().collect()
        }
        quotas, new_capacity = _compute_move_quotas(requested, capacity)
        if not quotas:
            log.info(
                "%d edges stay cut, since no row that tries to move finds room",
                edge_cut,
            )
            break
        moved = materialize(_apply_moves(linked, proposals, quotas, requested))
        new_distribution, new_edge_cut = _key_shard_distribution(moved)
        log.debug(
            "%d moves took the cut from %d to %d edges",
            sum(quotas.values()),
            edge_cut,
            new_edge_cut,
        )
        if new_edge_cut >= (1 - tolerance) * edge_cut:
            sample_modulus = max(2, sample_modulus**2)
        if new_edge_cut < edge_cut:
            linked, moved, distribution, new_distribution = (
                moved,
                linked,
                new_distribution,
                distribution,
            )
            edge_cut, capacity = new_edge_cut, new_capacity
        release(proposals, moved, new_distribution)
    return linked, capacity


def _key_shard_distribution(linked: DataFrame) -> tuple[DataFrame, float]:
    """Return materialized per-shard row counts for each key, and the cross-shard edge count."""
    distribution = materialize(
        linked.selectExpr("explode(keys) AS key", "shard")
        .groupBy("key", "shard")
        .count()
        .groupBy("key")
        .agg(
            expr("collect_list(struct(shard AS target, count AS members)) AS homes"),
            expr("(pow(sum(count), 2) - sum(pow(count, 2))) / 2 AS cut"),
        )
    )
    return distribution, distribution.select(F.sum("cut")).first()[0] or 0.0


def _propose_moves(
    linked: DataFrame,
    distribution: DataFrame,
    capacity: Sequence[int],
    sample_modulus: int,
    seed: int,
) -> DataFrame:
    """Propose moves for sampled rows as ``row``, ``draw``, ``shard``, ``target`` and ``gain``."""
    neighbour_counts = (
        linked.filter(f"pmod(xxhash64(draw, {seed}), {sample_modulus}) = 0")
        .selectExpr(
            "row", "draw", "shard", "array_min(keys) AS lot", "explode(keys) AS key"
        )
        .join(distribution.select("key", "homes"), "key")
        # Shuffle once for both aggregations, before the per-shard counts are exploded.
        .repartition("row")
        .selectExpr("row", "draw", "shard", "lot", "inline(homes)")
        .groupBy("row", "draw", "shard", "lot", "target")
        # Count the row itself once in its current shard, not once per key.
        .agg(expr("sum(members) - if(target = shard, count(*) - 1, 0) AS members"))
    )
    available_shards = [
        shard for shard, remaining in enumerate(capacity) if remaining > 0
    ]
    # Break ties by hashing the row's minimum key, so that neighbours pick the same target.
    rank = "struct(members, has_room, xxhash64(lot, target) AS lot, target)"
    best_targets = (
        neighbour_counts.withColumn("has_room", col("target").isin(available_shards))
        .groupBy("row", "draw", "shard", "lot")
        .agg(
            expr(f"max(if(target = shard, {rank}, NULL)) AS own"),
            expr(f"max(if(has_room, {rank}, NULL)) AS open"),
            expr(f"max({rank}) AS any"),
        )
        .withColumn("wish", expr("if(open > own, open, any)"))
    )
    target = "if(wish > own, wish.target, NULL)"
    if available_shards:
        # Neighbours that are each alone in a full shard can co-locate in another at no cost.
        fallback_shard = f"array({str(available_shards)[1:-1]})[int(pmod(lot, {len(available_shards)}))]"
        target = f"if(open IS NULL AND any.members = 1, {fallback_shard}, {target})"
    gain = "wish.members - own.members + 1"
    proposals = best_targets.selectExpr(
        "row", "draw", "shard", f"{target} AS target", f"{gain} AS gain"
    )
    return proposals.filter("target IS NOT NULL")


def _compute_move_quotas(
    requested: Mapping[tuple[int, int], int], capacity: Sequence[int]
) -> tuple[dict[tuple[int, int], int], list[int]]:
    """Return the move quota per (source, target) shard pair and the remaining capacity."""
    quotas = {
        (s, t): min(n, requested.get((t, s), 0)) for (s, t), n in requested.items()
    }
    capacity = list(capacity)
    # Outgoing moves free up capacity, so a second pass can grant more.
    for source, target in 2 * sorted(requested):
        granted = min(
            requested[source, target] - quotas[source, target], capacity[target]
        )
        quotas[source, target] += granted
        capacity[target] -= granted
        capacity[source] += granted
    _grant_cyclic_moves(requested, quotas)
    return {pair: quota for pair, quota in quotas.items() if quota}, capacity


def _grant_cyclic_moves(
    requested: Mapping[tuple[int, int], int], quotas: dict[tuple[int, int], int]
) -> None:
    """Increase quotas in place along cycles of pending moves, which need no spare capacity."""
    pending = defaultdict(list)
    for source, target in sorted(requested):
        if quotas[source, target] < requested[source, target]:
            pending[source].append(target)
    for start in list(pending):
        path = [start]
        while path:
            targets = pending[path[-1]]
            if not targets:
                path.pop()
            elif not pending[targets[-1]]:
                targets.pop()
            elif targets[-1] not in path:
                path.append(targets[-1])
            else:
                cycle_start = path.index(targets[-1])
                cycle = [(shard, pending[shard][-1]) for shard in path[cycle_start:]]
                granted = min(requested[pair] - quotas[pair] for pair in cycle)
                for pair in cycle:
                    quotas[pair] += granted
                    if quotas[pair] == requested[pair]:
                        pending[pair[0]].pop()
                del path[cycle_start + 1 :]


def _apply_moves(
    linked: DataFrame, proposals: DataFrame, quotas: Mapping, requested: Mapping
) -> DataFrame:
    """Apply proposed moves up to each quota, prioritizing the rows with the highest gain."""
    if quotas != requested:
        limits = [(*pair, quota) for pair, quota in quotas.items()]
        limits = create_local_df(
            linked.sparkSession, limits, "shard int, target int, quota long"
        )
        num_buckets = max(requested.values()) // ROWS_PER_BUCKET + 1
        proposals = proposals.join(broadcast(limits), ["shard", "target"])
        ranked = _add_random_row_numbers(
            proposals, ["shard", "target"], num_buckets, "-floor(log2(gain))"
        )
        proposals = ranked.filter("number < quota")
    return linked.join(proposals.select("row", "target"), "row", "left").selectExpr(
        "row", "draw", "keys", "coalesce(target, shard) AS shard"
    )


def _fill_shards(
    rows: DataFrame, capacity: Sequence[int], *extra_cols: str
) -> DataFrame:
    """Assign rows to shards in ``number`` order, filling each shard to capacity in turn."""
    ends = list(accumulate(capacity))
    block_size = max(1, -(-ends[-1] // len(capacity)))
    ranges = [
        (index, shard, end - size, end)
        for shard, (size, end) in enumerate(zip(capacity, ends, strict=True))
        for index in range((end - size) // block_size, -(-end // block_size))
    ]
    ranges = create_local_df(
        rows.sparkSession, ranges, "block long, shard int, start long, end long"
    )
    join_condition = expr(
        f"number div {block_size} = block AND number >= start AND number < end"
    )
    return rows.join(broadcast(ranges), join_condition).select(
        "row", "draw", *extra_cols, "shard"
    )
