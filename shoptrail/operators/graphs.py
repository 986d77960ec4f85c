"""Iterative graph algorithms. Each iteration runs a few joins and materializes its result."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr

from shoptrail.operators.skew import FEW_KEYS, HOT_KEYS, skew_join
from shoptrail.sources.scratch import materialize, materialize_result, release

LINKS_PER_TASK = 100_000

# Broadcast node values for graphs of up to this many nodes to avoid shuffling the edges.
_FEW_NODES = FEW_KEYS
# Move probability multipliers: speed up if the number of improvable nodes fell, else slow down.
_SPEED_UP, _SLOW_DOWN = 1.4, 0.7
# Below this edge count, evaluating all nodes is faster than finding the ones that need it.
_MANY_LINKS = 2_000_000


class ShardedEdges:
    """Directed ``source`` to ``target`` edges, materialized for repeated message passing.

    To limit skew, a hub's edges are split into shards and its value is replicated to each shard.
    If the node count ``nodes`` is given and small enough, the values are broadcast instead.
    """

    def __init__(
        self,
        links: DataFrame,
        links_per_task: int = LINKS_PER_TASK,
        nodes: int | None = None,
    ):
        self.rows = materialize(links)
        self.few_nodes = nodes is not None and nodes <= _FEW_NODES
        hubs = self.rows.groupBy("source").count().filter(col("count") > links_per_task)
        self._shards = None
        if not self.few_nodes and not hubs.isEmpty():
            top_hubs = hubs.orderBy(desc("count"), "source").limit(HOT_KEYS)
            shards = top_hubs.selectExpr(
                "source", f"count div {links_per_task} + 1 AS shards"
            )
            self._shards = broadcast(materialize(shards))

    def carry(self, values: DataFrame, targets: DataFrame | None = None) -> DataFrame:
        """Join each edge to the row of ``values`` whose ``node`` is the edge's source.

        If ``targets`` is given, keep only edges to the nodes in its ``target`` column.
        """
        edges = (
            self.rows
            if targets is None
            else self.rows.join(targets, "target", "left_semi")
        )
        values = values.withColumnRenamed("node", "source")
        if self.few_nodes:
            return edges.join(broadcast(values), "source")
        # Edges outnumber nodes, so use the values as the build side of the hash join.
        if self._shards is None:
            return edges.join(values.hint("shuffle_hash"), "source")
        salted_edges = edges.join(self._shards, "source", "left").selectExpr(
            *self.rows.columns, "coalesce(pmod(hash(target), shards), 0) AS shard"
        )
        replicas = values.join(self._shards, "source", "left").selectExpr(
            *values.columns, "explode(sequence(0, coalesce(shards, 1) - 1)) AS shard"
        )
        return salted_edges.join(
            replicas.hint("shuffle_hash"), ["source", "shard"]
        ).drop("shard")


class LinearUpdate:
    """The update ``x[target] = constant[target] + sum(factor * x[source])``, with factors >= 0.

    Args:
        terms: DataFrame with ``source``, ``target`` and ``factor`` columns.
        constants: DataFrame with ``node`` and ``constant`` columns, covering every node.
    """

    _STEPS_PER_JOB = 5

    def __init__(self, terms: DataFrame, constants: DataFrame):
        # Self-loops pass along each node's constant and previous values, so a step reads its
        # input only once and consecutive steps form a linear query plan.
        loops = constants.selectExpr(
            "node AS source", "node AS target", "0D AS factor", "constant"
        )
        self._links = ShardedEdges(
            loops.union(terms.selectExpr("source", "target", "factor", "NULL"))
        )
        self._start = self._links.rows.filter("constant IS NOT NULL").selectExpr(
            "source AS node", "constant AS x0"
        )

    def repeat(self, iterations: int) -> DataFrame:
        """Run ``iterations`` updates from the constants and return ``node`` and ``value``."""
        values = self._start
        for completed in range(0, iterations, self._STEPS_PER_JOB):
            steps = min(self._STEPS_PER_JOB, iterations - completed)
            previous = values
            values = materialize(
                self._advance(values, steps).selectExpr("node", f"x{steps} AS x0")
            )
            release(previous)
        return values.toDF("node", "value")

    def solve(self, tolerance: float) -> DataFrame:
        """Find the fixed point, for constants of 1 and factors that sum to less than 1 per source.

        Stops once no residual exceeds ``tolerance``, which then also bounds each value's relative
        error. After each job, reduced rank extrapolation tries the combination of its iterates
        with the smallest residual, which saves two out of three jobs.
        """
        steps = self._STEPS_PER_JOB
        deltas = [f"(x{step + 1} - x{step})" for step in range(steps)]
        values = history = self._start
        while True:
            previous = history
            history = materialize(self._advance(values, steps))
            release(previous)
            weights = _min_residual_weights(history, deltas)
            residual = _linear_combination_sql(weights, deltas)
            max_residual, extrapolated_norm, last_norm = history.selectExpr(
                f"max(abs({residual}))",
                f"sum(abs({residual}))",
                f"sum(abs({deltas[-1]}))",
            ).first()
            iterates = [f"x{step + 1}" for step in range(steps)]
            extrapolated = history.selectExpr(
                "node", f"{_linear_combination_sql(weights, iterates)} AS x0"
            )
            if max_residual is None or max_residual <= tolerance:
                return extrapolated.toDF("node", "value")
            # Plain iteration always reduces the L1 residual, so picking the better one converges.
            last_iterate = history.selectExpr("node", f"x{steps} AS x0")
            values = extrapolated if extrapolated_norm < last_norm else last_iterate

    def _advance(self, values: DataFrame, steps: int) -> DataFrame:
        """Run ``steps`` updates from ``x0``, returning the iterates as ``x0`` to ``x<steps>``."""
        for step in range(steps):
            previous = (
                f"max(if(constant IS NULL, NULL, x{i})) AS x{i}"
                for i in range(step + 1)
            )
            update = f"sum(constant) + sum(factor * x{step}) AS x{step + 1}"
            values = (
                self._links.carry(values)
                .groupBy(expr("target AS node"))
                .agg(*map(expr, [*previous, update]))
            )
        return values


def _min_residual_weights(history: DataFrame, deltas: Sequence[str]) -> np.ndarray:
    """Return weights that sum to 1 and minimize the L2 norm of the weighted sum of ``deltas``."""
    pairs = list(combinations_with_replacement(range(len(deltas)), 2))
    products = history.selectExpr(
        *(f"sum({deltas[i]} * {deltas[j]})" for i, j in pairs)
    ).first()
    gram = np.zeros((len(deltas), len(deltas)))
    for (i, j), product in zip(pairs, products, strict=True):
        gram[i, j] = gram[j, i] = product or 0.0
    if not gram[-1, -1]:
        return np.eye(len(deltas))[-1]
    ridge = 1e-12 * np.trace(gram) * np.eye(len(deltas))
    weights = np.linalg.solve(gram + ridge, np.ones(len(deltas)))
    return weights / weights.sum()


def _linear_combination_sql(weights: np.ndarray, terms: Sequence[str]) -> str:
    return " + ".join(
        f"{w:.17e} * {term}" for w, term in zip(weights, terms, strict=True)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the undirected edges ``(a, b)``.

    Uses randomized contraction (Bögeholz et al., 2020): each iteration ranks the nodes randomly
    and merges every node into the lowest-ranked of itself and its neighbours. This removes a
    constant fraction of the nodes, so even a long chain takes O(log n) iterations. A component's
    ID is the ID of one of its nodes.
    """
    levels = []
    for seed in count():
        edges = materialize(
            edges.filter("a <> b")
            .selectExpr("stack(2, a, b, b, a) AS (a, b)")
            .distinct()
        )
        if edges.isEmpty():
            break
        rank_sql = f"struct(xxhash64({{0}}, {seed}) AS draw, {{0}} AS node)".format
        leaders = materialize(
            edges.groupBy("a").agg(
                expr(f"min(least({rank_sql('a')}, {rank_sql('b')})).node AS leader"),
                expr("count(*) AS degree"),
            )
        )
        levels.append(leaders.selectExpr("a AS node", "leader"))
        for _ in ("a", "b"):
            with_leader = skew_join(edges, leaders, ["a"], "degree")
            edges = with_leader.selectExpr("b AS a", "leader AS b")

    components = edges.selectExpr("a AS node", "b AS component")
    for leaders in reversed(levels):
        components = _inherit_components(leaders, components)
    return components


def _inherit_components(leaders: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each ``node`` the component of its ``leader``, defaulting to the leader's own ID."""
    leader_components = (
        leaders.groupBy("leader")
        .count()
        .join(components.withColumnRenamed("node", "leader"), "leader", "left")
        .withColumn("component", coalesce("component", "leader"))
    )
    inherited = skew_join(leaders, materialize(leader_components), ["leader"], "count")
    return materialize(inherited.select("node", "component"))


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return ``node`` and a numeric ``community`` for the weighted, undirected edges ``(a, b)``.

    Uses label propagation under a modularity constraint (Barber and Clark, 2009). Each node joins
    the neighbouring community with the highest modularity gain (edge weight above that expected
    by chance), which keeps hub labels from dominating the graph.

    Iterates until no move improves modularity. Simultaneous moves can cancel out, so the move
    probability drops whenever progress stalls. Once a large graph has few active nodes, iterations
    evaluate only the nodes that recent moves may affect, and a full pass confirms convergence.
    """
    symmetric_edges = edges.filter("a <> b").selectExpr(
        "stack(2, a, b, b, a) AS (source, target)", "weight"
    )
    degree_aggs = "sum(weight) AS degree", "count(*) AS ends"
    degrees = materialize(
        symmetric_edges.groupBy("target").agg(*map(expr, degree_aggs))
    )
    totals = degrees.selectExpr("sum(degree)", "count(*)", "sum(ends + 1)")
    total_weight, num_nodes, num_edges = totals.first()
    nodes = degrees.selectExpr(
        *("target AS node", "degree AS node_degree", "xxhash64(target) AS community"),
        "cast(NULL AS long) AS came_from",
    )
    if not total_weight:
        return nodes.select("node", "community")

    # Zero-weight self-loops make each node's current community one of its candidates.
    loops = degrees.selectExpr("target AS source", "target", "0 AS weight", "degree")
    adjacency = skew_join(symmetric_edges, degrees, ["target"], "ends").drop("ends")
    # Co-locate edges by target so that partial aggregation reduces them before any shuffle.
    graph = ShardedEdges(
        adjacency.unionByName(loops).hint("rebalance", "target"), nodes=num_nodes
    )

    num_improvable = num_nodes + 1
    move_probability = 1.0
    incremental = False
    for seed in count():
        previous_nodes = nodes
        previous_improvable = num_improvable
        observation = Observation()
        step = _LabelPropagationStep(
            graph, total_weight, move_probability, seed, observation
        )
        nodes = materialize_result(
            step.of_unsettled if incremental else step.of_all, nodes
        )
        release(previous_nodes)
        num_improvable = observation.get["restless"]
        num_active_edges = observation.get["reach"]
        if not num_improvable and not incremental:
            release(degrees, graph.rows)
            return nodes.select("node", "community")
        move_probability *= (
            _SPEED_UP if num_improvable < previous_improvable else _SLOW_DOWN
        )
        move_probability = min(1.0, max(move_probability, 1 / (num_improvable or 1)))
        incremental = (
            num_improvable > 0
            and num_edges > _MANY_LINKS
            and num_active_edges <= min(FEW_KEYS, num_edges / 8)
        )


@dataclass(frozen=True)
class _LabelPropagationStep:
    """One iteration: improvable nodes move to their best community with probability ``share``.

    Two neighbours that adopt each other's label would oscillate. To prevent this, a node returns
    to its previous community (``came_from``) only if that ranks higher in a fresh random order,
    which holds for exactly one of the two. In the first iteration all communities are singletons
    and most moves would be swaps, so every move must go to a higher rank, with high-degree nodes
    ranked highest.

    A node's ``lead`` is the gain margin of its community over the best alternative. ``outcome``
    collects two metrics: ``restless``, the number of nodes that can gain by moving, and ``reach``,
    the total edge count of nodes with a negative lead.
    """

    links: ShardedEdges
    all_weight: float
    share: float
    seed: int
    outcome: Observation

    def of_all(self, nodes: DataFrame) -> DataFrame:
        """Evaluate every node and return the updated community assignments."""
        return self._observed(self._judged(nodes, None))

    def of_unsettled(self, nodes: DataFrame) -> DataFrame:
        """Return all nodes, re-evaluating only those whose ``lead`` may now be negative.

        The previous iteration's ``reach`` bounds the number of re-evaluated nodes.
        """
        moved = broadcast(
            nodes.filter("came_from IS NOT NULL").selectExpr("node AS source")
        )
        max_losses = (
            self.links.rows.join(moved, "source", "left_semi")
            .groupBy(expr("target AS node"))
            .agg(expr("2 * sum(weight) AS pull"))
        )
        with_losses = nodes.join(broadcast(max_losses), "node", "left")
        adjusted = with_losses.withColumn("lead", expr("lead - nvl(pull, 0)")).drop(
            "pull"
        )
        targets = broadcast(adjusted.filter("lead < 0").selectExpr("node AS target"))
        return self._observed(
            self._judged(nodes, targets).unionByName(adjusted.filter("lead >= 0"))
        )

    def _offers(self, nodes: DataFrame, targets: DataFrame | None) -> DataFrame:
        """Sum the edge ``weight`` between each ``target`` and each of its candidate communities."""
        volume_aggs = expr("sum(node_degree) AS volume"), expr("count(*) AS members")
        volumes = nodes.groupBy("community").agg(*volume_aggs)
        labels = nodes.select("node", "community", "came_from")
        keys = ["target", "degree", "community"]
        edge_aggs = [
            expr("sum(weight) AS weight"),
            expr("count(*) AS links"),
            expr("bool_or(source = target) AS stays"),
            expr("max(if(source = target, came_from, NULL)) AS came_from"),
        ]
        if self.links.few_nodes or targets is not None:
            # Few targets yield few candidates, so join volumes to those instead of to every label.
            candidates = (
                self.links.carry(labels, targets).groupBy(*keys).agg(*edge_aggs)
            )
            join_hint = "broadcast" if self.links.few_nodes else "shuffle_hash"
            return candidates.join(volumes.hint(join_hint), "community")
        labels = skew_join(labels, materialize(volumes), ["community"], "members")
        return (
            self.links.carry(labels, targets).groupBy(*keys, "volume").agg(*edge_aggs)
        )

    def _judged(self, nodes: DataFrame, targets: DataFrame | None) -> DataFrame:
        # A string seed is not inlined by codegen, so all iterations reuse the same generated code.
        random_sql = (
            f"pmod(xxhash64({{}}, '{self.seed}'), 1L << 53) / (1L << 53)".format
        )
        is_first_iteration = self.seed == 0
        gain = f"round(weight - degree / {self.all_weight} * (volume - if(stays, degree, 0)), 9)"
        # Break ties with random jitter (`lot`). A max over structs would force a sort aggregate.
        score = "if(stays, NULL, gain + 1e-10 * (1 + abs(gain)) * lot)"
        rank = "volume + lot" if is_first_iteration else "lot"
        selection_aggs = (
            *(
                f"max(if(stays, {name}, NULL)) AS own_{name}"
                for name in ("gain", "community")
            ),
            "max(if(stays, NULL, gain)) AS best_gain",
            f"max_by(community, {score}) AS best",
            f"max_by({rank}, {score}) > max(if(stays, {rank}, NULL)) AS goes_up",
            "max(came_from) AS came_from",
            "sum(links) AS links",
        )
        can_improve = "nvl(best_gain > own_gain, false)"
        can_move = (
            "goes_up" if is_first_iteration else "(goes_up OR NOT best <=> came_from)"
        )
        should_move = (
            f"{can_improve} AND {can_move} AND {random_sql('target')} < {self.share}D"
        )
        return (
            self._offers(nodes, targets)
            .selectExpr("*", f"{gain} AS gain", f"{random_sql('community')} AS lot")
            .groupBy("target", "degree")
            .agg(*map(expr, selection_aggs))
            .selectExpr(
                *(
                    "target AS node",
                    "degree AS node_degree",
                    "links",
                    f"{can_improve} AS restless",
                ),
                f"if({should_move}, best, own_community) AS community",
                f"if({should_move}, own_community, NULL) AS came_from",
                "own_gain - greatest(best_gain, 0) AS lead",
            )
        )

    def _observed(self, nodes: DataFrame) -> DataFrame:
        metrics = (
            "count_if(restless) AS restless",
            "sum(if(lead < 0, links, 0)) AS reach",
        )
        return nodes.observe(self.outcome, *map(expr, metrics))
