import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Observation

from shoptrail import schemas
from shoptrail.analytics import networks
from shoptrail.functions.events import SESSION_KEY
from shoptrail.operators import graphs
from shoptrail.operators.graphs import (
    ShardedEdges,
    detect_communities,
    connected_components,
)
from shoptrail.sources import snapshot
from shoptrail.sources.scratch import create_local_df
from tests.support import parse_utc, frame, make_lake_event, collect_sorted_rows


def test_long_chain_forms_one_connected_component(spark):
    chain = [f"n{n}" for n in range(40)]
    edges = [*pairwise(chain), ("x", "y"), ("y", "x"), ("z", "z")]
    components = connected_components(
        create_local_df(spark, edges, "a string, b string")
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(components):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [{"x", "y"}, set(chain)]


def test_sharded_hub_propagates_value_to_each_target_once(spark):
    edges = [("hub", f"t{n}") for n in range(20)] + [("t1", "hub")]
    sharded_edges = ShardedEdges(
        create_local_df(spark, edges, "source string, target string"), links_per_task=3
    )
    node_values = create_local_df(
        spark, [("hub", 1), ("t1", 2)], "node string, value long"
    )
    propagated = collect_sorted_rows(
        sharded_edges.carry(node_values), "source", "target", "value"
    )
    assert propagated == sorted(
        ((s, t, 1 if s == "hub" else 2) for s, t in edges), key=repr
    )


def test_browse_rank_matches_stationary_distribution(spark, awkward_snapshot):
    cycle_events = [
        make_lake_event(
            parse_utc("2024-05-01") + timedelta(minutes=n),
            product_id=p,
            user_session="trap",
        )
        for n, p in enumerate(["1", "ping", "pong", "ping", "ping"])
    ]
    extra_events = frame(
        spark,
        schemas.LAKE_EVENTS,
        [*cycle_events, make_lake_event(product_id="alone", user_id="z")],
    )
    events = snapshot.lake_events(spark, awkward_snapshot).union(extra_events)
    views_by_session = defaultdict(list)
    view_events = events.filter("event_type = 'view'")
    for *session_key, time, product in collect_sorted_rows(
        view_events, *SESSION_KEY, "event_time", "product_id"
    ):
        if None not in (*session_key, product):
            views_by_session[tuple(session_key)].append((time, product))
    products = sorted(
        {product for views in views_by_session.values() for _, product in views}
    )
    weights = np.zeros((len(products), len(products)))
    for views in views_by_session.values():
        for (_, source), (_, target) in pairwise(sorted(views)):
            weights[products.index(source), products.index(target)] += source != target
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(products)
    )
    expected_ranks = np.linalg.matrix_power(
        0.85 * transition_matrix + 0.15 / len(products), 500
    )[0]

    ranked = sorted(collect_sorted_rows(networks.product_browse_rank(events)))

    assert [row[0] for row in ranked] == products
    assert [row[1] for row in ranked] == pytest.approx(expected_ranks, rel=1e-3)
    assert [row[2:] for row in ranked] == list(
        zip(weights.sum(0), weights.sum(1), strict=True)
    )


def test_communities_match_departments_and_flag_miscategorized_product(spark):
    rng = random.Random(2)
    departments = {
        name: [f"{name}{n}" for n in range(8)] for name in ("garden", "pets", "toys")
    }
    category_codes = {
        product: f"{name}.x"
        for name, products in departments.items()
        for product in products
    }
    category_codes |= {"pets0": "toys.x", "pets1": None}
    sessions = [
        rng.sample(departments[rng.choice(list(departments))], 4) for _ in range(150)
    ]
    sessions += [["garden1", "pets1"], ["pets2", "toys3"], ["lonely"], [None]]
    events = [
        make_lake_event(
            parse_utc("2024-05-01") + timedelta(minutes=step),
            product_id=product,
            category_code=category_codes.get(product),
            user_session=f"s{session_index}",
        )
        for session_index, viewed_products in enumerate(sessions)
        for step, product in enumerate(viewed_products)
    ]
    result = networks.product_communities(frame(spark, schemas.LAKE_EVENTS, events))

    expected = {
        (p, f"{name}0", name)
        for name, products in departments.items()
        for p in products
    }
    assert set(
        collect_sorted_rows(result, "product_id", "community_id", "main_department")
    ) == expected | {("lonely", "lonely", None)}
    assert collect_sorted_rows(result.filter("misfiled"), "product_id") == [("pets0",)]


def test_node_pairs_converge_without_label_oscillation(spark, monkeypatch):
    calls = []
    original_materialize = graphs.materialize_result
    monkeypatch.setattr(
        graphs,
        "materialize_result",
        lambda *args: calls.append(args) or original_materialize(*args),
    )
    disjoint_edges = spark.range(500).selectExpr(
        "id AS a", "id + 500 AS b", "1 AS weight"
    )

    community_by_node = dict(detect_communities(disjoint_edges).collect())

    assert all(
        community_by_node[node] == community_by_node[node + 500] for node in range(500)
    )
    assert len(set(community_by_node.values())) == 500 and len(calls) == 2


@pytest.mark.parametrize("as_if_large", [False, True])
def test_communities_converge_to_local_modularity_optimum(
    spark, monkeypatch, as_if_large
):
    if as_if_large:
        monkeypatch.setattr(graphs, "_MANY_LINKS", 0)
        monkeypatch.setattr(graphs, "_FEW_NODES", 0)
    rng = random.Random(0)
    pairs = [(a, b) for a in range(200) for b in range(a)]
    connected_pairs = [
        (a, b) for a, b in pairs if rng.random() < (0.3 if a // 20 == b // 20 else 0.02)
    ]
    edges = [(a, b, rng.randint(1, 3)) for a, b in connected_pairs]
    community_by_node = dict(
        detect_communities(
            create_local_df(spark, edges, "a long, b long, weight long")
        ).collect()
    )

    community_weights = defaultdict(Counter)
    volumes = Counter()
    for a, b, weight in edges:
        for node, neighbor in ((a, b), (b, a)):
            community_weights[node][community_by_node[neighbor]] += weight
            volumes[community_by_node[node]] += weight
    for node, weights in community_weights.items():
        degree_fraction, community = (
            weights.total() / volumes.total(),
            community_by_node[node],
        )
        current_score = weights[community] - degree_fraction * (
            volumes[community] - weights.total()
        )
        assert all(
            w - degree_fraction * volumes[c] <= current_score + 1e-8
            for c, w in weights.items()
            if c != community
        )


def test_label_propagation_over_active_nodes_does_not_materialize(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_FEW_NODES", 0)
    edges = [("a", "b", 1, 1), ("b", "a", 1, 1), ("a", "a", 0, 1), ("b", "b", 0, 1)]
    sharded_edges = ShardedEdges(
        create_local_df(
            spark, edges, "source string, target string, weight int, degree int"
        )
    )
    nodes = create_local_df(
        spark,
        [("a", 1, 1, False, 1, None, 0.0), ("b", 1, 1, True, 2, None, -0.5)],
        "node string, node_degree int, links long, restless boolean, community long,"
        " came_from long, lead double",
    )
    monkeypatch.setattr(graphs, "materialize", None)
    updated_nodes = graphs._LabelPropagationStep(
        sharded_edges, 2, 1.0, 1, Observation()
    ).of_unsettled(nodes)
    assert collect_sorted_rows(updated_nodes, "node", "community") == [
        ("a", 1),
        ("b", 1),
    ]
