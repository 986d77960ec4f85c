"""Connected components of a graph of integer ids, each labelled with its minimum id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoptrail.operators.graphs import connected_components
from shoptrail.operators.skew import skew_join
from shoptrail.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def smallest_reachable(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component`` for each node of a materialised edge list (``a``, ``b``).

    Edges are split into partitions of bounded size, each of which is reduced locally to star
    graphs. Stars from different partitions are then merged by distributed contraction.
    """
    num_partitions = max(1, -(-edges_df.count() // edges_per_task))
    star_edges_df = materialize(
        edges_df.select("a", "b")
        .repartition(num_partitions)
        .mapInArrow(_reduce_to_star_edges, "a long, b long")
    )
    if num_partitions == 1:
        return star_edges_df.toDF("id", "component")
    nodes_df = connected_components(star_edges_df)
    labels_df = nodes_df.groupBy("component").agg(
        expr("min(node) AS least"), expr("count(*) AS n")
    )
    labelled_df = skew_join(nodes_df, materialize(labels_df), ["component"], "n")
    return materialize(labelled_df.selectExpr("node AS id", "least AS component"))


def _reduce_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch[0].to_numpy(), batch[1].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    node_ids, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(node_ids))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch([node_ids, node_ids[root]], ["a", "b"])
