"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into its lowest-hash neighbour, which may be the node itself. This
removes a constant fraction of the nodes on average, so even a long chain converges in a
logarithmic number of iterations. Each iteration is materialized to shared storage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinloom.operators.joins import lookup_join
from coinloom.sources.workspace import materialize

# At this size (16 MB), solving the contracted graph in one task is faster than iterating further.
LOCAL_EDGE_LIMIT = 1_000_000


def connected_components(
    edges: DataFrame, local_edge_limit: int = LOCAL_EDGE_LIMIT
) -> DataFrame:
    """Map each ``node`` in undirected edges ``(a, b)`` to a representative ``component`` node."""
    mappings = []
    while not mappings or edges.count() > local_edge_limit:
        mappings.append(materialize(_choose_merge_targets(edges, seed=len(mappings))))
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, mappings[-1])
        canonical_edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.filter(F.col("a") != F.col("b")).distinct())

    labels = edges.coalesce(1).mapInArrow(
        _label_components_locally, "node bigint, component bigint"
    )
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", materialize(labels))
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    priority = F.xxhash64(F.lit(seed), "neighbour")
    return neighbours.groupBy("node").agg(
        F.min_by("neighbour", priority).alias("component")
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace node IDs in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup_join(df, labels.toDF(node_col, "_label"), node_col)
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).drop("_label")


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label components in memory using vectorised union-find with path compression."""
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoint_indices = np.unique(
        np.concatenate(edge_arrays), return_inverse=True
    )
    left, right = endpoint_indices.reshape(-1, 2).T
    parent = np.arange(len(nodes))
    while (parent[left] != parent[right]).any():
        roots = np.sort([parent[left], parent[right]], axis=0)
        np.minimum.at(parent, roots[1], roots[0])
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
