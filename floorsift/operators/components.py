"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
)

from floorsift.operators.joins import skew_join
from floorsift.workspace import materialize, materialize_with_count

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node of ``edges(node, neighbour)`` with the smallest node ID in its component.

    The graph is contracted level by level. Each task runs union-find on its partition of the
    edges, and a node assigned different roots by different tasks links those roots in the next,
    smaller graph. A node has at most one root per task, so no state grows with its degree. If
    contraction stalls, large-star/small-star joins run until the graph fits in one task or
    converges, so ``edges_per_task`` holds for any graph. The labels are then propagated back
    through the levels.

    Returns ``(node, component)``. Nodes that only have self-loops are omitted.
    """
    levels = []
    edges, edge_count = materialize_with_count(_normalize_edges(edges))
    stalled = False
    while edge_count > edges_per_task and not stalled:
        roots = materialize(
            _merge_within_tasks(edges, tasks=edge_count // edges_per_task + 1)
            .groupBy("node")
            .agg(
                F.min("component").alias("root"),
                collect_set("component").alias("roots"),
            )
        )
        levels.append(roots.select("node", "root"))
        root_edges = roots.select(
            col("root").alias("node"), explode("roots").alias("neighbour")
        )
        edges, new_edge_count = materialize_with_count(_normalize_edges(root_edges))
        stalled = 10 * new_edge_count > 9 * edge_count
        edge_count = new_edge_count

    while edge_count > edges_per_task and not _is_star_forest(edges):
        edges, edge_count = materialize_with_count(
            _small_star(materialize(_large_star(edges)))
        )

    if edge_count > edges_per_task:
        leaves = edges.select("neighbour", "node").toDF("node", "component")
        centres = edges.select("node", col("node").alias("component")).distinct()
        labels = materialize(leaves.union(centres))
    else:
        labels = materialize(_merge_within_tasks(edges, tasks=1))
    for level in reversed(levels):
        root_labels = labels.withColumnRenamed("node", "root")
        labelled = skew_join(
            level, root_labels, ["root"], spread_by=["node"], how="left"
        )
        labels = materialize(
            labelled.select("node", coalesce("component", "root").alias("component"))
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("node") != col("neighbour"))
        .select(
            least("node", "neighbour").alias("node"),
            greatest("node", "neighbour").alias("neighbour"),
        )
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    Alternating this with :func:`_small_star` turns each component into a star centred on its
    smallest node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    min_neighbours = edges.groupBy("neighbour").agg(F.min("node")).toDF("node", "least")
    joined = skew_join(
        edges, min_neighbours, ["node"], spread_by=["neighbour"], how="left"
    )
    return joined.select(
        coalesce("least", "node").alias("node"), "neighbour"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("neighbour").agg(F.min("node").alias("least"))
    joined = skew_join(edges, min_neighbours, ["neighbour"], spread_by=["node"])
    endpoints = explode(array("node", "neighbour"))
    return _normalize_edges(joined.select("least", endpoints).toDF("node", "neighbour"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.select("neighbour").union(edges.select("node").distinct())
    return endpoints.groupBy("neighbour").count().filter(col("count") > 1).isEmpty()


def _merge_within_tasks(edges: DataFrame, tasks: int) -> DataFrame:
    # Range partitioning co-locates a node's edges but splits those of a high-degree node evenly.
    symmetric_edges = edges.select("node", "neighbour").union(
        edges.select("neighbour", "node")
    )
    return symmetric_edges.repartitionByRange(tasks, "node", "neighbour").mapInArrow(
        _label_partition_components, "node long, component long"
    )


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node reachable through this partition's edges."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, node_indices = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    roots = union_find(np.arange(len(nodes)), node_indices.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def union_find(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Union the index pairs in the columns of ``pairs`` and return each index's smallest root.

    ``roots`` is either a previous result or the identity mapping.
    """
    roots = roots.copy()
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
