"""Connected components of a graph represented as a DataFrame of edges."""

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfuel.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    root = np.arange(num_nodes)
    while left.size:
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left][unmerged]
        right = root[right][unmerged]
    return root


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-priority node in its component, using only this partition's edges."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = (
        pa.chunked_array(edges["node"].chunks + edges["other"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate(
        [edges["node_priority"].to_numpy(), edges["other_priority"].to_numpy()]
    )
    priority_order = np.argsort(priority)
    nodes = endpoints.dictionary.take(priority_order)
    left, right = np.split(np.argsort(priority_order)[codes], 2)
    yield pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(find_component_roots(len(nodes), left, right)),
        }
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges between ``node`` and ``other``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each iteration merges every node
    into a neighbour of low random priority, which shrinks even a long chain by a constant
    factor. Each task also contracts the components within its own partition, which avoids many
    final iterations over a small graph. Rebalancing splits the edges of high-degree nodes across tasks.
    The task count is derived from the edge count, in both directions, so ``edges`` is read twice.
    """
    node_type = edges.schema["node"].dataType.simpleString()
    mappings = []
    while True:
        seed = len(mappings)
        num_tasks = 2 * edges.count() // edges_per_task + 1
        if num_tasks > 1:
            symmetric_edges_sql = "inline(array(struct(node, other), struct(other AS node, node AS other)))"
            edges = edges.selectExpr(symmetric_edges_sql).hint("rebalance", "node")
        roots = materialize(
            edges.coalesce(num_tasks)
            .selectExpr(
                "*",
                f"xxhash64(node, {seed}) AS node_priority",
                f"xxhash64(other, {seed}) AS other_priority",
            )
            .mapInArrow(_find_partition_roots, f"node {node_type}, root {node_type}"),
            "local-roots",
        )
        if num_tasks == 1:
            mappings.append(roots.withColumnRenamed("root", "component"))
            break
        mapping = roots.groupBy("node").agg(F.min("root").alias("component"))
        mappings.append(mapping)
        # A node that appears in several partitions connects its local roots.
        root_edges = roots.join(mapping, "node").filter("root != component")
        edges = materialize(
            root_edges.selectExpr("root AS node", "component AS other").distinct(),
            "contracted-edges",
        )

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        final_labels = later.selectExpr("node AS component", "component AS final")
        joined = earlier.join(final_labels, "component", "left")
        return materialize(
            joined.selectExpr("node", "coalesce(final, component) AS component"),
            "components",
        )

    return reduce(compose_mappings, reversed(mappings))
