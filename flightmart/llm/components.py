"""Connected components using alternating small-star and large-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.tables import checkpoint_to_scratch
from flightmart.llm.tasks import Columns, map_partitions


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 1 << 20
) -> DataFrame:
    """Label each non-isolated ``node`` in the edges (``left``, ``right``) with its lowest reachable id, ``component``.

    Each task first contracts its edges locally, ``edges_per_task`` at a time. The steps then use partial aggregates
    and joins of checkpointed tables, which AQE splits, so no single task has to process all of a node's edges.
    """
    high, low, node, component = map(F.col, ("high", "low", "node", "component"))
    edges = input_edges.select(
        F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low")
    )
    edges = edges.filter(high != low)
    tasks = edges.count() // edges_per_task + 1
    edges = map_partitions(
        edges.coalesce(tasks),
        partial(_contract_links, limit=edges_per_task),
        "high long, low long",
    )
    small_star = (high, F.when(low == component, high).otherwise(low))
    large_star = (low, high)
    for join_key, src in cycle([small_star, large_star]):
        edges = checkpoint_to_scratch(edges.coalesce(tasks))
        endpoints = edges.select(F.explode(F.array(high, low)).alias("node"), low)
        nodes = endpoints.groupBy(node).agg(
            F.min(low).alias("component"), F.count("*").alias("degree")
        )
        nodes = checkpoint_to_scratch(nodes.coalesce(tasks))
        if not nodes.filter((component < node) & (F.col("degree") > 1)).count():
            return nodes.select(node, component)
        edges = (
            edges.join(nodes, join_key == node)
            .select(src.alias("high"), component.alias("low"))
            .distinct()
        )


def union_links(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find within a task, updating ``roots`` in place to map each node index to its lowest reachable node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_links(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[Columns]:
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack([edge_buffer, np.stack([batch["high"], batch["low"]])])
        while edge_buffer.shape[1] > limit:
            yield _to_star_edges(edge_buffer[:, :limit])
            edge_buffer = edge_buffer[:, limit:]
    yield _to_star_edges(edge_buffer)


def _to_star_edges(edges: np.ndarray) -> Columns:
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    union_links(roots, *node_indices.reshape(edges.shape))
    is_leaf = roots < np.arange(len(nodes))
    return {"high": nodes[is_leaf], "low": nodes[roots[is_leaf]]}
