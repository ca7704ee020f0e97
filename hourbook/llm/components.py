"""Near-duplicate clustering: label each connected component with its minimum id."""

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.batches import Batches, Columns, map_partitions
from hourbook.llm.frames import write_staging_table
from hourbook.operators.components import connected_components
from hourbook.operators.joins import skew_aware_join

Links = tuple[np.ndarray, np.ndarray]


def find_min_reachable_ids(
    edges_df: DataFrame, max_edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to ``component_id``, the minimum id reachable via edges (``a``, ``b``).

    The minimum node of each component is omitted. Graphs with at most ``max_edges_per_task``
    distinct edges are contracted in a single task, and larger graphs with distributed joins.
    The result is the same either way.
    """
    edges_df = write_staging_table(edges_df.select("a", "b").distinct())
    if edges_df.count() <= max_edges_per_task:
        star_edges_df = map_partitions(
            edges_df.coalesce(1), _partition_to_star_edges, "a long, b long"
        )
        return write_staging_table(star_edges_df.toDF("node", "component_id"))
    components_df = write_staging_table(connected_components(edges_df))
    min_ids_df = write_staging_table(
        components_df.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    labelled_df = skew_aware_join(
        components_df, min_ids_df, "component", spread_by="node"
    )
    return write_staging_table(
        labelled_df.filter("node <> component_id").select("node", "component_id")
    )


def to_star_edges(edge_batches: Iterable[Links]) -> Links:
    """Reduce the graph to one edge from each non-minimum node to its component's minimum node.

    Connectivity is preserved, and a cluster of ``n`` duplicates needs only ``n - 1`` edges.
    """
    star_edges, buffer = np.empty((2, 0), np.int64), []
    for batch in edge_batches:
        buffer.append(np.stack(batch))
        if sum(edges.size for edges in buffer) >= star_edges.size:
            star_edges, buffer = _contract_edges(np.hstack([star_edges, *buffer])), []
    nodes, roots = (
        _contract_edges(np.hstack([star_edges, *buffer])) if buffer else star_edges
    )
    return nodes, roots


def _contract_edges(edges: np.ndarray) -> np.ndarray:
    """Run union-find, attaching each edge's larger root to the smaller until both roots match."""
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    left, right = node_indices.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while (roots_differ := parent[left] != parent[right]).any():
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return np.stack((nodes, nodes[parent]))[:, nodes != nodes[parent]]


def _partition_to_star_edges(batches: Batches) -> Iterator[Columns]:
    a, b = to_star_edges(
        (batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches
    )
    yield {"a": a, "b": b}
