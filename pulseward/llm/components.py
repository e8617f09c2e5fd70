"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pulseward.llm.frames import checkpoint
from pulseward.relational import salted_join


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes get no row of their own. Each iteration halves long paths without increasing the edge
    count, and the edges of a high-degree node are never collected into a single partition.
    """
    edges = input_edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    while True:
        edges = checkpoint(edges.distinct(), "links")
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "root")
        edges = _small_star(checkpoint(_large_star(edges), "links"))


def build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to at most one edge per node, preserving connectivity. Runs locally within a task."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes[roots] != nodes
    return nodes[has_parent], nodes[roots[has_parent]]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.selectExpr("other AS node", "node AS other"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    reversed_edges = edges.selectExpr("other AS node", "node AS larger")
    joined_df = salted_join(reversed_edges, _find_min_neighbours(edges), "node", "left")
    return joined_df.selectExpr("larger AS node", "coalesce(least, node) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(edges, _find_min_neighbours(edges), "node")
    return joined_df.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("links"))
    )
    return nodes.where("least < node AND links > 1").isEmpty()
