"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step reconnects some of a node's neighbours to its minimum neighbour. The edge count never grows, and every
component converges to a star around its minimum node in a logarithmic number of iterations. The minimum neighbour is
computed with partial aggregation and joined back with a salted join, so high-degree nodes do not cause task skew.
"""

from __future__ import annotations

from contextlib import ExitStack

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.lookup import salted_join
from pricewright.storage.location import materialize, staged


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node connected to another by the edges ``(a, b)``.

    ``root`` is the minimum node of the component.
    """
    descending_edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    with ExitStack() as stack:
        edges = stack.enter_context(staged(descending_edges))
        while not _is_star_forest(edges):
            large_star_edges = stack.enter_context(staged(_large_star(edges)))
            edges = stack.enter_context(staged(_small_star(large_star_edges)))
        roots = edges.selectExpr("other AS node", "other").distinct()
        return materialize(edges.union(roots).withColumnRenamed("other", "root"))


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per node, preserving connectivity. Tasks use this to reduce their edges locally."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").count() == 0


def _with_min_neighbour(edges: DataFrame, descending_edges: DataFrame) -> DataFrame:
    """Add a ``least`` column to ``edges`` with the minimum of ``node`` and its neighbours."""
    min_neighbours = descending_edges.groupBy("node").agg(F.min("other").alias("least"))
    return salted_join(edges, min_neighbours, ["node"]).withColumn(
        "least", F.coalesce("least", "node")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    ascending_edges = edges.selectExpr("other AS node", "node AS other")
    return _with_min_neighbour(ascending_edges, edges).selectExpr(
        "other AS node", "least AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    edges_with_min = _with_min_neighbour(edges, edges)
    return edges_with_min.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()
