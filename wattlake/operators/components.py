"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of the longest path, the number of edges never grows, and a node's
neighbours are only aggregated or joined, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators.joins import null_safe_join
from wattlake.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root``, or smallest node, of its component.

    ``edges`` must have two columns of the same sortable type. Roots have no row of their own.
    """
    node_pairs = edges.toDF("a", "b").filter("a <> b")
    directed_edges = materialize(
        node_pairs.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        ).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrize_edges(edges)
    min_neighbours = symmetric_edges.groupBy("centre").agg(
        F.min(F.least("centre", "neighbour")).alias("root")
    )
    larger_neighbours = edges.withColumnRenamed("root", "centre")
    return null_safe_join(larger_neighbours, min_neighbours, ["centre"]).select(
        "node", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return (
        null_safe_join(edges, min_neighbours, ["node"])
        .selectExpr("IF(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    return (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.expr("bool_or(neighbour < centre) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
