"""Connected components of an edge list, using the alternating large-star/small-star algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.llm.joins import with_group_min
from cellfade.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Edges with a null endpoint are ignored, and roots have no row of their own. The iteration count is logarithmic in
    the longest path length, the edge count never grows, and no task has to collect all of a node's edges.
    """
    src, dst = (edges[index] for index in range(2))
    oriented_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    larger_neighbours = with_group_min(neighbours, "centre", "neighbour").filter(
        "neighbour > centre"
    )
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(least, centre) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return with_group_min(edges, "node", "root").selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a leaf with a single edge to a root, or only a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees.filter("is_leaf = 1 AND degree > 1").count() == 0
