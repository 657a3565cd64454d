"""Connected components by alternating star contractions (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The number of iterations grows logarithmically with component size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import prepare_for_skew_join
from farelake.session import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's `root`, given undirected edges `a`-`b` between nodes of any orderable type.

    The root is the smallest node in the component. Root nodes have no row of their own.
    """
    parent_edges = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(parent_edges):
        previous_edges = parent_edges
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
        release(previous_edges)
    return parent_edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(F.col("node").alias("centre")).agg(F.min("root").alias("lowest")),
        "centre",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(_find_min_neighbours(edges), F.expr("root = centre"), "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges), F.expr("node = centre"))
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a child and a root."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS roots), struct(root AS id, 0 AS roots)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()
