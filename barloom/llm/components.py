"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from barloom.llm.skew import salted_left_join
from barloom.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an integer ``low``-``high`` edge list to its ``root``, the smallest node in its component.

    Edges may be duplicated or reversed; self-loops and edges with a NULL endpoint are ignored. Neither step
    increases the edge count, the number of iterations is logarithmic in component size, and a node's edges
    are never gathered into a single task. Each iteration is checkpointed.
    """
    canonical_edges = edges.where("low <> high").selectExpr(
        "least(low, high) AS low", "greatest(low, high) AS high"
    )
    edges = materialize(canonical_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.selectExpr("low AS node", "low AS root").distinct()
    return edges.selectExpr("high AS node", "low AS root").unionByName(roots)


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_left_join(edges, _min_neighbours(edges, "low"), "low", "high")
    return joined.selectExpr("coalesce(least, low) AS low", "high").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_left_join(edges, _min_neighbours(edges, "high"), "high", "low")
    return joined.selectExpr(
        "least AS low", "IF(low = least, high, low) AS high"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1").alias("busy"))
        .where("busy")
        .count()
        == 0
    )
