"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from matinee.operators.joins import skew_join
from matinee.sources.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in the two-column `edges`. A component's root is its smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014). They never increase the edge count, need only a
    minimum per node, and collapse even a long chain in a logarithmic number of rounds. Each round is materialised.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    edges = materialise(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = skew_join(edges, _smallest_neighbours(edges), "high")
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        nodes.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )
