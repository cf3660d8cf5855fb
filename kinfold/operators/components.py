"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In practice it
converges in a logarithmic number of iterations, even on long chains. The edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.operators.joins import lookup
from kinfold.storage.scratch import stage


def connected_components(memberships: DataFrame) -> DataFrame:
    """Group nodes that share a link, directly or transitively.

    Takes rows of `node` and `link`. Returns `node` and `component`, where `component` is the
    minimum node in the group. The minimum node itself is omitted from the result.
    """
    # Connecting each node to its link's minimum node gives the same components as all pairs would.
    min_nodes = memberships.groupBy("link").agg(F.min("node").alias("low"))
    initial_edges = lookup(memberships, min_nodes, "link", how="inner").filter(
        "node > low"
    )
    edges = stage(initial_edges.selectExpr("node AS high", "low").distinct(), "edges")
    while True:
        updated = _small_star(_large_star(edges))
        edges = stage(
            updated.groupBy("high", "low").agg(F.max("moved").alias("moved")), "edges"
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    return lookup(edges, _min_neighbours(edges), "high").selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))
