"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoloom.operators.joins import lookup_join
from phenoloom.sources.scratch import materialize, self_cleaning


@self_cleaning
def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each endpoint of the ``(a, b)`` links, where ``root`` is the component's minimum.

    Long chains shrink geometrically and the edge count never grows. Each step is materialized, so losing an
    executor requires recomputing at most one step. Self-loops and links with a null endpoint are ignored.
    """
    edges = links.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    for step in cycle((_large_star, _small_star)):
        edges = step(edges)
        if _is_star_forest(edges):
            break
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS root"
    ).distinct()


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = lookup_join(edges, _min_neighbours(edges, "low"), "low", "left")
    return materialize(
        edges_with_min.select(
            "high", F.coalesce("least", "low").alias("low")
        ).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = lookup_join(edges, _min_neighbours(edges, "high"), "high")
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return materialize(
        edges_with_min.select(
            high.alias("high"), F.col("least").alias("low")
        ).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter("is_high = 1 AND edges > 1").isEmpty()
