"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and a chain of ``n`` nodes converges in about ``log n`` iterations instead of ``n``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from viewtally.workspace import checkpoint_aggregate


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the lowest node in its component.

    Root nodes have no row of their own.
    """
    endpoints = edges.toDF("one", "other").filter(col("one") != col("other"))
    oriented_edges = endpoints.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    )
    edges = checkpoint_aggregate(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_aggregate(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's lowest neighbour, if it has a lower one."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges.join(_lowest_neighbours(edges), "high")
        .select(source_node, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    ends = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = ends.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("is_leaf")
    )
    return nodes.filter(col("is_leaf") & (col("degree") > 1)).isEmpty()
