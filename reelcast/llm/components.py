"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from reelcast.llm.steps import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node in ``edges(node, other)``; the root is its component's smallest node.

    Self-loops are ignored. The number of iterations is logarithmic in the component size, even for long chains.
    Every step is an aggregation and a join on materialized tables, so the edges of a high-degree node are never
    collected in a single task.
    """
    oriented = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    links = stored(oriented.where("node != root").distinct())
    while not _is_star_forest(links):
        links = _small_star(_large_star(links))
    return links.unionByName(links.selectExpr("root AS node", "root").distinct())


def _min_neighbours(links: DataFrame) -> DataFrame:
    return stored(links.groupBy("node").agg(F.min("root").alias("smallest")))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    minima = _min_neighbours(links).withColumnRenamed("node", "root")
    return stored(
        links.join(minima, "root", "left")
        .selectExpr("node", "coalesce(smallest, root) AS root")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = links.join(_min_neighbours(links), "node")
    return stored(
        joined.selectExpr(
            "if(root = smallest, node, root) AS node", "smallest AS root"
        ).distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node either has exactly one root or is a root, but not both."""
    endpoints = links.selectExpr("node", "1 AS upward").unionByName(
        links.selectExpr("root AS node", "0 AS upward")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("upward").alias("upward"), count("*").alias("degree")
    )
    return degrees.where("upward = 1 AND degree > 1").count() == 0
