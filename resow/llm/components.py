"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.scaling.lookup import Lookup
from resow.storage.scratch import Stage


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the same columns, with ``root`` < ``node``. The number of iterations is
    logarithmic in the component size. Adjacency lists are never collected: each node's minimum
    neighbour is computed by partial aggregation and joined back with a skew-aware join.
    """
    edges = stage(edges.distinct())
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            least = stage(edges.groupBy("node").agg(F.min("root").alias("least")))
            edges = stage(step(edges, least).distinct())
    return edges


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = Lookup.of_stored(least.withColumnRenamed("node", "root")).join_to(
        edges, ["root"]
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = Lookup.of_stored(least).join_to(edges, ["node"])
    return joined.select(new_node.alias("node"), F.col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("node", "1 AS down").union(
        edges.selectExpr("root", "0")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("down").alias("down"), F.count("*").alias("degree")
    )
    return degrees.filter("down = 1 AND degree > 1").count() == 0
