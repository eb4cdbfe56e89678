"""Connected components of a graph given as an edge table, by alternating star contractions.

Each round links the larger neighbours of every node to its smallest neighbour, then does the same for
the smaller ones, until every component is a star around its smallest node. Minima are aggregated before
the shuffle and joined back, so a node with very many links is never gathered in one place. All joins are between
tables that grow with the graph, so none is broadcast: that would take Spark's driver memory in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "stars") -> DataFrame:
    """Columns ``node`` and ``component`` (smallest node reachable) for every node of ``edges`` (a, b).

    Edges with a null end or equal ends link nothing; a node that has only such edges is left out. The
    result is stored under ``name`` until that name is stored again.
    """
    down = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = scratch.store(name, down)
    while True:
        ends = stars.union(stars.select("b", "a"))
        lowest = ends.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")).hint("merge")
        linked = ends.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        linked = scratch.store(f"{name}-linked", linked.union(stars.join(lowest, "a").select("a", "low")).distinct())
        lowest = linked.groupBy("a").agg(F.min("b").alias("low")).hint("merge")
        joined = linked.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = scratch.store(name, joined.union(lowest).distinct())
        centres = stars.select(F.col("b").alias("a"))
        roles = stars.select("a", F.lit(1).alias("links")).union(centres.select("a", F.lit(0)).distinct())
        if roles.groupBy("a").agg(F.sum("links").alias("links"), F.count("*").alias("roles")).where("links > 0 and roles > 1").isEmpty():
            scratch.drop(f"{name}-linked")
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                centres.distinct().select("a", "a"))
