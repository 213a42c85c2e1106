"""Connected components of a graph that may be as large as the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.llm.tables import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest one: its larger neighbours, or it and its smaller ones."""
    flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.union(flipped) if larger else edges  # edges run from the larger node a to the smaller b
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = around.join(least, "a")
    if larger:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return linked.where("a <> b")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every larger end has one edge only, and is no smaller end."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def components(links: DataFrame, name: str = "links") -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named by its smallest node.

    Large and small stars alternate until every component is one star. The number of
    rounds grows with the logarithm of the number of nodes, and each round's links are
    stored. Links of one node, two ids each, meet in one join partition, which adaptive
    execution splits where it is large.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), name)
    while not _are_stars(edges):
        edges = stored(_star(_star(edges, larger=True), larger=False).distinct(), name)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
