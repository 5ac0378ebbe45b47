"""Connected components of a large graph by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.llm.storage import durable


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or itself if that is smaller."""
    nearest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return nearest.withColumn("low", F.least("a", "low"))


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns node and component (its smallest node).

    links: columns a and b, integer node ids in any order; repeated links, loops
    and nulls are harmless. Nodes without a link to another don't appear. The
    stars of each component are merged in alternating rounds (larger
    neighbours, then smaller ones, are re-linked to the smallest), which takes
    a number of rounds that grows with the logarithm of the graph's size.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = durable(edges.distinct())
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest_neighbour(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        small = large.join(_smallest_neighbour(large), "a")
        small = (small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        edges = durable(small)
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
