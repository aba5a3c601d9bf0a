"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node next to it.  The
    number of rounds grows with the logarithm of the longest chain.  All
    minima are combined before they are shuffled, so hubs don't pile up.
    """
    shared_dir(links.sparkSession)

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "node")

    def to_larger(edges: DataFrame) -> DataFrame:
        both = edges.union(edges.select("b", "a"))
        least = smallest(both).withColumn("least", F.least("node", "least"))
        return both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))

    def to_smaller(edges: DataFrame) -> DataFrame:
        least = smallest(edges)
        moved = edges.join(least, F.col("a") == F.col("node")).where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.union(least)

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        edges = to_smaller(to_larger(edges)).distinct().checkpoint()
        # Equal sets of edges: equal counts and sums of hashes (as decimals, which don't overflow).
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = new
