"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditval.llm.tables import staged


def connected(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each node of ``edges (a, b)`` reaches.

    Stars are built in turn: every node's larger neighbours, then its smaller ones, are
    tied to its smallest neighbour, until nothing changes.  Smallest neighbours are
    found by an aggregation that combines before the shuffle, so a node with very many
    neighbours does not meet them in one task.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = staged(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")).withColumn("m", F.least("u", "m"))
        large = edges.join(least, F.col("b") == F.col("u")).select("a", F.col("m").alias("b"))
        own = edges.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))  # keeps every node tied
        large = large.unionByName(own.join(least.withColumnRenamed("u", "v").withColumnRenamed("m", "k"), F.col("m") == F.col("v")).select(F.col("u").alias("a"), F.col("k").alias("b")))
        large = large.filter("a != b").distinct()
        least = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("u"))
        small = small.select("a", F.col("m").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = staged(small.filter("a != b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
