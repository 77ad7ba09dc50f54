"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node that is not a root.

    ``links`` has the columns a and b, in any order and with repeats.  Each round ties every node's
    larger neighbours, then its smaller ones, to its smallest neighbour, until all trees are stars.
    The rounds grow with the logarithm of the longest path.  Minima are taken before the shuffle and
    the links of a node with many neighbours are joined, not gathered, so no hub lands in one task.
    """
    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        # a > b in every row of edges
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        joined = both.join(least, "a")
        if larger:
            return joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return joined.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")
                             ).select("e.*").filter("a > b")

    edges = store(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        edges = store(tied(tied(edges, True).distinct(), False).distinct(), "links")
