"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from growthlens.llm.disk import stored


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b), where the component
    is its smallest node.

    Every node hangs its larger neighbours, then itself and its smaller ones,
    on the smallest node it knows, until no edge changes.  Paths shorten
    exponentially, so few rounds are needed; each round is checkpointed.  Only
    the count and a sum of hashes of the edges reach the driver.
    """
    edges = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().transform(stored))
    seen = None
    while True:
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .where("a != b").distinct())
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        edges = (hung.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).distinct().transform(stored))
