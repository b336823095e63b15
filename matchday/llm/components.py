"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.storage import stored


def _star(edges: DataFrame, keep: Column) -> DataFrame:
    """Link the neighbours that `keep` chooses of each node `u`, and `u`, to the smallest among them."""
    near = edges.where(keep)
    least = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return near.join(least, "u").select("v", "m").unionByName(least.select(F.col("u").alias("v"), "m"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node `comp` of the component of each `node` on an edge (columns `a` and `b`).

    Large-star and small-star rounds alternate until no edge changes, so every node ends up linked to
    its component's smallest. Edges never outnumber those given plus the nodes. Nulls are left out.
    """
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    before = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = (both.join(both.groupBy("u").agg(F.min("v").alias("m")), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        edges = stored(_star(large, F.lit(True)).where("v != m")
                       .select(F.col("m").alias("a"), F.col("v").alias("b")).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("b").alias("node"), F.col("a").alias("comp")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("comp")).distinct())
