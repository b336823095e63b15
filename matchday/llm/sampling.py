"""Bounded, repeatable samples of large tables for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


BUCKETS = 256


def choose(hashes: DataFrame, per_group: int) -> DataFrame:
    """The `per_group` smallest distinct hashes `h` of each group `grp`.

    They don't depend on how rows are stored, and copies count once. Nulls are left out. Each bucket of
    hashes is cut to its smallest first, so the task that sorts a group gets a bounded number of them.
    """
    rows = (hashes.where(F.col("grp").isNotNull() & F.col("h").isNotNull()).select("grp", "h").distinct()
            .withColumn("bucket", F.pmod("h", F.lit(BUCKETS))))
    for parts in (["grp", "bucket"], ["grp"]):
        order = Window.partitionBy(*parts).orderBy("h")
        rows = rows.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_group)
    return rows.select("grp", "h")


def texts_of(df: DataFrame, text: Column, chosen: DataFrame, longest: int | None = None) -> DataFrame:
    """Columns `grp`, `h` and `txt` for each row of `chosen` whose hash a text of `df` has.

    Of a text of over `longest` characters, a stretch of that length at a place given by the hash is
    kept. `chosen` is broadcast, so it must be bounded, as the result of `choose` is. Sorted.
    """
    rows = df.select(F.xxhash64(text).alias("h"), text.alias("txt")).where(F.col("txt").isNotNull())
    if longest:
        spare = F.greatest(F.length("txt") - longest, F.lit(0)) + 1
        rows = rows.withColumn("txt", F.substring(F.col("txt"), F.pmod("h", spare).cast("int") + 1, F.lit(longest)))
    return (rows.join(F.broadcast(chosen), "h").groupBy("grp", "h").agg(F.min("txt").alias("txt")).orderBy("grp", "h"))


def sample_texts(df: DataFrame, text: Column, per_group: int, group: Column | None = None,
                 longest: int | None = None) -> DataFrame:
    """At most `per_group` distinct texts of each group, as `texts_of` gives them."""
    hashes = df.select((F.lit(0) if group is None else group).alias("grp"),
                       F.when(text.isNotNull(), F.xxhash64(text)).alias("h"))
    return texts_of(df, text, choose(hashes, per_group), longest)
