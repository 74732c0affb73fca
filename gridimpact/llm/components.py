"""Connected components of a graph given as pairs, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridimpact.session import cut_lineage


def _toward_least(pairs: DataFrame, both_ways: bool) -> DataFrame:
    """Ties every node's neighbours (all larger ones, or all smaller ones) to the least of them."""
    if both_ways:
        around = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = pairs
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    tied = around.join(least, "a")
    if both_ways:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    moved = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def least_reachable(pairs: DataFrame) -> DataFrame:
    """For pairs (a, b) of ids, every id in a pair with the least id it is connected to.

    Returns ``id`` and ``component``. Alternates two contractions, each a grouping and a join by
    node, until the pairs form stars around the least ids; the number of rounds grows with the
    logarithm of the longest chain. Pairs of an id with itself add nothing but the id.
    """
    tidy = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    selves = tidy.where("a = b").select(F.col("a").alias("id"), F.col("b").alias("component"))
    stars = cut_lineage(tidy.where("a > b").distinct())
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == before:
            break
        before = now
        stars = cut_lineage(_toward_least(_toward_least(stars, True), False))
    leaves = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component"))
    return leaves.unionAll(roots).unionAll(selves).groupBy("id").agg(F.min("component").alias("component"))
