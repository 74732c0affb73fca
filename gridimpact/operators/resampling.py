"""Bootstrap confidence intervals for event shifts, computed as one distributed aggregate.

Readings are first summed by key and quarter of an hour: neighbouring prices move together, so
such blocks, not single readings, are the independent units, and only their sums are repeated.
Resampling is the Poisson bootstrap: in replicate ``b`` every block is taken ``w ~ Poisson(1)``
times, with ``w`` drawn from a hash of (key, block, replicate). Weights are therefore reproducible
after any task retry. Replicate 0 has weight 1 everywhere and gives the plain estimate. Per node only the replicate deltas (a fixed
number) meet in one place, for the percentiles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridimpact.functions.numbers import mean_of
from gridimpact.operators.cohort import windowed
from gridimpact.session import tasks_for
from gridimpact.study import DEFAULT_STUDY, Study

REPLICATES = 200
CONFIDENCE = 0.95
SEED = 20251026
BLOCK_SECONDS = 900


def _poisson_cdf() -> list[float]:
    """P(X <= k) for X ~ Poisson(1), for every k that a 53-bit uniform can exceed."""
    cdf, term, k = [], math.exp(-1.0), 0
    while term > 2.0**-54:
        cdf.append((cdf[-1] if cdf else 0.0) + term)
        k += 1
        term /= k
    return cdf


def poisson_weight(*cols: Column, seed: int = SEED) -> Column:
    """A Poisson(1) draw from a 53-bit uniform hashed from ``cols``."""
    bits = F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast("double") / F.lit(float(1 << 53))
    weight = F.lit(0)
    for c in _poisson_cdf():
        weight = weight + F.when(u >= F.lit(c), F.lit(1)).otherwise(F.lit(0))
    return weight


def bootstrap_shift(readings: DataFrame, keys: Sequence[str] = ("location",), measure: str = "price",
                    block_seconds: int = BLOCK_SECONDS, replicates: int = REPLICATES, confidence: float = CONFIDENCE,
                    study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per key: event and baseline means, their difference and a percentile bootstrap interval."""
    w = windowed(readings, study, keys).where(F.col(measure).isNotNull())
    block = F.floor(F.unix_seconds("ts") / block_seconds)
    blocks = w.groupBy(*keys, "is_game", block.alias("block")).agg(F.sum(measure).alias("total"), F.count("*").alias("n"))
    # Each task repeats the blocks of its own keys only: it holds sums for every key it sees and every replicate.
    dealt = blocks.repartition(tasks_for(readings), *keys)
    reps = dealt.withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
    weight = F.when(F.col("b") == 0, F.lit(1)).otherwise(poisson_weight(*map(F.col, keys), F.col("block"), F.col("b")))
    weighted = reps.withColumn("w", weight.cast("double"))
    g = F.col("is_game")
    sums = weighted.groupBy(*keys, "b").agg(
        F.sum(F.when(g, F.col("w") * F.col("total"))).alias("gs"), F.sum(F.when(g, F.col("w") * F.col("n"))).alias("gw"),
        F.sum(F.when(~g, F.col("w") * F.col("total"))).alias("bs"), F.sum(F.when(~g, F.col("w") * F.col("n"))).alias("bw"),
    )
    delta = mean_of("gs", "gw") - mean_of("bs", "bw")
    per_rep = sums.select(*keys, "b", mean_of("gs", "gw").alias("game"), mean_of("bs", "bw").alias("base"),
                          delta.alias("delta"), "gw", "bw")
    tail = (1.0 - confidence) / 2.0
    boot = F.when(F.col("b") > 0, F.col("delta"))
    out = per_rep.groupBy(*keys).agg(
        F.max(F.when(F.col("b") == 0, F.col("game"))).alias(f"game_{measure}"),
        F.max(F.when(F.col("b") == 0, F.col("base"))).alias(f"baseline_{measure}"),
        F.max(F.when(F.col("b") == 0, F.col("delta"))).alias(f"{measure}_delta"),
        F.percentile(boot, F.array(F.lit(tail), F.lit(1.0 - tail))).alias("_ci"),
        F.stddev_samp(boot).alias("std_error"),
        F.count(boot).alias("replicates"),
        F.max(F.when(F.col("b") == 0, F.col("gw"))).cast("bigint").alias("n_game"),
        F.max(F.when(F.col("b") == 0, F.col("bw"))).cast("bigint").alias("n_baseline"),
    )
    return out.select(*keys, f"game_{measure}", f"baseline_{measure}", f"{measure}_delta",
                      F.col("_ci")[0].alias("ci_low"), F.col("_ci")[1].alias("ci_high"), "std_error",
                      "replicates", F.coalesce("n_game", F.lit(0)).alias("n_game"),
                      F.coalesce("n_baseline", F.lit(0)).alias("n_baseline"))
