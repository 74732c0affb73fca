"""Spike-resistant baselines by repeated three-sigma clipping.

Each pass computes every node's mean and population standard deviation over the values it
still keeps (one aggregate with map-side combining) and drops values farther than three sigma.
Passes repeat until no node drops anything. Per-node state is joined to the values with a
size-checked broadcast, never a window over a node's rows, so a hub node holding a large share
of all readings is spread over every task. The per-node state is checkpointed after each pass
to the shared checkpoint folder, which keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridimpact.session import bounded_broadcast, cut_lineage

SIGMAS = 3.0
_PASSES = "array<struct<mu:double,limit:double>>"
# Largest per-node statistics table shipped to every task instead of shuffled.
STATS_BROADCAST_ROWS = 500_000


def sigma_clip(values: DataFrame, key: str = "location", value: str = "value", sigmas: float = SIGMAS) -> DataFrame:
    """Per key: final mean, kept and removed counts, and the passes that removed something.

    A value survives a pass when |x - mu| <= sigmas * sigma for that pass's statistics of its
    key (a zero sigma means all values are equal, and nothing is removed). The kept set after
    any number of passes is the input filtered by every earlier pass, so only the short per-key
    list of (mu, limit) is carried between passes: the values are checkpointed once and read
    once per pass, never rewritten. A key has settled when a pass keeps as many values as the
    one before; settled keys drop out of later passes.
    """
    # Equal values of a key share every pass's fate, so they are folded into one row with a count.
    data = cut_lineage(values.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("copies")))
    state = cut_lineage(
        data.groupBy(key)
        .agg(F.sum("copies").alias("n0"), (F.sum(F.col(value) * F.col("copies")) / F.sum("copies")).alias("centre"))
        .select(
            key,
            "n0",
            "centre",
            F.lit(None).cast("long").alias("n_prev"),
            F.array().cast(_PASSES).alias("passes"),
            F.lit(False).alias("done"),
            F.lit(None).cast("double").alias("baseline_mean"),
            F.lit(None).cast("long").alias("kept"),
        )
    )
    use_broadcast = state is not bounded_broadcast(state, STATS_BROADCAST_ROWS)
    # Every pass drops at least one value of an open key or settles it, so this ends.
    while True:
        open_keys = state.where(~F.col("done")).select(key, "passes", "centre")
        if open_keys.limit(1).count() == 0:
            break
        side = F.broadcast(open_keys) if use_broadcast else open_keys
        x = F.col(value)
        kept = data.join(side, key).where(
            F.forall("passes", lambda p: (p["limit"] == 0) | (F.abs(x - p["mu"]) <= p["limit"])))
        # Moments around the key's centre keep their precision; equal values have no spread at all.
        off, copies = x - F.col("centre"), F.col("copies")
        total = F.sum(copies)
        shift = F.sum(off * copies) / total
        spread = F.sqrt(F.greatest(F.lit(0.0), F.sum(off * off * copies) / total - shift * shift))
        stats = kept.groupBy(key).agg(
            F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.max("centre") + shift).alias("mu"),
            F.when(F.min(value) == F.max(value), F.lit(0.0)).otherwise(spread).alias("sigma"), total.alias("n"))
        merged = state.join(stats, key, "left")
        done = F.col("done")
        settled = ~done & F.coalesce(F.col("n") == F.col("n_prev"), F.lit(False))
        new_pass = F.array(F.struct(F.col("mu").alias("mu"), (F.lit(sigmas) * F.col("sigma")).alias("limit")))
        state = cut_lineage(merged.select(
            key,
            "n0",
            "centre",
            F.when(done, F.col("n_prev")).otherwise(F.col("n")).alias("n_prev"),
            F.when(done | settled, F.col("passes")).otherwise(F.concat("passes", new_pass)).alias("passes"),
            (done | settled).alias("done"),
            F.when(settled, F.col("mu")).otherwise(F.col("baseline_mean")).alias("baseline_mean"),
            F.when(settled, F.col("n")).otherwise(F.col("kept")).alias("kept"),
        ))
    return state.select(
        key,
        "baseline_mean",
        "kept",
        (F.col("n0") - F.col("kept")).alias("removed"),
        (F.size("passes") - 1).cast("int").alias("rounds"),
    )
