"""Profiles through the study window, daily building blocks, rankings and approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridimpact.functions.time import wall_date
from gridimpact.operators import cohort, profiles
from gridimpact.plans.inputs import stored_loads, stored_prices

# Size of the distinct-count sketch as log2 of its buckets: about 0.8% relative standard error
# at large counts, and small sets are kept exactly in the sketch's list mode.
DISTINCT_LG_K = 14
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
TOP_K = 10




def load_profile_by_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-day versus baseline load curve per entity and five-minute UTC slot."""
    return profiles.slot_profile(stored_loads(spark, base_dir), list(cohort.LOAD_KEYS), "load_mw")


def window_profile_by_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-day versus baseline price curve per market and five-minute UTC slot."""
    return profiles.slot_profile(stored_prices(spark, base_dir), ["market_region"], "price")


def daily_window_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node and UTC date, the mean window price and the number of prices."""
    return profiles.daily_window_means(stored_prices(spark, base_dir))


def event_day_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of the event day's mean window price among each node's days."""
    return profiles.event_day_rank(profiles.daily_window_means(stored_prices(spark, base_dir)))


def all_dates_as_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every node and date: that date's window mean against all other dates pooled."""
    return profiles.all_dates_as_event(profiles.daily_window_sums(stored_prices(spark, base_dir)))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of window prices per node and cohort."""
    w = cohort.windowed(stored_prices(spark, base_dir), keys=["location"]).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.95], QUANTILE_ACCURACY)
    agg = w.groupBy("location", profiles.cohort_label().alias("cohort")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("location", "cohort", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_distinct_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct priced nodes per market and UTC date.

    A mergeable HyperLogLog sketch per group: partial sketches combine map-side, so a day with
    a huge number of readings costs one small sketch per task.
    """
    r = stored_prices(spark, base_dir).where(F.col("ts").isNotNull())
    # The sketch skips empty text, which is a location like any other.
    sketch = F.hll_sketch_agg(F.concat(F.lit("n"), "location"), DISTINCT_LG_K)
    return r.groupBy("market_region", wall_date(F.unix_micros("ts")).alias("utc_date")).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("approx_nodes"))


def top_price_shift_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per market, the ten nodes whose window price rose most and the ten that fell most.

    A node belongs to every market among the files of its window rows.
    """
    impact = cohort.nodal_impact_with_markets(stored_prices(spark, base_dir))
    shifts = impact.where(F.col("price_delta").isNotNull()).select(
        "location", "price_delta", F.explode("markets").alias("market_region"))
    up = profiles.top_k_per_group(
        shifts.withColumn("direction", F.lit("up")), ["market_region", "direction"],
        [F.col("price_delta").desc(), F.col("location").asc()], TOP_K)
    down = profiles.top_k_per_group(
        shifts.withColumn("direction", F.lit("down")), ["market_region", "direction"],
        [F.col("price_delta").asc(), F.col("location").asc()], TOP_K)
    return up.unionByName(down).select(
        "market_region", "direction", F.col("rank").cast("int").alias("rank"), "location", "price_delta")
