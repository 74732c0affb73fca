"""Price spikes: runs of successive high prices of one node.

Prices are first reduced to the highest per node and instant, which also settles repeated
deliveries. Runs are then found inside each day, and only those that touch the first or last
instant of a day are stitched across midnight, so no task needs a node's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridimpact.functions.time import wall_date
from gridimpact.operators.events import mark_events

SPIKE_PRICE = 200.0
GAP_SECONDS = 15 * 60


def spike_episodes(readings: DataFrame, events: DataFrame, spike_price: float = SPIKE_PRICE, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per longest run of successive instants of a node at ``spike_price`` or more.

    Each instant is at most ``gap_seconds`` (up to a day) after the one before. Columns: location,
    started_at, last_at, n_intervals, peak_price, and during_event, which tells whether any of the
    instants lies in the window of an event. Instants without a price are ignored.
    """
    known = readings.where(F.col("location").isNotNull() & F.col("ts").isNotNull() & F.col("price").isNotNull())
    prices = known.groupBy("location", "ts").agg(F.max("price").alias("price")).withColumn("day", wall_date(F.unix_micros("ts")))
    by_day = Window.partitionBy("location", "day").orderBy("ts")
    gap = gap_seconds * 1_000_000
    earlier = F.lag(F.struct("ts", "price")).over(by_day)
    follows = (earlier["price"] >= spike_price) & (F.unix_micros("ts") - F.unix_micros(earlier["ts"]) <= gap)
    spikes = prices.select(
        "*", earlier.isNull().alias("opens_day"), F.lead("ts").over(by_day).isNull().alias("closes_day"),
        (~F.coalesce(follows, F.lit(False))).cast("int").alias("starts")).where(F.col("price") >= spike_price)
    numbered = mark_events(spikes, events).withColumn("run", F.sum("starts").over(by_day))
    runs = numbered.groupBy("location", "day", "run").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("last_at"), F.count("*").alias("n_intervals"), F.max("price").alias("peak_price"),
        F.bool_or("during_event").alias("during_event"), F.bool_or("opens_day").alias("opens_day"), F.bool_or("closes_day").alias("closes_day"))
    # A run inside its day stands alone; the others are compared with their neighbours.
    alone = F.when(~F.col("opens_day") & ~F.col("closes_day"), F.col("started_at"))
    runs = runs.withColumn("alone", alone)
    by_node = Window.partitionBy("location", "alone").orderBy("started_at")
    before = F.lag(F.struct("last_at", "closes_day")).over(by_node)
    continues = F.col("opens_day") & before["closes_day"] & (F.unix_micros("started_at") - F.unix_micros(before["last_at"]) <= gap)
    stitched = runs.withColumn("starts", (~F.coalesce(continues, F.lit(False))).cast("int")).withColumn("episode", F.sum("starts").over(by_node))
    return stitched.groupBy("location", "alone", "episode").agg(
        F.min("started_at").alias("started_at"), F.max("last_at").alias("last_at"), F.sum("n_intervals").alias("n_intervals"),
        F.max("peak_price").alias("peak_price"), F.bool_or("during_event").alias("during_event")).drop("alone", "episode")
