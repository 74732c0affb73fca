"""How unusual an event day is among a node's days, corrected for testing many nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridimpact.functions.exact import exact_mean, sum_aggregates
from gridimpact.session import bounded_broadcast

# Distances that differ by less than this count as equal.
TOLERANCE = 1e-9
P_VALUES_BROADCAST_ROWS = 200_000


def day_significance(matched: DataFrame, measure: str = "price") -> DataFrame:
    """Per event and location with a mean on the event day: n_days, shift, p_value and q_value.

    ``matched`` comes from ``at_events``. ``shift`` compares the event day's mean with the plain mean
    of the other days' means. ``p_value`` is the share of days that lie at least as far from the mean
    of all days as the event day does. ``q_value`` adjusts it for the number of locations by the
    method of Benjamini and Hochberg.
    """
    sums = matched.where(F.col("location").isNotNull()).groupBy("event_id", "location", "day").agg(*sum_aggregates(F.col(measure), measure))
    days = sums.select("event_id", "location", "day", exact_mean(measure).alias("mean")).where(F.col("mean").isNotNull())
    # A location has one mean a day, so the list is as long as the calendar.
    nodes = days.groupBy("event_id", "location").agg(
        F.count("*").alias("n_days"), F.max(F.when(F.col("day") == 0, F.col("mean"))).alias("game"),
        F.avg(F.when(F.col("day") != 0, F.col("mean"))).alias("others"), F.avg("mean").alias("level"), F.collect_list("mean").alias("means")).where(F.col("game").isNotNull())
    as_far = F.filter("means", lambda mean: F.abs(mean - F.col("level")) >= F.abs(F.col("game") - F.col("level")) - TOLERANCE)
    tested = nodes.select("event_id", "location", "n_days", (F.col("game") - F.col("others")).alias("shift"), (F.size(as_far) / F.col("n_days")).alias("p_value"))
    # Many nodes share few p-values: one row for each is enough to rank them.
    per_value = tested.groupBy("event_id", "p_value").agg(F.count("*").alias("n"))
    by_event = Window.partitionBy("event_id")
    rising = by_event.orderBy("p_value")
    ranked = per_value.withColumn("bound", F.sum("n").over(by_event) * F.col("p_value") / F.sum("n").over(rising))
    adjusted = ranked.select("event_id", "p_value", F.min("bound").over(rising.rowsBetween(0, Window.unboundedFollowing)).alias("q_value"))
    return tested.join(bounded_broadcast(adjusted, P_VALUES_BROADCAST_ROWS), ["event_id", "p_value"]).select("event_id", "location", "n_days", "shift", "p_value", "q_value")
