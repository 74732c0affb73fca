"""Headline figures of a node view: means and the largest and smallest shift.

Each figure is a single aggregate over the view. Extremes use ``max_by``/``min_by`` on a
(value, location) ordering so ties go to the smaller location, independent of row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridimpact.functions.numbers import format_whole_grouped, money_label, nan_to_null

# Labels of the load figures, and what a market region's name contains to count for each.
LOAD_LABELS = (
    ("CAISO Load Delta", ("caiso", "california")),
    ("ERCOT Load Delta", ("ercot", "spp", "texas")),
)


def _extremes():
    v, loc = F.col("metric_val"), F.col("location")
    top = F.min_by(F.struct(F.col("display_city").alias("city"), v.alias("value")), F.struct((-v).alias("k"), loc))
    bottom = F.min_by(F.struct(F.col("display_city").alias("city"), v.alias("value")), F.struct(v.alias("k"), loc))
    return top.alias("_max"), bottom.alias("_min")


def state_mean_kpis(view: DataFrame, states: Sequence[tuple[str, str]] = (("ca", "California"), ("tx", "Texas"))):
    """Plain mean of metric_val per state (0.0 when a state has no rows), labels and extremes."""
    means = [F.coalesce(F.avg(F.when(F.col("us_state") == s, F.col("metric_val"))), F.lit(0.0)).alias(f"{p}_mean")
             for p, s in states]
    agg = view.agg(*means, *_extremes())
    return agg.select(
        *[f"{p}_mean" for p, _ in states],
        *[money_label(F.col(f"{p}_mean")).alias(f"{p}_label") for p, _ in states],
        F.col("_max.city").alias("max_city"),
        F.col("_max.value").alias("max_value"),
        F.col("_min.city").alias("min_city"),
        F.col("_min.value").alias("min_value"),
    )


def overall_mean_kpis(view: DataFrame) -> DataFrame:
    """Plain mean of metric_val over the whole view (null when empty), its label and extremes."""
    agg = view.agg(F.avg("metric_val").alias("avg_value"), *_extremes())
    return agg.select(
        "avg_value",
        money_label(F.col("avg_value")).alias("avg_label"),
        F.col("_max.city").alias("max_city"),
        F.col("_max.value").alias("max_value"),
        F.col("_min.city").alias("min_city"),
        F.col("_min.value").alias("min_value"),
    )


def load_kpis(summary: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Each market's load change in MW, from its first row in ``order``; null without such a row."""
    region = F.lower("market_region")
    figures = []
    for label, names in LOAD_LABELS:
        matches = F.lit(False)
        for name in names:
            matches = matches | region.contains(name)
        first = F.min_by(F.struct(nan_to_null("load_delta_mw").alias("mw")), F.when(matches, F.struct(*order)))["mw"]
        figures.append(F.struct(F.lit(label).alias("label"), first.alias("load_delta_mw")))
    rows = summary.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))
    return rows.withColumn("value", F.concat(format_whole_grouped("load_delta_mw"), F.lit(" MW")))
