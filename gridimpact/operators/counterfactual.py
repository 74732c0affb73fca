"""Counterfactual event-day load: what each entity would have drawn without the event.

For every entity and five-minute slot of the study window, a least-squares line of load
against the calendar day is fitted over the baseline days (``regr_slope`` and
``regr_intercept`` are ordinary aggregates, combined map-side). The line evaluated at the
event date is the expected load; the departure is the observed event-day load minus it.
A slot seen on a single baseline day falls back to that day's mean.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridimpact.functions.numbers import pct_change
from gridimpact.functions.time import study_zone, utc_slot, wall_date, wall_micros
from gridimpact.operators.cohort import windowed
from gridimpact.study import DEFAULT_STUDY, Study


def slot_fits(readings: DataFrame, keys: Sequence[str], measure: str = "load_mw",
              study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per key and slot: the baseline trend line, its prediction and the observed event mean."""
    w = windowed(readings, study, keys).where(F.col(measure).isNotNull())
    day = F.unix_date(wall_date(wall_micros("ts", study_zone(study)))).cast("double")
    base = ~F.col("is_game")
    y, x = F.when(base, F.col(measure)), F.when(base, day)
    fits = w.groupBy(*keys, utc_slot("ts").alias("slot")).agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.avg(y).alias("baseline_mean"),
        F.count_distinct(F.when(base, day)).alias("baseline_days"),
        F.avg(F.when(F.col("is_game"), F.col(measure))).alias("actual"),
    )
    event_x = F.lit(float((study.event_day - dt.date(1970, 1, 1)).days))
    line = F.col("intercept") + F.col("slope") * event_x
    return fits.withColumn("expected", F.when(F.col("slope").isNotNull(), line).otherwise(F.col("baseline_mean")))


def counterfactual_departure(readings: DataFrame, keys: Sequence[str], measure: str = "load_mw",
                             study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per key: expected and actual event-window load over slots seen on the event day."""
    fits = slot_fits(readings, keys, measure, study).where(
        F.col("actual").isNotNull() & F.col("expected").isNotNull())
    agg = fits.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_slots"),
        F.max("baseline_days").alias("n_baseline_days"),
        F.avg("expected").alias("expected_load_mw"),
        F.avg("actual").alias("actual_load_mw"),
    )
    departure = F.col("actual_load_mw") - F.col("expected_load_mw")
    return agg.select(*keys, "n_baseline_days", "n_slots", "expected_load_mw", "actual_load_mw",
                      departure.alias("departure_mw"), pct_change(departure, "expected_load_mw").alias("departure_pct"))
