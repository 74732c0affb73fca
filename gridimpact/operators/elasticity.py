"""How prices follow loads: a regression of daily price shifts on daily load shifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridimpact.functions.exact import exact_mean, sum_aggregates
from gridimpact.functions.time import study_zone, wall_date, wall_micros
from gridimpact.operators.cohort import windowed
from gridimpact.study import DEFAULT_STUDY, Study


def _daily_means(readings: DataFrame, measure: str, study: Study) -> DataFrame:
    day = wall_date(wall_micros("ts", study_zone(study)))
    sums = windowed(readings, study).groupBy("market_region", day.alias("day")).agg(*sum_aggregates(F.col(measure), measure))
    return sums.select("market_region", "day", exact_mean(measure).alias(measure)).where(F.col(measure).isNotNull())


def price_on_load(loads: DataFrame, prices: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per market: the slope of price on load over the baseline dates, and the event's price shift split by it.

    A date counts with its mean system load and its mean price of all nodes in the study's window,
    if it has both. Shifts are taken from the plain mean over the baseline dates, which are all but
    the event's. ``slope`` is null for fewer than two baseline dates or equal loads, ``r_squared``
    also for equal prices. ``demand_part`` is the price shift that the load shift of the event
    explains, ``other_part`` the rest.
    """
    dates = _daily_means(loads.where("is_system"), "load_mw", study).join(_daily_means(prices, "price", study), ["market_region", "day"])
    is_event = F.col("day") == F.lit(study.event_day)

    def of(cohort: Column, value: str) -> Column:
        return F.when(cohort, F.col(value))

    # One row per date: few enough for any task, however many readings there are.
    load, price = of(~is_event, "load_mw"), of(~is_event, "price")
    market = dates.groupBy("market_region").agg(
        F.count(load).alias("baseline_dates"),
        F.avg(load).alias("load_level"), F.avg(price).alias("price_level"),
        F.max(of(is_event, "load_mw")).alias("event_load"), F.max(of(is_event, "price")).alias("event_price"),
        F.when(F.min(load) < F.max(load), F.regr_slope(price, load)).alias("slope"),
        F.when((F.min(load) < F.max(load)) & (F.min(price) < F.max(price)), F.regr_r2(price, load)).alias("r_squared"))
    shifts = market.select("market_region", "baseline_dates", "slope", "r_squared", (F.col("event_load") - F.col("load_level")).alias("load_shift"),
                           (F.col("event_price") - F.col("price_level")).alias("price_shift"))
    demand = F.col("slope") * F.col("load_shift")
    return shifts.select("*", demand.alias("demand_part"), (F.col("price_shift") - demand).alias("other_part"))
