"""The course of load and price around events, what events cost, and prices against their market's level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridimpact.functions.exact import exact_mean, sum_aggregates
from gridimpact.operators.cohort import state_aggregates
from gridimpact.operators.events import at_events, usable_events
from gridimpact.session import bounded_broadcast

STEP_MINUTES = 15
FIRST_MINUTE, LAST_MINUTE = -360, 480

# Largest table of one row per market and instant shipped to every task instead of shuffled.
INSTANTS_BROADCAST_ROWS = 500_000


def _shift(measure: str) -> Column:
    return exact_mean(f"game_{measure}") - exact_mean(f"baseline_{measure}")


def time_curve(loads: DataFrame, prices: DataFrame, events: DataFrame) -> DataFrame:
    """Per market and quarter hour from the start of a game: mean load and price shift over all events.

    Offsets run from six hours before the start to eight after it. An event counts where it has both
    game and baseline values at an offset. Loads are those of the whole market.
    """
    start = F.unix_micros("starts_at")
    span = usable_events(events).select(
        "event_id", F.timestamp_micros(start + FIRST_MINUTE * 60_000_000).alias("starts_at"),
        F.timestamp_micros(start + (LAST_MINUTE + STEP_MINUTES) * 60_000_000 - 1).alias("ends_at"))
    step = F.call_function("div", F.col("since"), F.lit(STEP_MINUTES * 60_000_000)) * STEP_MINUTES + FIRST_MINUTE

    def shifts(readings: DataFrame, measure: str, name: str) -> DataFrame:
        matched = at_events(readings, span, ["market_region", measure]).groupBy("event_id", "market_region", step.cast("int").alias("offset_min"))
        return matched.agg(*state_aggregates([measure])).select("market_region", "offset_min", _shift(measure).alias(name))

    both = shifts(loads.where("is_system"), "load_mw", "load").unionByName(shifts(prices, "price", "price"), allowMissingColumns=True)
    curve = both.groupBy("market_region", "offset_min").agg(
        F.count("load").alias("n_load_events"), F.avg("load").alias("mean_load_shift"), F.count("price").alias("n_price_events"), F.avg("price").alias("mean_price_shift"))
    return curve.where((F.col("n_load_events") > 0) | (F.col("n_price_events") > 0))


def _instant_means(readings: DataFrame, keys: list[str], measure: str) -> DataFrame:
    sums = readings.where(F.col("ts").isNotNull()).groupBy(*keys, "ts").agg(*sum_aggregates(F.col(measure), measure))
    return sums.select(*keys, "ts", exact_mean(measure).alias(measure)).where(F.col(measure).isNotNull())


def energy_cost(loads: DataFrame, prices: DataFrame, events: DataFrame) -> DataFrame:
    """Per event and market: dollars an hour during the game and otherwise, and the extra cost of the game.

    The cost of an instant is the market's load times its mean price. ``load_part`` is what the
    change in load costs at the usual price; ``price_part`` is the rest.
    """
    market = ["market_region"]
    instants = _instant_means(loads.where("is_system"), market, "load_mw").join(_instant_means(prices, market, "price"), [*market, "ts"])
    instants = instants.withColumn("cost", F.col("load_mw") * F.col("price"))
    measures = ["cost", "load_mw", "price"]
    means = at_events(instants, events, [*market, *measures]).groupBy("event_id", *market).agg(*state_aggregates(measures)).select(
        "event_id", *market, exact_mean("game_cost").alias("game_cost_rate"), exact_mean("baseline_cost").alias("baseline_cost_rate"),
        _shift("load_mw").alias("load_shift"), exact_mean("baseline_price").alias("usual_price"))
    lengths = usable_events(events).select("event_id", ((F.unix_micros("ends_at") - F.unix_micros("starts_at")) / 3.6e9).alias("hours"))
    extra, load_part = (F.col("game_cost_rate") - F.col("baseline_cost_rate")) * F.col("hours"), F.col("load_shift") * F.col("usual_price") * F.col("hours")
    return means.join(lengths, "event_id").select(
        "event_id", *market, "game_cost_rate", "baseline_cost_rate", extra.alias("extra_cost"), load_part.alias("load_part"), (extra - load_part).alias("price_part"))


def basis_shift(prices: DataFrame, events: DataFrame) -> DataFrame:
    """Per event, market and node: mean distance from the market's median price, game against baseline.

    Every node counts once in the median of an instant, and every instant once in a node's means.
    """
    node = ["market_region", "location"]
    nodes = _instant_means(prices.where(F.col("location").isNotNull()), node, "price")
    levels = nodes.groupBy("market_region", "ts").agg(F.median("price").alias("level"))
    basis = nodes.join(bounded_broadcast(levels, INSTANTS_BROADCAST_ROWS), ["market_region", "ts"]).withColumn("basis", F.col("price") - F.col("level"))
    state = at_events(basis, events, [*node, "basis"]).groupBy("event_id", *node).agg(*state_aggregates(["basis"]))
    return state.select("event_id", *node, exact_mean("game_basis").alias("game_basis"), exact_mean("baseline_basis").alias("baseline_basis"), _shift("basis").alias("basis_delta"))
