"""Jobs over a whole season of readings and a table of events, each with its own date and window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridimpact.operators import cohort
from gridimpact.operators.course import basis_shift, energy_cost, time_curve
from gridimpact.operators.distance import shift_by_distance
from gridimpact.operators.elasticity import price_on_load
from gridimpact.operators.events import at_events
from gridimpact.operators.history import HISTORY_KEY, clean_deliveries, price_history
from gridimpact.operators.readings import load_readings, price_readings
from gridimpact.operators.significance import day_significance
from gridimpact.operators.spikes import spike_episodes
from gridimpact.operators.sweep import window_sweep
from gridimpact.plans.inputs import stored_prices
from gridimpact.session import fresh_dir, prepare, tasks_for
from gridimpact.sources import tables


def season_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_readings(tables.read_table(prepare(spark), base_dir, "season_prices"))


def season_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_readings(tables.read_table(prepare(spark), base_dir, "season_loads"))


def study_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "study_events")


def season_nodal_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event and node: game, baseline, delta and percent change of price, congestion and loss."""
    readings = season_prices(spark, base_dir).where(F.col("location").isNotNull())
    keys = ["event_id", "location"]
    matched = at_events(readings, study_events(spark, base_dir), ["location", *cohort.PRICE_MEASURES])
    state = matched.groupBy(*keys).agg(*cohort.state_aggregates(cohort.PRICE_MEASURES))
    return cohort.means_and_changes(state, keys, cohort.PRICE_MEASURES, cohort.PRICE_NAMES)


def season_load_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event, load entity and market: game and baseline load with delta and percent change."""
    keys = ["event_id", *cohort.LOAD_KEYS]
    matched = at_events(season_loads(spark, base_dir), study_events(spark, base_dir), [*cohort.LOAD_KEYS, "load_mw"])
    state = matched.groupBy(*keys).agg(*cohort.state_aggregates(cohort.LOAD_MEASURES))
    return cohort.means_and_changes(state, keys, cohort.LOAD_MEASURES, cohort.LOAD_NAMES)


def price_spike_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of successive prices of 200 $/MWh or more per node, and whether a game was on."""
    return spike_episodes(season_prices(spark, base_dir), study_events(spark, base_dir))


def event_window_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price shift per node for 25 windows around the event, to show how far it depends on the window."""
    return window_sweep(stored_prices(spark, base_dir))


def venue_distance_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price shift of the nodes in every 100 km band around each event's venue."""
    return shift_by_distance(season_nodal_impact(spark, base_dir), study_events(spark, base_dir),
                             tables.node_registry(spark, base_dir), tables.node_places(spark, base_dir))


def load_price_elasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per market: how prices follow the load from date to date, and what of the event's price shift the load explains."""
    return price_on_load(season_loads(spark, base_dir), season_prices(spark, base_dir))


def event_shift_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event and node: how often other days differ as much as the game day, corrected for many nodes."""
    return day_significance(at_events(season_prices(spark, base_dir), study_events(spark, base_dir), ["location", "price"]))


def event_time_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean shift of load and price by quarter hour around the start of a game, over all games."""
    return time_curve(season_loads(spark, base_dir), season_prices(spark, base_dir), study_events(spark, base_dir))


def event_energy_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extra dollars for energy during each game and market, split into load and price."""
    return energy_cost(season_loads(spark, base_dir), season_prices(spark, base_dir), study_events(spark, base_dir))


def nodal_basis_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each game moved a node's price against the median price of its market."""
    return basis_shift(season_prices(spark, base_dir), study_events(spark, base_dir))


def curated_price_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One price per market, node and instant from all deliveries of both price tables.

    Writes ``history``, partitioned by market and UTC date so that studies read only the dates they
    need, and ``quarantine``, the unusable readings with the reason, below ``out_dir`` or a new
    folder. Both are replaced as a whole, so another run over the same deliveries changes nothing.
    """
    out = out_dir or fresh_dir(spark, "price_history")
    # Of equal readings, those of the later table count.
    ranked = [price_readings(tables.read_table(prepare(spark), base_dir, name)).withColumn("rank", F.lit(rank)) for rank, name in enumerate(("price_intervals", "season_prices"))]
    readings = ranked[0].unionByName(ranked[1])
    tasks = tasks_for(readings)
    deliveries = clean_deliveries(readings)
    deliveries.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    history = price_history(deliveries.where(F.col("reason").isNull()), tasks).withColumn("utc_date", F.to_date("ts_utc"))
    # Ranges of nodes, as the readings of one market and date grow with the number of nodes.
    history.repartitionByRange(tasks, "market_region", "utc_date", "location").write.mode("overwrite").partitionBy("market_region", "utc_date").parquet(f"{out}/history")
    values = [c for c in history.columns if c not in (*HISTORY_KEY, "utc_date")]
    return spark.read.schema(history.schema).parquet(f"{out}/history").select(*HISTORY_KEY, *values)
