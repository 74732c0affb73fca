"""Event-versus-baseline summaries of load and nodal prices, and their variants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridimpact.functions.numbers import nan_to_null
from gridimpact.functions.time import parse_instant
from gridimpact.operators import cohort
from gridimpact.operators.geography import attach_geography
from gridimpact.operators.readings import price_readings
from gridimpact.plans.inputs import stored_loads, stored_prices
from gridimpact.session import cut_lineage, fresh_dir, prepare
from gridimpact.sources import tables
from gridimpact.sources.summaries import (
    NODAL_SUMMARY_SCHEMA,
    read_summary,
    write_summary,
)
from gridimpact.study import DEFAULT_STUDY, MARKET_CLOCK, Study

PACIFIC_STUDY = Study(clock="US/Pacific")
MARKET_STUDY = Study(clock=MARKET_CLOCK)




def nodal_summary_frame(spark: SparkSession, base_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The 17-column nodal summary as a DataFrame (not written)."""
    impact = cohort.nodal_impact(stored_prices(spark, base_dir), study)
    return attach_geography(impact, tables.node_registry(spark, base_dir), tables.node_places(spark, base_dir))


def load_summary_frame(spark: SparkSession, base_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return cohort.load_impact(stored_loads(spark, base_dir), study)


def load_impact_summary(spark: SparkSession, base_dir: str, study: Study = DEFAULT_STUDY,
                        out_dir: str | None = None) -> DataFrame:
    """Load summary per (entity_id, market_region), also written as a headed CSV in key order.

    The file goes to ``out_dir``, or else to a new folder for each run.
    """
    summary = cut_lineage(load_summary_frame(spark, base_dir, study))
    write_summary(summary, out_dir or fresh_dir(spark, "load_impact_summary"), cohort.LOAD_KEYS)
    return summary


def nodal_impact_summary(spark: SparkSession, base_dir: str, study: Study = DEFAULT_STUDY,
                         out_dir: str | None = None) -> DataFrame:
    """Nodal summary with geography, also written as a headed 17-column CSV in location order.

    The file goes to ``out_dir``, or else to a new folder for each run.
    """
    summary = cut_lineage(nodal_summary_frame(spark, base_dir, study))
    write_summary(summary, out_dir or fresh_dir(spark, "nodal_impact_summary"), cohort.NODE_KEYS)
    return summary


def nodal_summary_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the nodal summary for the dashboard, then read it back by column name."""
    path = fresh_dir(spark, "nodal_summary_csv")
    write_summary(nodal_summary_frame(spark, base_dir), path, cohort.NODE_KEYS)
    return read_summary(spark, path, NODAL_SUMMARY_SCHEMA)


def load_impact_pacific_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load summary with the window and event date read on the US/Pacific wall clock."""
    return cohort.load_impact(stored_loads(spark, base_dir), PACIFIC_STUDY)


def load_impact_market_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load summary with the window and event date read on each reading's market clock."""
    return cohort.load_impact(stored_loads(spark, base_dir), MARKET_STUDY)


def nodal_impact_pacific_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodal summary (no geography) on the US/Pacific wall clock."""
    return cohort.nodal_impact(stored_prices(spark, base_dir), PACIFIC_STUDY)


def nodal_impact_market_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodal summary (no geography) on each reading's market clock."""
    return cohort.nodal_impact(stored_prices(spark, base_dir), MARKET_STUDY)


def load_impact_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load summary counting each delivered reading once."""
    return cohort.load_impact(stored_loads(spark, base_dir), one_per="reading_id")


def nodal_impact_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodal summary (no geography) counting each delivered reading once."""
    return cohort.nodal_impact(stored_prices(spark, base_dir), one_per="reading_id")


def nodal_impact_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodal summary kept apart per market, so a node id used in two markets is not pooled."""
    out = cohort.nodal_impact(stored_prices(spark, base_dir), keys=("location", "market_region"))
    return out.select(*[c for c in out.columns if c != "market_region"], "market_region")


def nodal_impact_weekday_matched(spark: SparkSession, base_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Nodal summary of ``season_prices``, whose days span all weekdays, against the event's weekday only."""
    prepare(spark)
    return cohort.weekday_matched_impact(price_readings(tables.read_table(spark, base_dir, "season_prices")), study)


def market_price_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per market, event versus baseline mean price over all window readings of all its nodes."""
    state = cohort.cohort_state(stored_prices(spark, base_dir), ["market_region"], ["price"])
    counted = state.withColumns({"game_rows": F.col("game_price_n"), "baseline_rows": F.col("baseline_price_n")})
    return cohort.means_and_changes(counted, ["market_region"], ["price"], cohort.PRICE_NAMES,
                                    carry=["game_rows", "baseline_rows"])


def cohort_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node, window rows in each cohort and whether the node is one-sided."""
    w = cohort.windowed(stored_prices(spark, base_dir), keys=["location"])
    agg = w.groupBy("location").agg(*cohort.state_aggregates([]))
    return agg.select("location", "game_rows", "baseline_rows",
                      cohort.coverage_label(F.col("game_rows"), F.col("baseline_rows")).alias("coverage"))


def load_cohort_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load entity, window rows in each cohort and whether it lacks the event day or baseline."""
    w = cohort.windowed(stored_loads(spark, base_dir), keys=list(cohort.LOAD_KEYS))
    agg = w.groupBy(*cohort.LOAD_KEYS).agg(*cohort.state_aggregates([]))
    return agg.select(*cohort.LOAD_KEYS, "game_rows", "baseline_rows",
                      cohort.coverage_label(F.col("game_rows"), F.col("baseline_rows")).alias("coverage"))


# Files received from this instant on are "late" for restatement and incremental loads.
LATE_CUTOFF = "2025-10-28 00:00:00"


def received_late(cutoff: str = LATE_CUTOFF) -> Column:
    """Whether a file arrived from ``cutoff`` (UTC) on; a plain comparison, so scans can skip rows by it."""
    return F.col("received_at") >= F.lit(dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc))


def late_arrival_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes whose event price shift changes once late files are included: before and after."""
    state = cohort.restatement_state(stored_prices(spark, base_dir), received_late())
    return cohort.restated_deltas(state)


def market_load_price_joint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per market: system load change beside the mean node price change and the nodes averaged.

    A node counts in every market among the files of its window rows.
    """
    load = load_summary_frame(spark, base_dir)
    is_system = F.col("entity_id") == F.concat(F.col("market_region"), F.lit("_SYSTEM_TOTAL"))
    system = load.groupBy("market_region").agg(F.max(F.when(is_system, F.col("load_delta_mw"))).alias("load_delta_mw"))
    nodes = cohort.nodal_impact_with_markets(stored_prices(spark, base_dir)).select(
        "price_delta", F.explode("markets").alias("market_region"))
    prices = nodes.groupBy("market_region").agg(
        F.avg("price_delta").alias("mean_price_delta"), F.count("price_delta").alias("n_nodes"))
    return system.join(prices, "market_region", "full").select(
        "market_region", "load_delta_mw", "mean_price_delta",
        F.coalesce("n_nodes", F.lit(0)).cast("bigint").alias("n_nodes"))


COMPONENT_MEASURES = ("lmp", "energy", "congestion", "loss")
COMPONENT_NAMES = {m: (f"game_{m}", f"baseline_{m}", f"{m}_delta", f"{m}_pct_change") for m in COMPONENT_MEASURES}


def price_shift_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node with priced components, how much of its LMP shift was system energy, congestion
    and loss: cohort means of each component, their deltas, and each delta's share of the LMP
    delta (null when the LMP did not move). Only readings with all four components count, so the
    parts add up to the whole."""
    prepare(spark)
    raw = tables.read_table(spark, base_dir, "price_intervals",
                            ["location", "interval_start_local", *COMPONENT_MEASURES])
    readings = raw.select("location", parse_instant("interval_start_local").alias("ts"),
                          *[nan_to_null(m).alias(m) for m in COMPONENT_MEASURES])
    complete = F.lit(True)
    for m in COMPONENT_MEASURES:
        complete = complete & F.col(m).isNotNull()
    state = cohort.cohort_state(readings.where(complete), cohort.NODE_KEYS, COMPONENT_MEASURES)
    out = cohort.means_and_changes(state, cohort.NODE_KEYS, COMPONENT_MEASURES, COMPONENT_NAMES)
    shares = [F.try_divide(F.col(f"{m}_delta"), F.col("lmp_delta")).alias(f"{m}_share")
              for m in ("energy", "congestion", "loss")]
    return out.select("location", *[f"game_{m}" for m in COMPONENT_MEASURES],
                      *[f"baseline_{m}" for m in COMPONENT_MEASURES],
                      *[f"{m}_delta" for m in COMPONENT_MEASURES], *shares)
