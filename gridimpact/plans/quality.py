"""Data-quality jobs: re-deliveries, repeated intervals, component sums, unreadable times,
file lags, window completeness and nodes the dimension tables do not know."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridimpact.functions.market import market_region, market_tz
from gridimpact.functions.time import parse_instant, wall_clock
from gridimpact.operators import quality
from gridimpact.operators.geography import registry_conflicts as conflicts
from gridimpact.plans.inputs import stored_prices
from gridimpact.session import fresh_dir, prepare, tasks_for
from gridimpact.sources import tables



def duplicate_reading_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """reading_id values delivered more than once in the price table."""
    prepare(spark)
    return quality.duplicate_readings(
        tables.read_table(spark, base_dir, "price_intervals", ["reading_id", "source_file", "location"]))


def repeated_interval_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node intervals delivered more than once, across files or as copies."""
    return quality.repeated_intervals(stored_prices(spark, base_dir))


def price_component_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """CAISO readings whose LMP is not the sum of its energy, congestion and loss."""
    prepare(spark)
    return quality.component_mismatches(tables.read_table(
        spark, base_dir, "price_intervals", ["reading_id", "location", "lmp", "energy", "congestion", "loss"]))


def unparseable_time_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price readings with an unreadable interval start, written to their own table.

    Every cohort mean skips exactly these rows, because they carry no instant.
    """
    prepare(spark)
    raw = tables.read_table(spark, base_dir, "price_intervals",
                            ["reading_id", "source_file", "location", "interval_start_local"])
    bad = quality.unreadable_times(raw.withColumn("ts", parse_instant("interval_start_local")))
    path = fresh_dir(spark, "unparseable_time_quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def file_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source file, the intervals it covers and how long after the last one it arrived."""
    return quality.file_arrival_lag(stored_prices(spark, base_dir))


def missing_interval_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node and UTC date, expected window intervals against those delivered."""
    return quality.window_completeness(stored_prices(spark, base_dir))


def window_reading_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per market and UTC date, readable readings, readings in the window and the cohort."""
    return quality.window_reading_counts(stored_prices(spark, base_dir))


def source_file_markets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market and market zone of every source file named in the interval tables."""
    prepare(spark)
    names = tables.read_table(spark, base_dir, "price_intervals", ["source_file"]).unionByName(
        tables.read_table(spark, base_dir, "load_intervals", ["source_file"]))
    counted = names.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select("source_file", market_region("source_file").alias("market_region"),
                          market_tz("source_file").alias("market_tz"), "n_rows")


def registry_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry node ids listed more than once, and how many distinct versions they carry."""
    prepare(spark)
    return conflicts(tables.node_registry(spark, base_dir))


def stale_registry_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry nodes that never appear among the priced locations."""
    prepare(spark)
    reg = tables.node_registry(spark, base_dir).groupBy("node_id").agg(F.count(F.lit(1)).alias("n_registry_rows"))
    priced = tables.read_table(spark, base_dir, "price_intervals", ["location"]).where(
        F.col("location").isNotNull()).distinct()
    return reg.join(priced, reg["node_id"] == priced["location"], "left_anti")


def unregistered_priced_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced nodes that neither the registry nor the places table knows."""
    prepare(spark)
    counted = (
        tables.read_table(spark, base_dir, "price_intervals", ["location"])
        .where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return quality.unknown_nodes(counted, tables.node_registry(spark, base_dir), tables.node_places(spark, base_dir))


def interval_time_parsing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered price reading's interval start as a UTC instant and its market wall clock."""
    prepare(spark)
    raw = tables.read_table(spark, base_dir, "price_intervals", ["reading_id", "source_file", "interval_start_local"])
    # Parsed before the shuffle, as text would be most of it; accepted times are whole seconds.
    parsed = raw.select("reading_id", market_region("source_file").alias("market_region"),
                        F.unix_seconds(parse_instant("interval_start_local")).alias("seconds"))
    ts = F.timestamp_seconds("seconds")
    # Nearly every id is new, so rows are dealt out by id first, to more tasks for larger tables.
    return parsed.repartition(tasks_for(raw), "reading_id").dropDuplicates(["reading_id"]).select(
        "reading_id",
        "market_region",
        ts.alias("ts_utc"),
        # A market's name has the words that its files are known by, and so the same zone.
        wall_clock(ts, market_tz("market_region")).alias("wall_clock"),
        ts.isNotNull().alias("parse_ok"),
    )
