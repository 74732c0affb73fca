"""Data-quality reports over delivered readings: copies, repeats, gaps, lags and strays.

Reports by node, file or day are aggregates with map-side combining, so a hub node or a huge file
that holds a large share of the rows is pre-reduced in every task before anything is shuffled.
Reports by reading or node interval have almost as many keys as rows. Combining would only fill
memory there, so rows are first dealt out by key, to more tasks for larger tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridimpact.functions.time import in_window, study_zone, wall_date, wall_micros
from gridimpact.session import tasks_for
from gridimpact.study import DEFAULT_STUDY, Study

MICROS_PER_HOUR = 3_600_000_000
# Tolerance for an LMP to count as the sum of its components, $/MWh.
COMPONENT_TOLERANCE = 0.0001


def duplicate_readings(intervals: DataFrame) -> DataFrame:
    """reading_id delivered more than once, with its file, node and number of copies."""
    return (
        intervals.repartition(tasks_for(intervals), "reading_id")
        .groupBy("reading_id")
        .agg(
            F.min("source_file").alias("source_file"),
            F.min("location").alias("location"),
            F.count(F.lit(1)).alias("n_copies"),
        )
        .where(F.col("n_copies") >= 2)
    )


def repeated_intervals(readings: DataFrame) -> DataFrame:
    """(location, instant) delivered at least twice, and whether the delivered prices agree."""
    keys = ["location", "ts_utc"]
    usable = readings.where(F.col("location").isNotNull() & F.col("ts").isNotNull())
    dealt = usable.select("location", F.col("ts").alias("ts_utc"), "source_file", "price").repartition(tasks_for(readings), *keys)
    interval = Window.partitionBy(*keys)
    repeated = dealt.withColumn("n_rows", F.count(F.lit(1)).over(interval)).where(F.col("n_rows") >= 2)
    # The highest rank is the number of distinct values. Distinct counts would copy every row for each of the two.
    ranks = {c: F.when(F.col(c).isNotNull(), F.dense_rank().over(interval.orderBy(F.asc_nulls_last(c)))) for c in ("source_file", "price")}
    ranked = repeated.withColumn("file_no", ranks["source_file"]).withColumn("price_no", ranks["price"])
    return ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.max("file_no"), F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce(F.max("price_no"), F.lit(0)).cast("bigint").alias("n_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def component_mismatches(intervals: DataFrame, tolerance: float = COMPONENT_TOLERANCE) -> DataFrame:
    """Readings whose LMP differs from energy + congestion + loss by more than ``tolerance``, copies once."""
    parts = ("lmp", "energy", "congestion", "loss")
    cond = F.lit(True)
    for p in parts:
        cond = cond & F.col(p).isNotNull() & ~F.isnan(p)
    total = F.col("energy") + F.col("congestion") + F.col("loss")
    checked = intervals.where(cond).select(
        "reading_id", "location", "lmp", total.alias("component_sum"), (F.col("lmp") - total).alias("gap")
    )
    return checked.where(F.abs("gap") > F.lit(tolerance)).distinct()


def unreadable_times(readings_with_text: DataFrame) -> DataFrame:
    """Readings whose interval start cannot be read; copies, equal in every column, come once."""
    return (
        readings_with_text.where(F.col("ts").isNull())
        .select("reading_id", "source_file", "location", F.col("interval_start_local").alias("raw_text"))
        .distinct()
    )


def file_arrival_lag(readings: DataFrame) -> DataFrame:
    """Per source file: rows, span of intervals covered, arrival time and hours of lag."""
    agg = readings.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ts").alias("first_interval"),
        F.max("ts").alias("last_interval"),
        F.max("received_at").alias("received_at"),
    )
    lag = (F.unix_micros("received_at") - F.unix_micros("last_interval")) / F.lit(float(MICROS_PER_HOUR))
    return agg.select("source_file", "n_rows", "first_interval", "last_interval", "received_at",
                      F.when(F.col("last_interval").isNotNull(), lag).alias("lag_hours"))


def window_completeness(readings: DataFrame, study: Study = DEFAULT_STUDY, step_minutes: int = 5) -> DataFrame:
    """Per (location, date on the study's clock): distinct window instants delivered, missing and off-grid ones."""
    expected = (study.end_micros - study.start_micros) // (step_minutes * 60_000_000) + 1
    micros = wall_micros("ts", study_zone(study))
    inside = readings.where(F.col("location").isNotNull() & in_window(micros, study))
    off_grid = F.pmod(micros, F.lit(step_minutes * 60_000_000)) != 0
    agg = inside.groupBy("location", wall_date(micros).alias("utc_date")).agg(
        F.count_distinct("ts").alias("present"),
        F.count_distinct(F.when(off_grid, F.col("ts"))).alias("off_grid"),
    )
    return agg.select("location", "utc_date", "present", (F.lit(expected) - F.col("present")).alias("missing"),
                      "off_grid")


def window_reading_counts(readings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per (market, date on the study's clock): readable readings, those inside the window, and the cohort."""
    micros = wall_micros("ts", study_zone(study))
    inside = in_window(micros, study)
    agg = readings.where(F.col("ts").isNotNull()).groupBy("market_region", wall_date(micros).alias("utc_date")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count(F.when(inside, F.lit(1))).alias("n_window"))
    cohort = F.when(F.col("utc_date") == F.lit(study.event_day), F.lit("game")).otherwise(F.lit("baseline"))
    return agg.withColumn("cohort", cohort)


def unknown_nodes(locations: DataFrame, registry: DataFrame, places: DataFrame) -> DataFrame:
    """Rows of ``locations`` whose location is in neither the registry nor the places table."""
    reg = registry.select(F.col("node_id").alias("location")).where(F.col("location").isNotNull()).distinct()
    plc = places.select("location").where(F.col("location").isNotNull()).distinct()
    return locations.join(reg, "location", "left_anti").join(plc, "location", "left_anti")

