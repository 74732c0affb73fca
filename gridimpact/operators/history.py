"""One clean price history from deliveries that overlap, repeat and correct each other."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridimpact.session import tasks_for

HISTORY_KEY = ("market_region", "location", "ts_utc")


def clean_deliveries(readings: DataFrame) -> DataFrame:
    """Price readings with ``location`` trimmed and in capitals, ``ts_utc``, and the ``reason`` why one can't be used."""
    location = F.trim("location")
    # The reason needs no capitals: a filter on it would put every name in capitals once more.
    reason = F.when(F.col("ts").isNull(), "unreadable_time").when(F.coalesce(location, F.lit("")) == "", "no_location")
    capitals = F.translate(location, ascii_lowercase, ascii_uppercase)
    return readings.withColumns({"location": capitals, "reason": reason}).withColumnRenamed("ts", "ts_utc")


def price_history(deliveries: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per market, location and instant: the values of its latest reading with a price.

    Readings without a price come after all others; of equally late ones the highest reading_id
    counts, then the highest ``rank`` of their table. ``n_readings`` counts readings, each once
    however often it was delivered. ``tasks`` share the work; by default the rows are counted for it.
    """
    values = ["price", "congestion", "loss", "source_file"]
    newest = F.struct(F.col("price").isNotNull().alias("priced"), "received_at", "reading_id", "rank", *values)
    dealt = deliveries.repartition(tasks or tasks_for(deliveries), *HISTORY_KEY)
    # Copies go first: they share all values.
    once = dealt.groupBy(*HISTORY_KEY, "rank", "reading_id").agg(F.max(newest).alias("newest"))
    kept = once.groupBy(*HISTORY_KEY).agg(F.max("newest").alias("newest"), F.count("*").alias("n_readings"))
    return kept.select(*HISTORY_KEY, "newest.price", "newest.congestion", "newest.loss", "newest.received_at", "newest.source_file", "n_readings")
