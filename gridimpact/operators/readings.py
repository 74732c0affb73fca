"""Typed, role-bound readings from the stored interval tables.

Every reading gets a parsed UTC instant ``ts``, its market and market zone. Price readings take
``spp`` when present, else ``lmp``; components are kept only where there is no ``spp``. NaN is
treated as missing everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridimpact.functions.market import market_region, market_tz, system_total_id
from gridimpact.functions.numbers import nan_to_null
from gridimpact.functions.time import parse_instant

PRICE_MEASURES = ("price", "congestion", "loss")
LOAD_MEASURES = ("load_mw",)


def price_readings(intervals: DataFrame) -> DataFrame:
    """reading_id, source_file, location, received_at, ts, market_region, market_tz, price, congestion, loss."""
    spp = nan_to_null("spp")
    lmp = nan_to_null("lmp")
    has_spp = spp.isNotNull()
    return intervals.select(
        "reading_id",
        "source_file",
        "location",
        "received_at",
        parse_instant("interval_start_local").alias("ts"),
        market_region("source_file").alias("market_region"),
        market_tz("source_file").alias("market_tz"),
        F.coalesce(spp, lmp).alias("price"),
        F.when(~has_spp, nan_to_null("congestion")).alias("congestion"),
        F.when(~has_spp, nan_to_null("loss")).alias("loss"),
    )


def load_readings(intervals: DataFrame) -> DataFrame:
    """reading_id, source_file, received_at, ts, market_region, market_tz, entity_id, is_system, load_mw."""
    market = market_region("source_file")
    return intervals.select(
        "reading_id",
        "source_file",
        "received_at",
        parse_instant("interval_start_local").alias("ts"),
        market.alias("market_region"),
        market_tz("source_file").alias("market_tz"),
        F.coalesce(F.col("zone"), system_total_id(market)).alias("entity_id"),
        F.col("zone").isNull().alias("is_system"),
        nan_to_null("load").alias("load_mw"),
    )

