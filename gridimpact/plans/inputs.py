"""Typed readings from the stored interval tables, the starting point of most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridimpact.operators.readings import load_readings, price_readings
from gridimpact.session import prepare
from gridimpact.sources import tables


def stored_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price readings of ``price_intervals``: parsed instant, market, price and components."""
    prepare(spark)
    return price_readings(tables.price_intervals(spark, base_dir))


def stored_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load readings of ``load_intervals``: parsed instant, market, entity and load."""
    prepare(spark)
    return load_readings(tables.load_intervals(spark, base_dir))
