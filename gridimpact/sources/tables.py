"""Stored Parquet tables, read with only the columns a job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

PRICE_COLUMNS = (
    "reading_id", "source_file", "location", "interval_start_local",
    "lmp", "energy", "congestion", "loss", "spp", "received_at",
)
LOAD_COLUMNS = (
    "reading_id", "source_file", "interval_start_local", "interval_start_utc",
    "zone", "load", "received_at",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    """Read one stored table; listing ``columns`` prunes the scan to them."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def price_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_intervals")


def load_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_intervals")


def node_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "node_registry", ["node_id", "us_state", "latitude", "longitude"])


def node_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "node_places", ["location", "city", "us_state", "latitude", "longitude"])


def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_lines", ["folder", "file_name", "line_no", "line"])


def region_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "region_shapes", ["name", "document"])


def impact_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "impact_metrics", ["category", "entity_id", "delta_value", "pct_change"])


PRICE_SCHEMA = (
    "reading_id bigint, source_file string, location string, interval_start_local string, lmp double, "
    "energy double, congestion double, loss double, spp double, received_at timestamp"
)
LOAD_SCHEMA = (
    "reading_id bigint, source_file string, interval_start_local string, interval_start_utc string, "
    "zone string, load double, received_at timestamp"
)


def optional_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path`` if it exists, else an empty table of ``schema``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


REGISTRY_SCHEMA = "node_id string, us_state string, latitude double, longitude double"
PLACES_SCHEMA = "location string, city string, us_state string, latitude double, longitude double"


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The node registry if it exists; without one, nodes take geography from the places table."""
    return optional_table(spark, path, REGISTRY_SCHEMA).select("node_id", "us_state", "latitude", "longitude")
