"""Load map jobs: region bars, region outline layers, and the combined-metrics fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridimpact.functions.numbers import nan_to_null
from gridimpact.operators import kpis, regions
from gridimpact.operators.outlines import locate_nodes
from gridimpact.plans.impact import load_summary_frame
from gridimpact.session import prepare
from gridimpact.sources import tables
from gridimpact.sources.geojson import feature_documents
from gridimpact.sources.geojson import region_features as flatten_features


def region_load_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per market region with its load change, labels and stacked bar heights."""
    return regions.region_load_comparison(spark, load_summary_frame(spark, base_dir))


def region_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored region outline documents flattened into one row per GeoJSON feature."""
    prepare(spark)
    return flatten_features(tables.region_shapes(spark, base_dir))


def region_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region outline features with elevation, load difference and fill colour of their market."""
    features = region_features(spark, base_dir)
    return regions.region_layer(spark, features, region_load_comparison(spark, base_dir))


def load_summary_from_combined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fallback load summary from the combined long metrics table."""
    prepare(spark)
    return regions.load_from_combined(tables.impact_metrics(spark, base_dir))


def load_view_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each market's load change labelled in MW; from the combined table when no loads are stored."""
    prepare(spark)
    if tables.load_intervals(spark, base_dir).isEmpty():
        load = nan_to_null("load_delta_mw")
        order = ["market_region", load.isNull().alias("unknown"), load.alias("load")]
        return kpis.load_kpis(load_summary_from_combined(spark, base_dir), order)
    return kpis.load_kpis(load_summary_frame(spark, base_dir), ["entity_id", "market_region"])


def region_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combined-table load rows assigned to the California and Texas map regions."""
    rows = load_summary_from_combined(spark, base_dir)
    return regions.match_region(rows).select("market_region", "load_delta_mw", "region")


def region_layer_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region outline features as GeoJSON documents carrying their market's load change."""
    prepare(spark)
    features = feature_documents(tables.region_shapes(spark, base_dir))
    return regions.region_layer_documents(spark, features, region_load_comparison(spark, base_dir))


def node_region_from_outline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The map region that each node lies in, beside the states it is listed in."""
    prepare(spark)
    features = feature_documents(tables.region_shapes(spark, base_dir))
    return locate_nodes(tables.node_registry(spark, base_dir), tables.node_places(spark, base_dir), features)
