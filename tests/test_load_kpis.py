"""Headline figures of the load view on rows made up for the test."""

from __future__ import annotations

from gridimpact.operators.kpis import load_kpis
from gridimpact.plans.regions import load_view_kpis

SCHEMA = "entity_id string, market_region string, load_delta_mw double"
ORDER = ["entity_id", "market_region"]


def _figures(spark, rows):
    return [tuple(r) for r in load_kpis(spark.createDataFrame(rows, SCHEMA), ORDER).collect()]


def test_first_matching_row_counts(spark):
    rows = [("b", "CAISO", 7.0), ("a", "california", -1234.5), ("c", None, 1.0), ("d", "North Texas", -0.3)]
    assert _figures(spark, rows) == [("CAISO Load Delta", -1234.5, "-1,234 MW"), ("ERCOT Load Delta", -0.3, "-0 MW")]


def test_unknown_load_of_the_first_row_stays_unknown(spark):
    rows = [("a", "CAISO", None), ("b", "CAISO", 5.0), ("a", "ERCOT", float("nan"))]
    assert _figures(spark, rows) == [("CAISO Load Delta", None, None), ("ERCOT Load Delta", None, None)]
    assert _figures(spark, []) == [("CAISO Load Delta", None, None), ("ERCOT Load Delta", None, None)]


def test_combined_table_stands_in_without_loads(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/load_intervals.parquet").limit(0).write.parquet(f"{tmp_path}/load_intervals.parquet")
    metrics = [("Load", "Texas", None, 1.0), ("Load", "Texas", 1500.5, 1.0), ("Price", "CAISO", 3.0, 1.0)]
    schema = "category string, entity_id string, delta_value double, pct_change double"
    spark.createDataFrame(metrics, schema).write.parquet(f"{tmp_path}/impact_metrics.parquet")
    found = {r.label: r.value for r in load_view_kpis(spark, str(tmp_path)).collect()}
    assert found == {"CAISO Load Delta": None, "ERCOT Load Delta": "1,500 MW"}
    assert load_view_kpis(spark, sf0001).count() == 2
