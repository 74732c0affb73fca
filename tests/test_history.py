"""The curated price history and day significance on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridimpact.operators.history import clean_deliveries
from gridimpact.operators.significance import day_significance
from gridimpact.plans.season import curated_price_history
from gridimpact.sources.tables import PRICE_SCHEMA


def _write(spark, folder, name, rows):
    """Rows are (reading_id, source_file, location, interval start, lmp, day of receipt)."""
    full = [(i, file, node, at, lmp, None, None, None, None, dt.datetime(2025, 11, day, tzinfo=dt.timezone.utc)) for i, file, node, at, lmp, day in rows]
    spark.createDataFrame(full, PRICE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_latest_prices_win_and_a_second_run_changes_nothing(spark, tmp_path):
    at = "2025-10-26 10:00:00Z"
    copies = [(1, "caiso.csv", " node_a ", at, 5.0, 1)] * 3
    _write(spark, tmp_path, "price_intervals", [*copies, (2, "caiso.csv", "NODE_A", at, 6.0, 2), (3, "caiso.csv", "NODE_A", at, None, 9), (4, "texas.csv", "NODE_A", at, 7.0, 1), (5, "caiso.csv", "x", "noon", 1.0, 1)])
    _write(spark, tmp_path, "season_prices", [(2, "late caiso.csv", "node_a", "2025-10-26T03:00:00-07:00", 8.0, 2), (6, "caiso.csv", "  ", at, 1.0, 1), (7, "caiso.csv", None, at, 1.0, 1)])
    out = str(tmp_path / "out")
    first = sorted(map(tuple, curated_price_history(spark, str(tmp_path), out).collect()))
    assert [(r[0], r[1], r[3], r[7], r[8]) for r in first] == [("CAISO", "NODE_A", 8.0, "late caiso.csv", 4), ("ERCOT", "NODE_A", 7.0, "texas.csv", 1)]
    assert sorted(map(tuple, curated_price_history(spark, str(tmp_path), out).collect())) == first
    assert {(r.reading_id, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()} == {(5, "unreadable_time"), (6, "no_location"), (7, "no_location")}
    assert "PartitionFilters: [isnotnull(utc_date" in spark.read.parquet(f"{out}/history").where(F.col("utc_date") == "2025-10-26")._jdf.queryExecution().toString()


def test_names_are_put_in_capitals_once(spark):
    # Made up for the test: outer spaces go, tabs and letters beyond a-z stay.
    names = [" node_a ", "\tb", "straße é", "   ", "", None]
    rows = [(name, dt.datetime(2025, 10, 26)) for name in names] + [("late", None)]
    cleaned = clean_deliveries(spark.createDataFrame(rows, "location string, ts timestamp"))
    usable = cleaned.where(F.col("reason").isNull())
    assert [r.location for r in usable.collect()] == ["NODE_A", "\tB", "STRAßE é"]
    assert [(r.location, r.reason) for r in cleaned.where(F.col("reason").isNotNull()).collect()] == [
        ("", "no_location"), ("", "no_location"), (None, "no_location"), ("LATE", "unreadable_time")]
    assert usable._jdf.queryExecution().optimizedPlan().toString().count("translate(") == 1


def test_p_and_q_values_by_hand(spark):
    days = {"moved": [9, 1, 2, 3], "same": [4, 4, 4, 4], "usual": [2, 1, 2, 3], "only": [5], "absent": [None, 1]}
    rows = [(1, node, day, float(x) if x is not None else None) for node, values in days.items() for day, x in enumerate(values)]
    found = {r.location: (r.n_days, r.shift, round(r.p_value, 9), round(r.q_value, 9)) for r in day_significance(spark.createDataFrame(rows, "event_id long, location string, day int, price double")).collect()}
    assert found == {"moved": (4, 7.0, 0.25, 1.0), "same": (4, 0.0, 1.0, 1.0), "usual": (4, 0.0, 1.0, 1.0), "only": (1, None, 1.0, 1.0)}
