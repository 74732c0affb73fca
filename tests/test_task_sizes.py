"""Jobs over all readings give each task a bounded number of them; all rows here are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridimpact import session
from gridimpact.operators.quality import duplicate_readings, repeated_intervals
from gridimpact.operators.resampling import bootstrap_shift
from gridimpact.plans.quality import interval_time_parsing
from gridimpact.plans.season import curated_price_history

UTC = dt.timezone.utc
NODES = 2000


@pytest.fixture
def small_tasks(monkeypatch):
    """As many tasks for a few thousand rows as there are for many millions."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)


def tasks_used(df) -> int:
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def write_prices(spark, folder, name):
    """One reading of each node at one instant, as the table ``name``."""
    spark.range(NODES).select(
        F.col("id").alias("reading_id"), F.lit("caiso.csv").alias("source_file"), F.format_string("N%d", "id").alias("location"),
        F.lit("2025-10-26 10:00:00Z").alias("interval_start_local"), *(F.lit(1.0).alias(c) for c in ("lmp", "energy", "congestion", "loss")),
        F.lit(None).cast("double").alias("spp"), F.timestamp_seconds(F.lit(0)).alias("received_at"),
    ).write.parquet(f"{folder}/{name}.parquet")


def test_repeated_intervals_use_more_tasks_for_more_rows(spark, small_tasks):
    readings = spark.range(2 * NODES).select(
        F.format_string("N%d", F.col("id") % NODES).alias("location"), F.timestamp_seconds(F.col("id") % NODES).alias("ts"),
        F.lit("caiso.csv").alias("source_file"), F.lit(1.0).alias("price"))
    found = repeated_intervals(readings)
    assert found.count() == NODES
    assert tasks_used(found) > 30


def test_repeated_intervals_count_distinct_files_and_prices(spark):
    at = dt.datetime(2025, 10, 26, 10, tzinfo=UTC)
    rows = [("A", at, f, p) for f, p in (("x", 1.0), ("x", 2.0), ("y", 2.0), (None, None), ("y", None))]
    rows += [("B", at, "x", None), ("B", at, None, None), ("C", at, "x", 0.0), ("C", at, "x", -0.0), ("D", at, "x", 1.0), (None, at, "x", 1.0), (None, at, "x", 1.0)]
    found = repeated_intervals(spark.createDataFrame(rows, "location string, ts timestamp, source_file string, price double"))
    assert {tuple(r)[:1] + tuple(r)[2:] for r in found.collect()} == {("A", 5, 2, 2, 1.0, 2.0), ("B", 2, 1, 0, None, None), ("C", 2, 1, 1, 0.0, 0.0)}


def test_time_parsing_uses_more_tasks_for_more_rows(spark, small_tasks, tmp_path):
    write_prices(spark, tmp_path, "price_intervals")
    parsed = interval_time_parsing(spark, str(tmp_path))
    assert parsed.where("parse_ok").count() == NODES
    assert tasks_used(parsed) > 15


def test_one_date_of_the_price_history_is_written_by_several_tasks(spark, small_tasks, tmp_path):
    for name in ("price_intervals", "season_prices"):
        write_prices(spark, tmp_path, name)
    history = curated_price_history(spark, str(tmp_path), str(tmp_path / "out"))
    assert history.where("n_readings = 2").count() == NODES
    assert len(list((tmp_path / "out/history").glob("*/utc_date=2025-10-26/*.parquet"))) > 15


def test_duplicate_readings_use_more_tasks_for_more_rows(spark, small_tasks):
    found = duplicate_readings(spark.range(2 * NODES).select(
        (F.col("id") % NODES).alias("reading_id"), F.lit("caiso.csv").alias("source_file"), F.lit("N").alias("location")))
    assert found.where("n_copies = 2").count() == NODES
    assert tasks_used(found) > 30


def test_bootstrap_uses_more_tasks_for_more_nodes(spark, small_tasks):
    at = F.lit(dt.datetime(2025, 10, 26, 10, tzinfo=UTC))
    found = bootstrap_shift(spark.range(NODES).select(
        F.format_string("N%d", "id").alias("location"), at.alias("ts"), F.lit(1.0).alias("price")), replicates=3)
    assert found.where("game_price = 1").count() == NODES
    assert tasks_used(found) > 15
