"""Edge cases with expected values written by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridimpact.functions.numbers import parse_number
from gridimpact.functions.time import parse_instant
from gridimpact.operators import cohort, profiles, quality
from gridimpact.plans import impact
from gridimpact.plans.profiles import approx_distinct_nodes
from gridimpact.sources.tables import PLACES_SCHEMA, PRICE_SCHEMA, REGISTRY_SCHEMA
from gridimpact.streaming.impact_stream import nodal_summary_from_updates
from gridimpact.study import Study

EVENING = Study(event_date="2025-10-26", start="18:00:00", end="21:00:00", clock="US/Pacific")


def _price_tables(spark, folder, rows):
    """A tables folder whose price readings are (location, interval start, lmp)."""
    given = spark.createDataFrame([(i, "caiso.csv", *row) for i, row in enumerate(rows)], "reading_id long, source_file string, location string, interval_start_local string, lmp double")
    missing = [f for f in StructType.fromDDL(PRICE_SCHEMA).fields if f.name not in given.columns]
    given.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing)).write.parquet(f"{folder}/price_intervals.parquet")
    return str(folder)


def test_text_with_a_final_line_break_is_no_instant(spark):
    row = spark.createDataFrame([("2025-10-26T10:00:00Z\n", "2025-10-26T10:00:00Z")], "bad string, good string").select(parse_instant("bad"), parse_instant("good")).first()
    assert row[0] is None and row[1] is not None


@pytest.mark.parametrize("text, value", [("5d", None), ("5f", None), ("0x1p3", None), ("5", 5.0), (" -1.5e2 ", -150.0), (".5", 0.5), ("5.", 5.0), ("nan", None)])
def test_only_decimal_text_is_a_number(spark, text, value):
    assert spark.createDataFrame([(text,)], "x string").select(parse_number("x")).first()[0] == value


def test_opposite_days_leave_a_zero_baseline(spark):
    days = [("n", dt.date(2025, 10, d), total, 1) for d, total in ((5, 5.0), (12, -5.0), (19, 0.1))]
    rows = {r.event_date.day: r for r in profiles.all_dates_as_event(spark.createDataFrame(days, "location string, utc_date date, price_sum double, n_prices long")).collect()}
    assert rows[19].baseline_price == 0.0 and rows[19].price_pct_change is None


def test_a_result_outlives_the_next_run_and_empty_names_count(spark, tmp_path):
    first_tables = _price_tables(spark, tmp_path / "a", [("", "2025-10-26 10:00:00", 3.0), ("x\ny", "2025-10-26 10:00:00", 1.0)])
    other_tables = _price_tables(spark, tmp_path / "b", [("z", "2025-10-26 10:00:00", 9.0)])
    for folder in (first_tables, other_tables):
        spark.createDataFrame([], REGISTRY_SCHEMA).write.parquet(f"{folder}/node_registry.parquet")
        spark.createDataFrame([], PLACES_SCHEMA).write.parquet(f"{folder}/node_places.parquet")
    first = impact.nodal_impact_summary(spark, first_tables)
    impact.nodal_impact_summary(spark, other_tables)
    assert {(r.location, r.game_price) for r in first.collect()} == {("", 3.0), ("x\ny", 1.0)}
    assert approx_distinct_nodes(spark, first_tables).first().approx_nodes == 2


def test_a_stream_without_window_rows_has_an_empty_summary(spark, tmp_path):
    (tmp_path / "updates").mkdir()
    assert nodal_summary_from_updates(spark, str(tmp_path / "updates")).count() == 0


def test_every_report_follows_the_clock_of_the_study(spark):
    at = [dt.datetime(2025, 10, d, 2, 0, tzinfo=dt.timezone.utc) for d in (20, 27)]  # 19:00 the day before in California
    readings = spark.createDataFrame([("n", "CAISO", t, p) for t, p in zip(at, (10.0, 30.0))], "location string, market_region string, ts timestamp, price double")
    assert cohort.cohort_state(readings, ["location"], ["price"], EVENING).first().game_price_sum == 30.0
    assert profiles.event_day_rank(profiles.daily_window_means(readings, EVENING), EVENING).first().rank_desc == 1
    assert {r.utc_date.day for r in quality.window_completeness(readings, EVENING).collect()} == {19, 26}
    assert {(r.utc_date.day, r.cohort) for r in quality.window_reading_counts(readings, EVENING).collect()} == {(19, "baseline"), (26, "game")}


def test_the_arrival_filter_reaches_the_scan(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/price_intervals.parquet").where(impact.received_late())
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(received_at" in plan
