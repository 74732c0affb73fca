"""Column expressions and cohort rules on small hand-built inputs, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridimpact.functions.market import market_region, market_tz
from gridimpact.functions.numbers import format_fixed2, format_whole_grouped, pct_change
from gridimpact.functions.time import parse_instant, wall_clock
from gridimpact.operators import cohort
from gridimpact.study import Study


def test_instant_forms(spark):
    texts = ["2025-10-26 03:05:00-07:00", "2025-10-26T10:05:00Z", "2025-10-26 10:05:00", "2025-10-26T10:05:00+00:00",
             "junk", "", None, "10/26/2025 10:00", "10:00:00", "2025-10-26 10:05:00.5", "2025-02-30 10:00:00",
             " 2025-10-26 10:05:00", "2025-10-26 10:05"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.ts for r in df.select(parse_instant("s").alias("ts")).collect()]
    ok = dt.datetime(2025, 10, 26, 10, 5)
    assert got[:4] == [ok] * 4
    assert got[4:] == [None] * 9


def test_daylight_change_maps_both_instants_to_the_same_wall_time(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 11, 2, 8, 30, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2025, 11, 2, 9, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    got = [r.w for r in df.select(wall_clock("ts", "US/Pacific").alias("w")).collect()]
    assert got == [dt.datetime(2025, 11, 2, 1, 30)] * 2


def test_market_rule(spark):
    names = ["A+B Texas.csv", "texas_ercot_spp.csv", "ERCOT.csv", "pjm.csv", "california_caiso.csv"]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = [(r.m, r.z) for r in df.select(market_region("f").alias("m"), market_tz("f").alias("z")).collect()]
    assert got == [("ERCOT", "US/Central")] * 3 + [("CAISO", "US/Pacific")] * 2


def test_display_formats(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (1234.5,), (-0.001,), (-0.4,), (1234567.891,)], "x double")
    got = [(r.a, r.b) for r in df.select(format_fixed2("x").alias("a"), format_whole_grouped("x").alias("b")).collect()]
    assert got == [("2.67", "3"), ("0.12", "0"), ("1234.50", "1,234"), ("-0.00", "-0"), ("-0.40", "-0"),
                   ("1234567.89", "1,234,568")]


def test_percent_change_guards_zero_and_follows_the_delta_sign(spark):
    df = spark.createDataFrame([(5.0, -10.0), (5.0, 0.0), (5.0, -0.0), (None, 1.0), (1.0, None)], "d double, b double")
    got = [r.p for r in df.select(pct_change("d", "b").alias("p")).collect()]
    assert got == [50.0, None, None, None, None]


def _ts(day, time="11:00:00"):
    return dt.datetime.fromisoformat(f"{day}T{time}").replace(tzinfo=dt.timezone.utc)


def test_cohort_rules(spark):
    e, b = "2025-10-26", "2025-10-19"
    rows = [
        ("A", _ts(e, "10:00:00"), 30.0), ("A", _ts(e, "13:00:00"), 50.0), ("A", _ts(e, "09:59:59"), 999.0),
        ("A", _ts(e, "13:00:00") + dt.timedelta(microseconds=1), 999.0),
        ("A", _ts(b), 10.0), ("A", _ts(b), 10.0), ("A", _ts("2025-10-28"), 40.0), ("A", _ts("2025-10-12"), None),
        ("A", None, 999.0),
        ("NEG", _ts(e), -5.0), ("NEG", _ts(b), -10.0),
        ("ZERO", _ts(e), 5.0), ("ZERO", _ts(b), 0.0),
        ("G", _ts(e), 7.0), ("B", _ts(b), 8.0), ("N", _ts(b), None),
        ("OUT", _ts(b, "20:00:00"), 1.0), (None, _ts(e), 1.0),
    ]
    df = spark.createDataFrame(rows, "entity_id string, ts timestamp, load_mw double").withColumn(
        "market_region", F.lit("CAISO"))
    got = {r.entity_id: (r.game_load_mw, r.baseline_load_mw, r.load_delta_mw, r.load_pct_change)
           for r in cohort.load_impact(df, Study()).collect()}
    assert got == {
        "A": (40.0, 20.0, 20.0, 100.0),
        "NEG": (-5.0, -10.0, 5.0, 50.0),
        "ZERO": (5.0, 0.0, 5.0, None),
        "G": (7.0, None, None, None),
        "B": (None, 8.0, None, None),
        "N": (None, None, None, None),
    }


def test_clock_choice_moves_the_window(spark):
    # 17:30 UTC on the event date is 10:30 Pacific daylight time and 12:30 Central daylight time.
    rows = [("X", "CAISO", "US/Pacific", _ts("2025-10-26", "17:30:00"), 1.0),
            ("Y", "ERCOT", "US/Central", _ts("2025-10-26", "17:30:00"), 2.0)]
    df = spark.createDataFrame(rows, "entity_id string, market_region string, market_tz string, ts timestamp, "
                                     "load_mw double")
    utc = cohort.load_impact(df, Study()).count()
    pacific = {r.entity_id for r in cohort.load_impact(df, Study(clock="US/Pacific")).collect()}
    market = {r.entity_id: r.game_load_mw for r in cohort.load_impact(df, Study(clock="market")).collect()}
    assert utc == 0 and pacific == {"X", "Y"} and market == {"X": 1.0, "Y": 2.0}


def test_study_rejects_an_inverted_window():
    with pytest.raises(ValueError):
        Study(start="13:00:00", end="10:00:00")
