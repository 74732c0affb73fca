"""Statistical jobs checked against brute force, exact round trips and planted effects."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from gridimpact.operators import cohort
from gridimpact.operators.counterfactual import counterfactual_departure
from gridimpact.operators.resampling import bootstrap_shift
from gridimpact.plans import quality
from gridimpact.plans.inputs import stored_loads, stored_prices
from gridimpact.sources.tables import PRICE_SCHEMA
from tests.frames import reference_sql

UTC = dt.timezone.utc


def test_interval_time_parsing_of_repeated_and_unreadable_rows(spark, tmp_path):
    # Made up for the test: each reading comes twice; the first two lie in the hour that autumn repeats.
    rows = [(1, "caiso.csv", "2025-11-02 01:30:00-07:00"), (2, "caiso.csv", "2025-11-02T09:30:00"), (3, "Texas.csv", "1969-12-31 23:59:59Z"),
            (4, "ercot.csv", "noon"), (5, None, None), (6, "", "2025-02-30 10:00:00Z")]
    spark.createDataFrame([(i, file, None, at, *[None] * 6) for i, file, at in rows * 2], PRICE_SCHEMA).write.parquet(f"{tmp_path}/price_intervals.parquet")
    got = quality.interval_time_parsing(spark, str(tmp_path)).selectExpr(
        "reading_id", "market_region", "date_format(ts_utc, 'yyyy-MM-dd HH:mm:ss')", "date_format(wall_clock, 'yyyy-MM-dd HH:mm:ss')", "parse_ok")
    assert sorted(map(tuple, got.collect())) == [
        (1, "CAISO", "2025-11-02 08:30:00", "2025-11-02 01:30:00", True),
        (2, "CAISO", "2025-11-02 09:30:00", "2025-11-02 01:30:00", True),
        (3, "ERCOT", "1969-12-31 23:59:59", "1969-12-31 17:59:59", True),
        (4, "ERCOT", None, None, False), (5, "CAISO", None, None, False), (6, "CAISO", None, None, False)]


def _clip(values: np.ndarray):
    kept, rounds = values.copy(), 0
    while True:
        mu, sigma = kept.mean(), kept.std()
        keep = np.abs(kept - mu) <= 3 * sigma
        if keep.all():
            return mu, len(kept), len(values) - len(kept), rounds
        kept, rounds = kept[keep], rounds + 1


def test_sigma_clipping_removes_planted_spikes(spark):
    rng = np.random.default_rng(3)
    calm = rng.normal(40.0, 1.0, 400)
    rows = [("N", float(v)) for v in calm] + [("N", 2500.0), ("N", -900.0)]
    df = spark.createDataFrame(rows, "location string, value double")
    from gridimpact.operators.robust import sigma_clip

    r = sigma_clip(df).collect()[0]
    mu, kept, removed, rounds = _clip(np.array([v for _, v in rows]))
    assert removed >= 2 and (r.kept, r.removed, r.rounds) == (kept, removed, rounds)
    assert abs(r.baseline_mean - 40.0) < 0.2


def _readings(spark, rows):
    return spark.createDataFrame(
        rows, "reading_id long, location string, ts timestamp, price double, market_region string")


def test_bootstrap_interval_covers_a_planted_shift(spark):
    rng = np.random.default_rng(11)
    rows, rid = [], 0
    for day, shift in ((dt.date(2025, 10, 26), 5.0), (dt.date(2025, 10, 19), 0.0), (dt.date(2025, 10, 12), 0.0)):
        for minute in range(0, 180, 1):
            ts = dt.datetime.combine(day, dt.time(10, 0), tzinfo=UTC) + dt.timedelta(minutes=minute)
            rows.append((rid, "N", ts, float(30.0 + shift + rng.normal(0, 2.0)), "CAISO"))
            rid += 1
    r = bootstrap_shift(_readings(spark, rows)).collect()[0]
    assert r.ci_low < 5.0 < r.ci_high
    assert r.ci_high - r.ci_low < 2.0
    assert r.replicates == 200 and r.n_game == 180 and r.n_baseline == 360


def test_counterfactual_follows_the_baseline_trend(spark):
    rows = []
    days = [dt.date(2025, 9, 28), dt.date(2025, 10, 5), dt.date(2025, 10, 12), dt.date(2025, 10, 19),
            dt.date(2025, 10, 26)]
    for d in days:
        k = (d - days[0]).days
        for minute in range(0, 181, 5):
            ts = dt.datetime.combine(d, dt.time(10, 0), tzinfo=UTC) + dt.timedelta(minutes=minute)
            trend = 20000.0 - 30.0 * k + 2.0 * minute
            planted = 250.0 if d == dt.date(2025, 10, 26) else 0.0
            rows.append(("Z", "CAISO", ts, trend + planted))
    df = spark.createDataFrame(rows, "entity_id string, market_region string, ts timestamp, load_mw double")
    r = counterfactual_departure(df, ["entity_id", "market_region"]).collect()[0]
    assert r.n_baseline_days == 4 and r.n_slots == 37
    assert r.departure_mw == pytest.approx(250.0, abs=1e-6)
    assert r.expected_load_mw == pytest.approx(20000.0 - 30.0 * 28 + 180.0, abs=1e-6)


def test_counterfactual_predicts_held_out_days(spark, data_root):
    """Each non-event day in turn is held out and predicted from the other non-event days."""
    from pyspark.sql import functions as F

    from gridimpact.functions.time import wall_date
    from gridimpact.study import Study

    base = os.path.join(data_root, "sf0.1")
    readings = stored_loads(spark, base).where(F.col("ts").isNotNull())
    day = wall_date(F.unix_micros("ts"))
    others = readings.where(day != F.lit(dt.date(2025, 10, 26)))
    days = sorted(r[0] for r in others.select(day.alias("d")).distinct().collect())
    held_out = [d for d in days[1:-1] if d.weekday() == 6][:3]
    assert held_out
    errors = []
    for d in held_out:
        study = Study(event_date=d.isoformat())
        for r in counterfactual_departure(others, ["entity_id", "market_region"], study=study).collect():
            if r.n_baseline_days >= 2:
                errors.append(abs(r.departure_pct))
    assert errors and float(np.mean(errors)) < 10.0
