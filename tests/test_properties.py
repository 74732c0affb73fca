"""Properties of the cohort summary on random inputs with odd rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridimpact.operators import cohort
from gridimpact.study import Study

UTC = dt.timezone.utc
DAYS = [dt.date(2025, 10, 12), dt.date(2025, 10, 19), dt.date(2025, 10, 26), dt.date(2025, 11, 2)]


def _random_rows(seed: int, n: int = 600):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        day = DAYS[rng.integers(len(DAYS))]
        minutes = int(rng.integers(0, 24 * 60))
        ts = dt.datetime.combine(day, dt.time(0, 0), tzinfo=UTC) + dt.timedelta(minutes=minutes)
        loc = [None, "HUB", "N1", "N2", "n1 ", "N3"][int(rng.integers(6))]
        price = [None, float("nan"), float(rng.normal(40, 15))][int(rng.choice(3, p=[0.05, 0.05, 0.9]))]
        rows.append((i, loc, ts if rng.random() > 0.02 else None, price))
    return rows


SCHEMA = "reading_id long, location string, ts timestamp, price double"


def _summary(spark, rows, partitions=None):
    df = spark.createDataFrame(rows, SCHEMA)
    if partitions:
        df = df.repartition(partitions)
    df = df.withColumn("price", F.nanvl("price", F.lit(None).cast("double"))).withColumn(
        "congestion", F.lit(None).cast("double")).withColumn("loss", F.lit(None).cast("double"))
    return {r.location: r for r in cohort.nodal_impact(df, Study()).collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, str):
        return a == b
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_row_order_and_partitioning_do_not_matter(spark, seed):
    rows = _random_rows(seed)
    a = _summary(spark, rows)
    b = _summary(spark, list(reversed(rows)), partitions=7)
    assert set(a) == set(b)
    for k in a:
        assert all(_close(x, y) for x, y in zip(a[k], b[k]))


@pytest.mark.parametrize("seed", [4, 5])
def test_rows_outside_the_window_change_nothing(spark, seed):
    rows = _random_rows(seed)
    extra = [(10_000 + i, "N1", dt.datetime(2025, 10, 26, 9, 59, 59, tzinfo=UTC), 1e6) for i in range(5)]
    extra += [(20_000 + i, "N2", dt.datetime(2025, 10, 19, 13, 0, 0, 1, tzinfo=UTC), -1e6) for i in range(5)]
    a, b = _summary(spark, rows), _summary(spark, rows + extra)
    assert set(a) == set(b)
    for k in a:
        assert all(_close(x, y) for x, y in zip(a[k], b[k]))


@pytest.mark.parametrize("seed", [6, 7])
def test_a_constant_shift_leaves_the_delta_unchanged(spark, seed):
    rows = _random_rows(seed)
    shifted = [(i, loc, ts, None if p is None else p + 1000.0) for i, loc, ts, p in rows]
    a, b = _summary(spark, rows), _summary(spark, shifted)
    for k in a:
        if a[k].price_delta is not None:
            assert b[k].price_delta == pytest.approx(a[k].price_delta, abs=1e-7)


@pytest.mark.parametrize("seed", [8, 9])
def test_fused_aggregate_equals_two_aggregates_and_an_outer_join(spark, seed):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("price", F.nanvl("price", F.lit(None).cast("double")))
    w = cohort.windowed(df, Study(), ["location"])
    game = w.where("is_game").groupBy("location").agg(F.avg("price").alias("game_price"))
    base = w.where("not is_game").groupBy("location").agg(F.avg("price").alias("baseline_price"))
    joined = {r.location: r for r in game.join(base, "location", "full").collect()}
    fused = _summary(spark, rows)
    assert set(joined) == set(fused)
    for k, r in joined.items():
        assert _close(fused[k].game_price, r.game_price) and _close(fused[k].baseline_price, r.baseline_price)
