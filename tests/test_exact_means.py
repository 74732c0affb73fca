"""Order-free means, compared with Python's exact fractions. All readings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gridimpact.functions.exact import ENDINGS, exact_mean, merged_sum, sum_aggregates
from gridimpact.operators import cohort, profiles

PRICES = {
    "equal": [35.72462] * 7,
    "signs": [0.1, -0.1, 0.3, -0.30000000000000004, 1e-5],
    "negative": [-0.1] * 3,
    "spikes": [2000.01, -35.7, 0.0, 1999.99, 12.345678901234567],
    "huge": [1e300, 1e300],
    "endless": [float("inf"), 1.0],
    "missing": [None, None],
}


def _frame(spark, prices):
    rows = [(name, x) for name, values in prices.items() for x in values]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "name string, x double").repartition(5)


def test_means_are_right_to_the_last_bits(spark):
    got = {r.name: r.mean for r in _frame(spark, PRICES).groupBy("name").agg(*sum_aggregates(F.col("x"), "x")).select("name", exact_mean("x").alias("mean")).collect()}
    assert got["missing"] is None and got["endless"] == float("inf") and got["huge"] == 1e300
    assert got["equal"] == 35.72462 and got["negative"] == -0.1
    for name in ("signs", "spikes"):
        right = float(sum(Fraction(x) for x in PRICES[name]) / len(PRICES[name]))
        assert got[name] == pytest.approx(right, rel=3e-16, abs=1e-18)


def test_partial_sums_add_up_to_the_same_mean(spark):
    values = [random.Random(2).gauss(30, 500) for _ in range(300)]
    whole = _frame(spark, {"a": values}).groupBy("name").agg(*sum_aggregates(F.col("x"), "x"))
    first, second = (_frame(spark, {"a": part}).groupBy("name").agg(*sum_aggregates(F.col("x"), "x")) for part in (values[:100], values[100:]))
    merged = first.unionByName(second).groupBy("name").agg(*(merged_sum(f"x_{e}") for e in ENDINGS))
    assert merged.select(exact_mean("x")).first()[0] == whole.select(exact_mean("x")).first()[0]


def _constant_days(spark):
    start = dt.datetime(2025, 10, 12, 10, 0, tzinfo=dt.timezone.utc)
    rows = [("n", start + dt.timedelta(days=7 * day, minutes=5 * i), 35.72462) for day, n in ((0, 11), (1, 23), (2, 37)) for i in range(n)]
    return spark.createDataFrame(rows, "location string, ts timestamp, price double").withColumns({"congestion": F.lit(-0.1), "loss": F.lit(None).cast("double")})


def test_equal_prices_shift_by_nothing_and_share_their_rank(spark):
    readings = _constant_days(spark)
    shift = cohort.nodal_impact(readings).first()
    assert (shift.price_delta, shift.price_pct_change, shift.congestion_delta, shift.loss_delta) == (0.0, 0.0, 0.0, None)
    rank = profiles.event_day_rank(profiles.daily_window_means(readings)).first()
    assert (rank.n_dates, rank.event_mean, rank.rank_desc, rank.rank_asc) == (3, 35.72462, 1, 1)
