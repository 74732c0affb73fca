"""Season jobs: reference SQL over the given tables, and edge cases on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from gridimpact.operators import cohort
from gridimpact.operators.distance import shift_by_distance
from gridimpact.operators.elasticity import price_on_load
from gridimpact.operators.events import at_events
from gridimpact.operators.spikes import spike_episodes
from gridimpact.operators.sweep import window_sweep
from gridimpact.plans import season
from tests.frames import assert_same_rows, reference_sql, run_duckdb

EVENTS = "event_id long, starts_at timestamp, ends_at timestamp"
PRICES = "location string, ts timestamp, price double"


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["season_nodal_impact", "season_load_impact", "price_spike_episodes", "event_window_sensitivity", "venue_distance_shift", "load_price_elasticity",
                                  "event_shift_significance", "event_time_curve", "event_energy_cost", "nodal_basis_shift", "curated_price_history"])
def test_jobs_match_their_reference_sql(spark, data_root, tables, name):
    folder = os.path.join(data_root, tables)
    assert_same_rows(getattr(season, name)(spark, folder).toPandas(), run_duckdb(folder, reference_sql(season.__name__, name)))


def test_the_plain_summary_is_one_event_of_the_season(spark, sf001):
    readings = season.season_prices(spark, sf001)
    one = spark.createDataFrame([(1, utc("2025-10-26 10:00"), utc("2025-10-26 13:00"))], EVENTS)
    matched = at_events(readings.where("location is not null"), one, ["location", *cohort.PRICE_MEASURES])
    state = matched.groupBy("location").agg(*cohort.state_aggregates(cohort.PRICE_MEASURES))
    found = cohort.means_and_changes(state, ["location"], cohort.PRICE_MEASURES, cohort.PRICE_NAMES)
    assert sorted(map(str, found.collect())) == sorted(map(str, cohort.nodal_impact(readings).collect()))


def test_windows_cross_midnight_and_unusable_events_match_nothing(spark):
    events = spark.createDataFrame([
        (1, utc("2025-10-26 23:00"), utc("2025-10-27 01:00")), (2, utc("2025-10-26 10:10"), utc("2025-10-27 10:05")),
        (3, utc("2025-10-26 10:00"), utc("2025-10-27 10:00")), (4, utc("2025-10-26 10:00"), utc("2025-10-26 09:00")), (5, None, utc("2025-10-26 09:00"))], EVENTS)
    at = ["2025-10-27 00:30", "2025-10-27 01:00", "2025-10-27 01:00:01", "2025-10-25 23:00", "2025-10-28 22:59:59", "2025-10-27 10:07"]
    readings = spark.createDataFrame([(i, utc(t)) for i, t in enumerate(at)] + [(9, None)], "i int, ts timestamp")
    found = {(r.event_id, r.i): (r.is_game, r.day) for r in at_events(readings, events, ["i"]).collect()}
    assert {k: v for k, v in found.items() if k[0] == 1} == {(1, 0): (True, 0), (1, 1): (True, 0), (1, 3): (False, -1)}
    assert {i for event, i in found if event == 2} == {0, 1, 2, 3, 4} and {event for event, _ in found} == {1, 2}


def test_spike_runs_match_a_plain_loop(spark):
    rng, start = random.Random(5), utc("2025-10-24 20:00")
    rows = []
    for node in ("a", "b"):
        minute = 0
        for _ in range(400):
            minute += rng.choice([5, 15, 15, 15, 20])
            price = rng.choice([10.0, 199.99, 200.0, 900.0, 901.0, 950.0, None])
            rows += [(node, start + dt.timedelta(minutes=minute), price)] * rng.choice([1, 1, 2])
    rows += [("night", utc("2025-10-25 12:00") + dt.timedelta(minutes=15 * i), 500.0 + i) for i in range(200)]
    events = spark.createDataFrame([(1, utc("2025-10-26 10:00"), utc("2025-10-26 13:00"))], EVENTS)
    expected, last = [], None
    for node, ts, price in sorted({r for r in rows if r[2] is not None}):
        during = utc("2025-10-26 10:00") <= ts <= utc("2025-10-26 13:00")
        if price >= 200 and last and last[0] == node and last[2] and ts - last[1] <= dt.timedelta(minutes=15):
            run = expected[-1]
            expected[-1] = (node, run[1], ts, run[3] + 1, max(run[4], price), run[5] or during)
        elif price >= 200:
            expected.append((node, ts, ts, 1, price, during))
        last = (node, ts, price >= 200)
    found = spike_episodes(spark.createDataFrame(rows, PRICES).repartition(4), events).collect()
    assert sorted((r.location, r.started_at.astimezone(dt.timezone.utc), r.last_at.astimezone(dt.timezone.utc), *r[3:]) for r in found) == expected
    assert ("night", 200) in {(r.location, r.n_intervals) for r in found}


def test_the_sweep_scans_once_and_agrees_with_the_summary(spark, sf001):
    readings = season.stored_prices(spark, sf001)
    swept = window_sweep(readings)
    plain = {r.location: r for r in cohort.nodal_impact(readings).collect()}
    same = swept.where("window_start = '10:00' and window_end = '13:00'").collect()
    assert {r.location: tuple(r[3:]) for r in same} == {k: (r.game_price, r.baseline_price, r.price_delta, r.price_pct_change) for k, r in plain.items()}
    assert swept._jdf.queryExecution().optimizedPlan().toString().count("Relation ") == 1


def test_each_node_counts_once_and_needs_usable_coordinates(spark):
    impact = spark.createDataFrame([(1, n, d) for n, d in (("twice", 4.0), ("zero", 9.0), ("far", 9.0), ("place", 2.0), ("filled", 6.0), ("none", 1.0), ("still", None))] + [(2, "place", 1.0)],
                                   "event_id long, location string, price_delta double")
    events = spark.createDataFrame([(1, 35.0, -120.0), (2, None, -120.0), (3, 95.0, 0.0)], "event_id long, venue_latitude double, venue_longitude double")
    registry = spark.createDataFrame([("twice", "CA", 36.5, -120.0), ("twice", "CA", 35.5, -120.0), ("zero", "CA", 0.0, -120.0), ("far", "CA", 35.0, 190.0), ("filled", None, 35.1, None), ("still", None, 35.0, -120.0)],
                                     "node_id string, us_state string, latitude double, longitude double")
    places = spark.createDataFrame([("place", 35.0, -120.0), ("filled", 10.0, -120.0)], "location string, latitude double, longitude double")
    found = shift_by_distance(impact, events, registry, places).collect()
    assert [tuple(r) for r in found] == [(1, 0, 3, 4.0)]


def _days(spark, market, pairs):
    """One load and one price reading for each (day of October, load, price)."""
    at = [utc(f"2025-10-{day:02} 11:00") for day, _, _ in pairs]
    loads = spark.createDataFrame([(market, t, p[1], True) for t, p in zip(at, pairs)], "market_region string, ts timestamp, load_mw double, is_system boolean")
    return loads, spark.createDataFrame([(market, t, p[2]) for t, p in zip(at, pairs)], "market_region string, ts timestamp, price double")


@pytest.mark.parametrize("pairs, expected", [
    ([(1, 100.0, 10.0), (2, 200.0, 30.0), (26, 250.0, 50.0)], (2, 0.2, 1.0, 100.0, 30.0, 20.0, 10.0)),
    ([(1, 100.0, 10.0), (2, 100.0, 30.0), (26, 250.0, 50.0)], (2, None, None, 150.0, 30.0, None, None)),
    ([(1, 100.0, 10.0), (2, 200.0, 10.0), (26, 250.0, 50.0)], (2, 0.0, None, 100.0, 40.0, 0.0, 40.0)),
    ([(1, 100.0, 10.0), (26, 250.0, 50.0)], (1, None, None, 150.0, 40.0, None, None)),
    ([(1, 100.0, 10.0), (2, 200.0, 30.0), (26, None, 50.0)], (2, 0.2, 1.0, None, None, None, None)),
    ([(26, 250.0, 50.0)], (0, None, None, None, None, None, None)),
])
def test_price_on_load_with_few_or_equal_days(spark, pairs, expected):
    row = price_on_load(*_days(spark, "CAISO", pairs)).first()
    assert tuple(row)[1:] == pytest.approx(expected)
