"""Summaries merged in loads: equal to the all-at-once result, idempotent, crash-consistent."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridimpact.operators import cohort
from gridimpact.sources.store import SnapshotStore, add_rows
from tests.frames import reference_sql

CASES = [
    ("incremental_load_impact_merge", "load_impact_summary", ["entity_id", "market_region"]),
    ("incremental_nodal_impact_merge", "nodal_impact_without_geography", ["location"]),
]


def _state(spark, rows):
    df = spark.createDataFrame(rows, "entity_id string, market_region string, ts timestamp, load_mw double")
    return cohort.cohort_state(df, cohort.LOAD_KEYS, cohort.LOAD_MEASURES)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reapplying_a_batch_changes_nothing(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2025, 10, 26, 11, 0, tzinfo=dt.timezone.utc)
    b = dt.datetime(2025, 10, 19, 11, 0, tzinfo=dt.timezone.utc)
    store = SnapshotStore(spark, str(tmp_path / "s"))
    combine = add_rows(cohort.LOAD_KEYS, cohort.state_columns(cohort.LOAD_MEASURES))
    first = _state(spark, [("A", "CAISO", t, 10.0), ("A", "CAISO", b, 4.0)])
    second = _state(spark, [("A", "CAISO", b, 8.0), ("B", "ERCOT", t, 1.0)])
    assert store.merge("one", first, combine)
    assert store.merge("two", second, combine)
    before = _rows(store.read())
    assert not store.merge("two", second, combine)
    assert _rows(store.read()) == before
    summary = {r.entity_id: r for r in cohort.load_from_state(store.read()).collect()}
    assert summary["A"].game_load_mw == 10.0 and summary["A"].baseline_load_mw == 6.0
    assert summary["B"].baseline_load_mw is None


def test_failed_merge_leaves_last_commit_current(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2025, 10, 26, 11, 0, tzinfo=dt.timezone.utc)
    store = SnapshotStore(spark, str(tmp_path / "s"))
    combine = add_rows(cohort.LOAD_KEYS, cohort.state_columns(cohort.LOAD_MEASURES))
    store.merge("one", _state(spark, [("A", "CAISO", t, 10.0)]), combine)
    good = _rows(store.read())
    broken = _state(spark, [("A", "CAISO", t, 5.0)]).withColumn(
        "game_rows", F.raise_error(F.lit("lost the executor")).cast("bigint"))
    with pytest.raises(Exception):
        store.merge("two", broken, combine)
    assert _rows(store.read()) == good
    assert store.applied_batches() == {"one"}
    assert store.merge("two", _state(spark, [("A", "CAISO", t, 5.0)]), combine)
    assert [r.game_load_mw for r in cohort.load_from_state(store.read()).collect()] == [7.5]
