"""Summaries maintained in loads: each load of readings is merged by key into a stored state.

The stored state is per-key cohort sums and counts, the same partial aggregate the batch
summaries use, so merging loads gives exactly the all-at-once result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from gridimpact.operators import cohort
from gridimpact.plans.impact import LATE_CUTOFF, received_late
from gridimpact.plans.inputs import stored_loads, stored_prices
from gridimpact.session import fresh_dir
from gridimpact.sources.store import SnapshotStore, add_rows
from gridimpact.study import DEFAULT_STUDY, Study


def merge_loads(store: SnapshotStore, readings: DataFrame, loads: Sequence[tuple[str, Column]],
                keys: Sequence[str], measures: Sequence[str], study: Study = DEFAULT_STUDY) -> DataFrame:
    """Merge each (load id, row condition) of ``readings`` into ``store``; return the stored state."""
    combine = add_rows(keys, cohort.state_columns(measures))
    for load_id, condition in loads:
        store.merge(load_id, cohort.cohort_state(readings.where(condition), keys, measures, study), combine)
    return store.read()


def arrival_loads(cutoff: str = LATE_CUTOFF) -> list[tuple[str, Column]]:
    late = received_late(cutoff)
    return [(f"received-before-{cutoff}", ~late), (f"received-from-{cutoff}", late)]


def incremental_load_impact_merge(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load summary kept as a stored state: early files first, late files merged in by entity."""
    store = SnapshotStore(spark, store_dir or fresh_dir(spark, "incremental_load_impact"))
    readings = stored_loads(spark, base_dir)
    state = merge_loads(store, readings, arrival_loads(), cohort.LOAD_KEYS, cohort.LOAD_MEASURES)
    return cohort.load_from_state(state)


def incremental_nodal_impact_merge(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Nodal summary kept as a stored state: early files first, late files merged in by node."""
    store = SnapshotStore(spark, store_dir or fresh_dir(spark, "incremental_nodal_impact"))
    readings = stored_prices(spark, base_dir)
    state = merge_loads(store, readings, arrival_loads(), cohort.NODE_KEYS, cohort.PRICE_MEASURES)
    return cohort.nodal_from_state(state)
