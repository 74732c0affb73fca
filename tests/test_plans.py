"""Physical plans of the summaries: one scan of the readings, one shuffle, no Python."""

from __future__ import annotations

import os

import pytest

from gridimpact.operators import cohort
from gridimpact.plans import impact, quality
from gridimpact.plans.inputs import stored_loads, stored_prices


def test_nodal_summary_scans_once_and_shuffles_once(spark, data_root):
    df = cohort.nodal_impact(stored_prices(spark, os.path.join(data_root, "sf0.01")))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan =="):]
    assert physical.count("FileScan parquet") == 1
    assert physical.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(location)]" in physical
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in physical


def test_load_summary_reads_only_the_columns_it_needs(spark, data_root):
    df = cohort.load_impact(stored_loads(spark, os.path.join(data_root, "sf0.01")))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().toString()
    read = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "received_at" not in read and "reading_id" not in read and "interval_start_utc" not in read
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("plan", [impact.nodal_impact_deduplicated, impact.load_impact_deduplicated, quality.price_component_check], ids=lambda p: p.__name__)
def test_copies_are_dropped_without_sorting_text(spark, sf0001, plan):
    text = plan(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_times_are_parsed_before_readings_are_shuffled(spark, sf0001):
    text = quality.interval_time_parsing(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    above, below = text.split("Exchange hashpartitioning(reading_id")
    assert "interval_start_local" not in above and "source_file" not in above
    assert "RLIKE(interval_start_local" in below
