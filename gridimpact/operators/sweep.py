"""Event shifts for many daily windows from one pass over the readings.

The starts and ends of all windows cut the day into slices. Readings are folded once per node and
slice; every window is then a sum over its slices, so no reading is copied per window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridimpact.functions.exact import merged_sum
from gridimpact.functions.time import is_event_day, micros_of_day, study_zone, wall_micros
from gridimpact.operators import cohort
from gridimpact.study import DEFAULT_STUDY, Study

WINDOW_STARTS = ("09:00", "09:30", "10:00", "10:30", "11:00")
WINDOW_ENDS = ("12:00", "12:30", "13:00", "13:30", "14:00")


def window_sweep(readings: DataFrame, starts: Sequence[str] = WINDOW_STARTS, ends: Sequence[str] = WINDOW_ENDS, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Price shift of every node for every pair of a window start and a later or equal end.

    Bounds are inclusive times of day on the study's clock; its own window is not used. One row per
    location, window_start and window_end with a reading in that window.
    """
    windows = [Study(study.event_date, start, end, study.clock) for start in starts for end in ends if start <= end]
    wall = wall_micros(F.col("ts"), study_zone(study))
    at = micros_of_day(wall)
    # The slice of a reading: how many windows' starts it has reached, and how many ends it has passed.
    reached = sum((at >= m).cast("int") for m in sorted({w.start_micros for w in windows}))
    passed = sum((at > m).cast("int") for m in sorted({w.end_micros for w in windows}))
    timed = readings.where(F.col("location").isNotNull() & at.between(min(w.start_micros for w in windows), max(w.end_micros for w in windows)))
    slices = timed.select("location", "price", is_event_day(wall, study).alias("is_game"), reached.alias("reached"), passed.alias("passed")).groupBy(
        "location", "reached", "passed").agg(*cohort.state_aggregates(["price"]))
    start_rank = {m: i for i, m in enumerate(sorted({w.start_micros for w in windows}))}
    end_rank = {m: i for i, m in enumerate(sorted({w.end_micros for w in windows}))}
    covering = F.array(*(F.when((F.col("reached") > start_rank[w.start_micros]) & (F.col("passed") <= end_rank[w.end_micros]),
                                F.struct(F.lit(w.start).alias("window_start"), F.lit(w.end).alias("window_end"))) for w in windows))
    keys = ["location", "window_start", "window_end"]
    values = cohort.state_columns(["price"])
    spread = slices.select("location", *values, F.inline(F.array_compact(covering)))
    state = spread.groupBy(*keys).agg(*(merged_sum(c) for c in values))
    return cohort.means_and_changes(state, keys, ["price"], cohort.PRICE_NAMES)
