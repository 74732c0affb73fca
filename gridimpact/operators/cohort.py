"""Event-versus-baseline cohort means.

Splitting windowed readings into an event cohort and a baseline cohort, averaging each per key
and outer-joining the two is one conditional aggregate here: a single scan and a single
shuffle, with map-side partial aggregation that absorbs hot keys (hubs and system totals). The
aggregate state is exact sums and counts, so it can also be merged incrementally or maintained
by a stream, always with the same means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridimpact.functions.exact import ENDINGS, exact_mean, merged_sum, sum_aggregates
from gridimpact.functions.numbers import pct_change
from gridimpact.functions.time import in_window, is_event_day, study_zone, wall_date, wall_micros
from gridimpact.study import DEFAULT_STUDY, Study

COHORTS = ("game", "baseline")


def windowed(readings: DataFrame, study: Study = DEFAULT_STUDY, keys: Sequence[str] = ()) -> DataFrame:
    """Readings with a readable time inside the daily window, with an ``is_game`` flag.

    Rows with a null key are dropped (a null key belongs to no summary row). A null time
    fails the window test, so it needs no separate check.
    """
    wall = wall_micros(F.col("ts"), study_zone(study))
    cond = in_window(wall, study)
    for k in keys:
        cond = F.col(k).isNotNull() & cond
    return readings.where(cond).withColumn("is_game", is_event_day(wall, study))


def state_columns(measures: Sequence[str]) -> list[str]:
    cols = ["game_rows", "baseline_rows"]
    for m in measures:
        for c in COHORTS:
            cols += [f"{c}_{m}_{ending}" for ending in ENDINGS]
    return cols


def state_aggregates(measures: Sequence[str], flag: Column | None = None) -> list[Column]:
    """Per-cohort row counts plus, per measure, sums and counts of non-null values."""
    g = F.col("is_game") if flag is None else flag
    aggs = [
        F.count(F.when(g, F.lit(1))).alias("game_rows"),
        F.count(F.when(~g, F.lit(1))).alias("baseline_rows"),
    ]
    for m in measures:
        for cohort, cond in (("game", g), ("baseline", ~g)):
            aggs += sum_aggregates(F.when(cond, F.col(m)), f"{cohort}_{m}")
    return aggs


def cohort_state(
    readings: DataFrame, keys: Sequence[str], measures: Sequence[str], study: Study = DEFAULT_STUDY,
    one_per: str | None = None,
) -> DataFrame:
    """Window the readings and fold them into per-key cohort sums and counts.

    ``one_per`` names a column whose repeated values are identical copies (a re-delivered
    reading); only one row per value counts. Copies share their time and key, so they are
    removed after the window filter, which shuffles only the window rows.
    """
    w = windowed(readings, study, keys)
    if one_per:
        # Copies are equal in every column: grouping by all of them needs no sort, unlike first values of text.
        w = w.select(one_per, *keys, *measures, "is_game").distinct()
    return w.groupBy(*keys).agg(*state_aggregates(measures))


def means_and_changes(
    state: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    names: dict[str, tuple[str, str, str, str]],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Turn sums and counts into game/baseline means, delta and percent change.

    ``names[m]`` gives the output names (game, baseline, delta, pct) for measure ``m``.
    Columns come out as keys, all game means, all baseline means, delta and pct per measure,
    then the ``carry`` columns unchanged.
    """
    game = [exact_mean(f"game_{m}").alias(names[m][0]) for m in measures]
    base = [exact_mean(f"baseline_{m}").alias(names[m][1]) for m in measures]
    changes = []
    for m in measures:
        g_name, b_name, d_name, p_name = names[m]
        delta = F.col(g_name) - F.col(b_name)
        changes += [delta.alias(d_name), pct_change(delta, b_name).alias(p_name)]
    means = state.select(*keys, *game, *base, *carry)
    return means.select(*keys, *[n for i in (0, 1) for n in (names[m][i] for m in measures)], *changes, *carry)


LOAD_NAMES = {"load_mw": ("game_load_mw", "baseline_load_mw", "load_delta_mw", "load_pct_change")}
PRICE_NAMES = {
    m: (f"game_{m}", f"baseline_{m}", f"{m}_delta", f"{m}_pct_change") for m in ("price", "congestion", "loss")
}
LOAD_KEYS = ("entity_id", "market_region")
NODE_KEYS = ("location",)
PRICE_MEASURES = ("price", "congestion", "loss")
LOAD_MEASURES = ("load_mw",)


def load_impact(readings: DataFrame, study: Study = DEFAULT_STUDY, one_per: str | None = None) -> DataFrame:
    """Per (entity_id, market_region): game_load_mw, baseline_load_mw, load_delta_mw, load_pct_change."""
    state = cohort_state(readings, LOAD_KEYS, ["load_mw"], study, one_per)
    return means_and_changes(state, LOAD_KEYS, ["load_mw"], LOAD_NAMES)


def nodal_impact(readings: DataFrame, study: Study = DEFAULT_STUDY, keys: Sequence[str] = NODE_KEYS,
                 one_per: str | None = None) -> DataFrame:
    """Per node: game, baseline, delta and percent change of price, congestion and loss."""
    state = cohort_state(readings, keys, PRICE_MEASURES, study, one_per)
    return means_and_changes(state, keys, PRICE_MEASURES, PRICE_NAMES)


def nodal_impact_with_markets(readings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The nodal summary plus ``markets``: the sorted markets among each node's window rows.

    The set is bounded by the number of markets, so it rides along in the same aggregate and
    the readings are scanned once.
    """
    w = windowed(readings, study, NODE_KEYS)
    state = w.groupBy(*NODE_KEYS).agg(
        *state_aggregates(PRICE_MEASURES), F.array_sort(F.collect_set("market_region")).alias("markets"))
    return means_and_changes(state, NODE_KEYS, PRICE_MEASURES, PRICE_NAMES, carry=["markets"])


def load_from_state(state: DataFrame) -> DataFrame:
    return means_and_changes(state, LOAD_KEYS, ["load_mw"], LOAD_NAMES)


def nodal_from_state(state: DataFrame) -> DataFrame:
    return means_and_changes(state, NODE_KEYS, PRICE_MEASURES, PRICE_NAMES)


def coverage_label(game_rows: Column, baseline_rows: Column) -> Column:
    return (
        F.when((game_rows > 0) & (baseline_rows > 0), F.lit("both"))
        .when(game_rows > 0, F.lit("game_only"))
        .otherwise(F.lit("baseline_only"))
    )


def restatement_state(readings: DataFrame, late: Column, study: Study = DEFAULT_STUDY,
                      keys: Sequence[str] = NODE_KEYS, measure: str = "price") -> DataFrame:
    """Per key: cohort sums and counts of ``measure`` over rows not ``late`` and over all rows,
    plus the number of late window rows, in one pass."""
    w = windowed(readings, study, keys).withColumn("_late", late)
    g = F.col("is_game")
    aggs = []
    for subset, cond in (("before", ~F.col("_late")), ("after", F.lit(True))):
        for cohort, flag in (("game", g), ("baseline", ~g)):
            aggs += sum_aggregates(F.when(cond & flag, F.col(measure)), f"{subset}_{cohort}")
    aggs.append(F.count(F.when(F.col("_late"), F.lit(1))).alias("late_rows"))
    return w.groupBy(*keys).agg(*aggs)


def restated_deltas(state: DataFrame, keys: Sequence[str] = NODE_KEYS) -> DataFrame:
    def delta(subset: str) -> Column:
        return exact_mean(f"{subset}_game") - exact_mean(f"{subset}_baseline")

    return state.where(F.col("late_rows") > 0).select(
        *keys, delta("before").alias("delta_before"), delta("after").alias("delta_after"), "late_rows")


def weekday_matched_impact(readings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The nodal comparison with only dates on the event's weekday as baseline.

    ``baseline_dates`` counts the baseline dates on which the node has a price. Readings are
    first folded per node and date, so counting dates adds no copies of readings.
    """
    day = wall_date(wall_micros("ts", study_zone(study)))
    same_weekday = F.weekday(day) == study.event_day.weekday()
    daily = windowed(readings, study, NODE_KEYS).where(same_weekday).groupBy(*NODE_KEYS, day.alias("day")).agg(*state_aggregates(PRICE_MEASURES))
    state = daily.groupBy(*NODE_KEYS).agg(
        *(merged_sum(c) for c in state_columns(PRICE_MEASURES)),
        F.count(F.when(F.col("baseline_price_n") > 0, F.lit(1))).alias("baseline_dates"),
    )
    return means_and_changes(state, NODE_KEYS, PRICE_MEASURES, PRICE_NAMES, carry=["baseline_dates"])
