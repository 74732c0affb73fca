"""Daily and intra-window profiles of windowed readings, and rankings built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridimpact.functions.exact import exact_mean, sum_aggregates
from gridimpact.functions.numbers import mean_of, pct_change
from gridimpact.functions.time import study_zone, utc_slot, wall_date, wall_micros
from gridimpact.operators.cohort import windowed
from gridimpact.study import DEFAULT_STUDY, Study

# Number of hash buckets a ranking is first split into, so no task ranks a whole market.
RANK_BUCKETS = 64


def cohort_label(flag: str = "is_game"):
    return F.when(F.col(flag), F.lit("game")).otherwise(F.lit("baseline"))


def slot_profile(readings: DataFrame, keys: Sequence[str], measure: str, study: Study = DEFAULT_STUDY,
                 minutes: int = 5) -> DataFrame:
    """Per key, cohort and UTC slot: mean of non-null values and their count."""
    w = windowed(readings, study, keys)
    return w.groupBy(*keys, cohort_label().alias("cohort"), utc_slot("ts", minutes).alias("slot")).agg(
        F.avg(measure).alias(f"mean_{_short(measure)}"), F.count(measure).alias(f"n_{_short(measure)}s"))


def _short(measure: str) -> str:
    return "load" if measure == "load_mw" else measure


def daily_window_sums(readings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per location and date (on the study's clock) with a window row: sum and count of non-null prices."""
    w = windowed(readings, study, ["location"])
    return w.groupBy("location", wall_date(wall_micros("ts", study_zone(study))).alias("utc_date")).agg(
        F.sum("price").alias("price_sum"), F.count("price").alias("n_prices"))


def daily_window_means(readings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per location and date with a window row: mean and count of non-null prices; equal prices give equal means."""
    w = windowed(readings, study, ["location"])
    sums = w.groupBy("location", wall_date(wall_micros("ts", study_zone(study))).alias("utc_date")).agg(*sum_aggregates(F.col("price"), "price"))
    return sums.select("location", "utc_date", exact_mean("price").alias("mean_price"), F.col("price_n").alias("n_prices"))


def event_day_rank(daily: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Where the event day's mean ranks among a node's daily means (1 = highest / lowest).

    The per-node frame holds one row per date, so its size is bounded by the calendar.
    """
    d = daily.where(F.col("mean_price").isNotNull())
    event_mean = F.max(F.when(F.col("utc_date") == F.lit(study.event_day), F.col("mean_price")))
    d = d.withColumn("event_mean", event_mean.over(Window.partitionBy("location")))
    return (
        d.where(F.col("event_mean").isNotNull())
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("n_dates"),
            F.first("event_mean").alias("event_mean"),
            (F.count(F.when(F.col("mean_price") > F.col("event_mean"), 1)) + 1).alias("rank_desc"),
            (F.count(F.when(F.col("mean_price") < F.col("event_mean"), 1)) + 1).alias("rank_asc"),
        )
    )


def all_dates_as_event(daily_sums: DataFrame) -> DataFrame:
    """Every date of every node as the event date, against all its other dates pooled."""
    per_node = Window.partitionBy("location").orderBy("utc_date")
    # Sums before and after the date: taking the date off the total would leave rounding errors.
    sides = (per_node.rowsBetween(Window.unboundedPreceding, -1), per_node.rowsBetween(1, Window.unboundedFollowing))

    def others(column: str) -> Column:
        before, after = (F.coalesce(F.sum(column).over(side), F.lit(0)) for side in sides)
        return before + after

    game = mean_of("price_sum", "n_prices")
    base = mean_of(others("price_sum"), others("n_prices"))
    out = daily_sums.select(
        "location", F.col("utc_date").alias("event_date"), game.alias("game_price"), base.alias("baseline_price"))
    delta = F.col("game_price") - F.col("baseline_price")
    return out.select("*", delta.alias("price_delta"), pct_change(delta, "baseline_price").alias("price_pct_change"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence, k: int, rank_col: str = "rank",
                    buckets: int = RANK_BUCKETS, bucket_key: str = "location") -> DataFrame:
    """Exact top ``k`` rows per group under a total ``order``, ranked 1..k.

    Rows are first ranked inside hash buckets of ``bucket_key``; only each bucket's best ``k``
    reach the final per-group ranking, so no task ever holds a whole large group.
    """
    bucket = F.pmod(F.xxhash64(bucket_key), F.lit(buckets))
    local = Window.partitionBy(*groups, bucket).orderBy(*order)
    survivors = df.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy(*groups).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
