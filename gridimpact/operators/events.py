"""Several events at once: readings matched with the windows of an event table.

An event is a window from ``starts_at`` to ``ends_at``, both inclusive, shorter than a day. A
reading belongs to it if a shift by whole days of 24 hours brings it into the window: with no
shift it is a game reading, otherwise a baseline reading. Readings meet events by the quarter hour
of the UTC day, so each is compared only with the events on at its time of day, and all events
share one scan of the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridimpact.functions.time import MICROS_PER_DAY
from gridimpact.session import bounded_broadcast

SLOT_MICROS = 15 * 60 * 1_000_000
SLOTS_PER_DAY = MICROS_PER_DAY // SLOT_MICROS

# Largest table of (event, quarter hour) pairs shipped to every task instead of shuffled.
SLOTS_BROADCAST_ROWS = 200_000


def usable_events(events: DataFrame) -> DataFrame:
    """event_id, starts_at, ends_at of events with both bounds in order and less than 24 hours apart."""
    length = F.unix_micros("ends_at") - F.unix_micros("starts_at")
    return events.select("event_id", "starts_at", "ends_at").where((length >= 0) & (length < MICROS_PER_DAY)).distinct()


def _slot(micros: Column) -> Column:
    return F.call_function("div", micros - F.pmod(micros, F.lit(SLOT_MICROS)), F.lit(SLOT_MICROS))


def at_events(readings: DataFrame, events: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every reading once per event it belongs to, with event_id, is_game, day and since.

    ``day`` tells how many days after the game the reading lies (0 for game readings), ``since``
    how many microseconds after the start of the window on that day. Readings need an instant
    ``ts``; those without one belong to no event.
    """
    start, end = F.unix_micros("starts_at"), F.unix_micros("ends_at")
    by_slot = usable_events(events).select(
        "event_id", start.alias("_start"), (end - start).alias("_length"),
        F.explode(F.sequence(_slot(start), _slot(end))).alias("_at")).withColumn("_slot", F.pmod("_at", F.lit(SLOTS_PER_DAY)))
    # A window of nearly 24 hours begins and ends in the same quarter hour of the day.
    by_slot = bounded_broadcast(by_slot.drop("_at").distinct(), SLOTS_BROADCAST_ROWS)
    timed = readings.where(F.col("ts").isNotNull()).select(*columns, F.unix_micros("ts").alias("_micros"))
    met = timed.withColumn("_slot", F.pmod(_slot(F.col("_micros")), F.lit(SLOTS_PER_DAY))).join(by_slot, "_slot")
    since = F.col("_micros") - F.col("_start")
    day = F.call_function("div", since - F.pmod(since, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY))
    within = F.pmod(since, F.lit(MICROS_PER_DAY))
    return met.where(within <= F.col("_length")).select(
        "event_id", *columns, (day == 0).alias("is_game"), day.cast("int").alias("day"), within.alias("since"))


def windows_by_slot(events: DataFrame) -> DataFrame:
    """Per quarter hour since 1970 with a window of any length in it: ``slot`` and the ``windows`` (start and end in microseconds)."""
    start, end = F.unix_micros("starts_at"), F.unix_micros("ends_at")
    return events.where(start <= end).select(
        F.struct(start.alias("start"), end.alias("end")).alias("window"), F.explode(F.sequence(_slot(start), _slot(end))).alias("slot"),
    ).groupBy("slot").agg(F.collect_set("window").alias("windows"))


def mark_events(rows: DataFrame, events: DataFrame, flag: str = "during_event") -> DataFrame:
    """``rows`` with a flag that tells whether their instant ``ts`` lies in any event's window."""
    windows = bounded_broadcast(windows_by_slot(events), SLOTS_BROADCAST_ROWS)
    at = F.unix_micros("ts")
    inside = F.exists("windows", lambda w: at.between(w["start"], w["end"]))
    joined = rows.withColumn("slot", _slot(at)).join(windows, "slot", "left")
    return joined.withColumn(flag, F.coalesce(inside, F.lit(False))).drop("slot", "windows")
