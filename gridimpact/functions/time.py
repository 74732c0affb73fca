"""Instant parsing and wall clocks as native column expressions.

Interval starts arrive as text. An accepted value is a date, a space or ``T``, a time to the
second, then ``Z``, a ``±HH:MM`` offset, or nothing (which means UTC). Anything else is
unreadable and yields null. Wall clocks are computed as epoch microseconds of the local time,
so window and date tests are integer arithmetic inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridimpact.study import MARKET_CLOCK, UTC_CLOCK, Study

# Accepted interval-start text, anchored at both ends.
INSTANT_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?\z"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_instant_text(text: Column | str) -> Column:
    """True when the text has the accepted interval-start form (null stays null)."""
    return _col(text).rlike(INSTANT_TEXT)


def parse_instant(text: Column | str) -> Column:
    """Parse interval-start text to a UTC instant; unreadable, empty or null text gives null.

    The pattern check guarantees the shape, so Spark's native ISO-8601 cast does the parsing.
    Text without an offset gets an explicit 'Z', so the result never depends on the session zone.
    """
    s = _col(text)
    explicit = F.when(F.length(s) == 19, F.concat(s, F.lit("Z"))).otherwise(s)
    return F.when(is_instant_text(s), explicit.try_cast("timestamp"))


def wall_micros(ts: Column | str, zone: Column | str = UTC_CLOCK) -> Column:
    """Epoch microseconds of the wall clock in ``zone`` (a zone name or a zone column).

    Daylight time is honoured, so a repeated local hour maps both instants to the same wall time.
    """
    ts = _col(ts)
    if isinstance(zone, str) and zone.upper() == UTC_CLOCK:
        return F.unix_micros(ts)
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    return F.unix_micros(F.from_utc_timestamp(ts, zone_col))


def micros_of_day(wall: Column) -> Column:
    return F.pmod(wall, F.lit(MICROS_PER_DAY))


def wall_date(wall: Column) -> Column:
    return F.date_from_unix_date(F.floor(wall / F.lit(MICROS_PER_DAY)).cast("int"))


def wall_clock(ts: Column | str, zone: Column | str) -> Column:
    """The market wall clock as TIMESTAMP_NTZ (for display and export)."""
    return F.timestamp_micros(wall_micros(ts, zone)).cast("timestamp_ntz")


def study_zone(study: Study, market_tz: Column | str = "market_tz") -> Column | str:
    """The zone a study reads its window in: a zone name, or the market zone column."""
    return _col(market_tz) if study.clock == MARKET_CLOCK else study.clock


def in_window(wall: Column, study: Study) -> Column:
    """Inclusive time-of-day test at microsecond precision; null when the time is null.

    Written as |2t - (start + end)| <= end - start, exact in integers, so the instant is
    referenced once: pushed-down filters inline their inputs, and a single reference keeps
    the text parse from running once per bound.
    """
    lo, hi = study.start_micros, study.end_micros
    return F.abs(micros_of_day(wall) * 2 - F.lit(lo + hi)) <= F.lit(hi - lo)


def is_event_day(wall: Column, study: Study) -> Column:
    return wall_date(wall) == F.lit(study.event_day)


def utc_slot(ts: Column | str, minutes: int = 5) -> Column:
    """UTC time of day truncated to ``minutes`` as 'HH:MM'."""
    tod = micros_of_day(F.unix_micros(_col(ts)))
    slot_minutes = F.floor(tod / F.lit(60_000_000 * minutes)) * minutes
    return F.format_string(
        "%02d:%02d", (slot_minutes / 60).cast("int"), F.pmod(slot_minutes, F.lit(60)).cast("int")
    )
