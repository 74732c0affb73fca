"""The study definition: one event date and one inclusive daily time-of-day window."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

MICROS_PER_SECOND = 1_000_000

# Clock names with a special meaning: the UTC clock, or each reading's own market clock.
UTC_CLOCK = "UTC"
MARKET_CLOCK = "market"


@dataclass(frozen=True)
class Study:
    """Which readings form the event cohort and which daily window is compared.

    ``clock`` decides how the window and the event date are read: ``"UTC"`` (the default),
    any IANA zone name such as ``"US/Pacific"``, or ``"market"`` for each reading's own
    market zone (the ``market_tz`` column).
    """

    event_date: str = "2025-10-26"
    start: str = "10:00:00"
    end: str = "13:00:00"
    clock: str = UTC_CLOCK

    def __post_init__(self) -> None:
        dt.date.fromisoformat(self.event_date)
        if self.start_micros > self.end_micros:
            raise ValueError(f"window start {self.start} is after its end {self.end}")

    @property
    def start_micros(self) -> int:
        return _time_micros(self.start)

    @property
    def end_micros(self) -> int:
        return _time_micros(self.end)

    @property
    def event_day(self) -> dt.date:
        return dt.date.fromisoformat(self.event_date)


def _time_micros(text: str) -> int:
    t = dt.time.fromisoformat(text)
    return ((t.hour * 60 + t.minute) * 60 + t.second) * MICROS_PER_SECOND + t.microsecond


DEFAULT_STUDY = Study()
