"""Means that do not depend on the order in which values are added.

Adding doubles rounds at every step, so equal values can have unequal means. Here a value is cut
into whole units and two groups of 30 binary digits behind the point, which are added as integers.
Such sums are exact, also when partial sums of several tasks, loads or micro-batches are added, and
equal sets of values give equal means down to the last bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = 30
UNIT = 1 << DIGITS

# Values from here on, infinity among them, have no digits worth keeping and are added as doubles.
LARGE = float(1 << 33)

# Column name endings of a sum's parts and of the number of values.
PARTS = ("sum", "sum_fine", "sum_finest")
ENDINGS = (*PARTS, "sum_large", "n")


def sum_aggregates(value: Column, name: str) -> list[Column]:
    """Aggregates that hold the exact sum and the count of non-null ``value``, as ``<name>_<ending>``."""
    small = F.when(F.abs(value) < LARGE, value)
    whole = small.cast("bigint")
    rest = (small - whole) * float(UNIT)
    fine = rest.cast("bigint")
    finest = ((rest - fine) * float(UNIT)).cast("bigint")
    parts = [F.coalesce(F.sum(part), F.lit(0)).alias(f"{name}_{ending}") for part, ending in zip((whole, fine, finest), PARTS)]
    return [*parts, F.sum(F.when(F.abs(value) >= LARGE, value)).alias(f"{name}_sum_large"), F.count(value).alias(f"{name}_n")]


def merged_sum(column: str) -> Column:
    """Aggregate that adds one column of partial sums or counts."""
    total = F.sum(column)
    return (total if column.endswith("_sum_large") else F.coalesce(total, F.lit(0)).cast("bigint")).alias(column)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _mean_size(whole: Column, fine: Column, finest: Column, n: Column) -> tuple[Column, Column]:
    """Carried whole units of a sum, and the mean by long division where they are not negative."""
    fine = fine + F.shiftright(finest, DIGITS)
    whole = whole + F.shiftright(fine, DIGITS)
    with_fine = (whole % n) * UNIT + fine.bitwiseAND(UNIT - 1)
    with_finest = (with_fine % n) * UNIT + finest.bitwiseAND(UNIT - 1)
    behind_point = _div(with_fine, n) * UNIT + _div(with_finest, n)
    return whole, _div(whole, n) + behind_point / float(UNIT * UNIT)


def exact_mean(name: str) -> Column:
    """Mean from the columns of ``sum_aggregates``; null when nothing was counted."""
    n = F.nullif(F.col(f"{name}_n"), F.lit(0))
    parts = [F.col(f"{name}_{ending}") for ending in PARTS]
    whole, mean = _mean_size(*parts, n)
    _, negated = _mean_size(*(-part for part in parts), n)
    return F.when(whole < 0, -negated).otherwise(mean) + F.coalesce(F.col(f"{name}_sum_large") / n, F.lit(0.0))
