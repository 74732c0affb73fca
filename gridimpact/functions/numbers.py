"""Numeric helpers: missing values, changes and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN is a value in Spark; readings treat it as missing."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


# Decimal numbers with an optional exponent, infinities and NaN; the cast alone also takes Java literals.
NUMBER_TEXT = r"(?i)^\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*\z|^\s*[+-]?(inf|infinity|nan)\s*\z"


def _number(c: Column | str) -> Column:
    # The type is known when the plan is made, so a column of doubles needs no look at its text.
    is_number = (F.typeof(_col(c)) == "double") | _col(c).cast("string").rlike(NUMBER_TEXT)
    return F.when(is_number, _col(c).try_cast("double"))


def numeric_or_zero(c: Column | str) -> Column:
    """Missing, NaN or non-numeric text becomes 0.0."""
    zero = F.lit(0.0)
    return F.coalesce(F.nanvl(_number(c), zero), zero)


def parse_number(c: Column | str) -> Column:
    """Text to double: non-numbers, null tokens and NaN give null."""
    return nan_to_null(_number(c))


def pct_change(delta: Column | str, base: Column | str) -> Column:
    """(delta / |base|) * 100, null when the base is null or zero."""
    return F.try_divide(_col(delta), F.abs(_col(base))) * F.lit(100.0)


def mean_of(total: Column | str, count: Column | str) -> Column:
    """Mean from a sum and a count; null when nothing was counted."""
    return F.when(_col(count) > 0, _col(total) / _col(count).cast("double"))


def format_fixed2(c: Column | str) -> Column:
    """Two decimals from the exact binary value, ties to even, no grouping ('-0.00' kept)."""
    return F.regexp_replace(F.format_number(_col(c), 2), ",", "")


def format_whole_grouped(c: Column | str) -> Column:
    """Whole number from the exact binary value, ties to even, with comma thousands separators."""
    return F.format_number(_col(c), 0)


def money_label(c: Column | str) -> Column:
    """'$<two decimals> /MWh', null when the value is null."""
    return F.concat(F.lit("$"), format_fixed2(c), F.lit(" /MWh"))
