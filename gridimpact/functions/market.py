"""Market of a source file, decided by its name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A file whose lower-cased name contains one of these words belongs to ERCOT; anything else is CAISO.
ERCOT_FILE_WORDS = ("ercot", "texas")
ERCOT, CAISO = "ERCOT", "CAISO"
# Market time zones.
MARKET_ZONES = {ERCOT: "US/Central", CAISO: "US/Pacific"}


def _is_ercot(source_file: Column) -> Column:
    name = F.lower(source_file)
    test = F.lit(False)
    for word in ERCOT_FILE_WORDS:
        test = test | F.coalesce(name.contains(word), F.lit(False))
    return test


def market_region(source_file: Column | str) -> Column:
    src = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.when(_is_ercot(src), F.lit(ERCOT)).otherwise(F.lit(CAISO))


def market_tz(source_file: Column | str) -> Column:
    src = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.when(_is_ercot(src), F.lit(MARKET_ZONES[ERCOT])).otherwise(F.lit(MARKET_ZONES[CAISO]))


def system_total_id(market: Column | str) -> Column:
    """Entity id of a whole-market feed: '<market>_SYSTEM_TOTAL'."""
    m = F.col(market) if isinstance(market, str) else market
    return F.concat(m, F.lit("_SYSTEM_TOTAL"))
