"""Date and time expressions that never raise on bad input (ANSI mode is on)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted text form of a reading time.
EXACT_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def try_date(year: Column, month: Column, day: Column) -> Column:
    """The date of three integers, or null when they name no real day (30 February)."""
    z = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, z, z, z).cast("date")


def parse_exact_timestamp(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` as a zone-less timestamp; null for any other form.

    Impossible times (30 February, hour 24, second 60) are null too: the shape
    is checked first, then Spark's own timestamp parser rejects bad values.
    """
    return F.when(text.rlike(EXACT_TS_PATTERN), text.try_cast("timestamp_ntz"))


def four_digit_year(year: Column) -> Column:
    """Two-digit years are in this century: 13 -> 2013; 2013 stays."""
    return F.when(year < 100, year + 2000).otherwise(year)


def weekday(date: Column) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(date)
