"""Render prepared rows as pipe-delimited text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a missing station in the stored legacy format.
LEGACY_NO_STATION = "None"


def pad(c: Column, width: int = 2) -> Column:
    """Integer with leading zeros to at least ``width`` digits (never truncated)."""
    return F.format_string(f"%0{width}d", c)


def text(c: Column) -> Column:
    """A field's text, empty for null, so a line always has all its fields."""
    return F.coalesce(c.cast("string"), F.lit(""))


def plain_decimal(c: Column) -> Column:
    """A decimal without trailing fractional zeros: 42.0000 -> 42, 4.3500 -> 4.35."""
    s = F.regexp_replace(F.regexp_replace(c.cast("string"), r"0+\z", ""), r"\.\z", "")
    return F.when(F.instr(c.cast("string"), ".") > 0, s).otherwise(c.cast("string"))


def join_fields(*fields: Column) -> Column:
    return F.concat_ws("|", *[text(f) for f in fields])


def traffic_line(legacy: bool = False) -> Column:
    """identif|year|month|day|intensity|occupation|load|type|velocity|error|integration|station."""
    year = pad(F.col("year") % 100, 2) if legacy else pad(F.col("year"), 4)
    station = F.coalesce("station", F.lit(LEGACY_NO_STATION)) if legacy else F.col("station")
    return join_fields(F.col("identif"), year, pad(F.col("month")), pad(F.col("day")),
                       F.col("intensity"), F.col("occupation"), F.col("load"), F.col("type"),
                       F.col("velocity"), F.col("error"), F.col("integration"), station)


def air_line(legacy: bool = False) -> Column:
    """product|road|station|measurement|type|time_format|year|month|day|value."""
    year = pad(F.col("year"), 2) if legacy else pad(F.col("year"), 4)
    value = F.col("value_text") if legacy else plain_decimal(F.col("value"))
    return join_fields(F.col("product"), F.col("road"), F.col("station"), pad(F.col("measurement")),
                       pad(F.col("type")), pad(F.col("time_format")), year, pad(F.col("month")),
                       pad(F.col("day")), value)
