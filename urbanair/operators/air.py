"""Air cells: one row per day cell of a decoded monthly line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanair.functions import to_type, try_date
from urbanair.operators.joins import table_join
from urbanair.sources.air import AIR_CELL_WIDTH, AIR_CELLS, AIR_VALUE_WIDTH
from urbanair.sources.catalogs import pollutant_names, station_names

# Name given to rows whose pollutant code has no name.
UNKNOWN_PRODUCT = "N/A"
VALID_FLAG = "V"


def _cell_array(cells_col: str = "cells"):
    """The 31 cells of a line as an array of (pos, raw value, flag)."""
    def cell(d):
        start = (d - 1) * AIR_CELL_WIDTH + 1
        return F.struct(d.alias("pos"),
                        F.substring(F.col(cells_col), start, AIR_VALUE_WIDTH).alias("raw"),
                        F.substring(F.col(cells_col), start + AIR_VALUE_WIDTH, 1).alias("flag"))
    return F.transform(F.sequence(F.lit(1), F.lit(AIR_CELLS)), cell)


def unpivot_air_days(lines: DataFrame) -> DataFrame:
    """One row per cell whose position is a real day of the line's month.

    ``lines`` are well-formed lines (see ``sources.air.well_formed_air``). The
    value is the five characters read as a decimal, null if not a number. Runs
    inside each task: no shuffle, no window.
    """
    year = F.col("year") + 2000
    return (lines.select("station", "measurement", "type", "time_format", year.alias("year"),
                         "month", "file", F.inline(_cell_array()))
            .select("station", "measurement", "type", "time_format", "year", "month",
                    F.col("pos").alias("day"),
                    try_date(F.col("year"), F.col("month"), F.col("pos")).alias("date"),
                    to_type("raw", "decimal(9,4)").alias("value"), "flag", "file")
            .where(F.col("date").isNotNull()))


def name_air_rows(rows: DataFrame, air_stations: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Add the station's ``road`` (null if unknown) and pollutant ``product`` (or N/A)."""
    roads = station_names(air_stations).select("station", "road")
    names = pollutant_names(pollutants).select("measurement", "product")
    named = table_join(table_join(rows, roads, "station"), names, "measurement")
    return named.withColumn("product", F.coalesce("product", F.lit(UNKNOWN_PRODUCT)))


def valid_air_rows(lines: DataFrame, air_stations: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Valid cells of real days, named: the prepared air table (plus ``file``)."""
    cells = unpivot_air_days(lines).where(F.col("flag") == VALID_FLAG)
    return (name_air_rows(cells, air_stations, pollutants)
            .select("product", "road", "station", "measurement", "type", "time_format", "year",
                    "month", "day", "date", "value", "file"))


def legacy_air_rows(lines: DataFrame, air_stations: DataFrame, pollutants: DataFrame) -> DataFrame:
    """The stored-file decoding: valid cells renumbered 1..n as days, values truncated.

    Every position counts, real day or not; the value drops its decimal point
    and keeps its last three characters; the year stays two digits.
    """
    valid = F.filter(_cell_array(), lambda c: c["flag"] == VALID_FLAG)
    digits = F.regexp_replace(F.col("c.raw"), r"\.", "")
    last3 = F.substring(digits, -3, 3)
    rows = (lines.select("station", "measurement", "type", "time_format", "year", "month",
                         "file", F.posexplode(valid).alias("p", "c"))
            .select("station", "measurement", "type", "time_format", "year", "month",
                    (F.col("p") + 1).alias("day"), to_type(last3, "int").alias("value"),
                    last3.alias("value_text"), "file"))
    return (name_air_rows(rows, air_stations, pollutants)
            .select("product", "road", "station", "measurement", "type", "time_format", "year",
                    "month", "day", "value", "value_text", "file"))
