"""Reader for the fixed-width monthly air files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanair.functions import strip_line_tail, to_type

# Layout of one monthly air line: an 18-character prefix, then 31 day cells of a
# 5-character value and a 1-character flag.
AIR_LINE_LENGTH = 204
AIR_PREFIX_LENGTH = 18
AIR_CELLS = 31
AIR_CELL_WIDTH = 6
AIR_VALUE_WIDTH = 5
# (name, 1-based start) of the two-character numeric prefix fields.
AIR_PREFIX_FIELDS = (("measurement", 9), ("type", 11), ("time_format", 13), ("year", 15),
                     ("month", 17))


def read_air_text(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Every ``*txt`` file of one or more folders as ``(file, line)`` rows."""
    return (spark.read.option("pathGlobFilter", "*txt").text(folder)
            .select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line")))


def _two_digits(line: Column, start: int) -> Column:
    s = F.substring(line, start, 2)
    return F.when(s.rlike(r"^[0-9]{2}\z"), to_type(s, "int"))


def malformed_reason(line: Column) -> Column:
    """``length`` or ``prefix`` for a line that cannot be decoded, else null."""
    return (F.when(F.length(line) != AIR_LINE_LENGTH, "length")
            .when(~F.substring(line, 1, AIR_PREFIX_LENGTH).rlike(r"^[0-9]{18}\z"), "prefix"))


def read_raw_air(air_raw: DataFrame) -> DataFrame:
    """Cut the prefix of every line into typed fields; ``cells`` only for full lines."""
    line = strip_line_tail(F.col("line"))
    return air_raw.select(
        F.substring(line, 1, 8).alias("station"),
        *[_two_digits(line, start).alias(name) for name, start in AIR_PREFIX_FIELDS],
        F.when(F.length(line) == AIR_LINE_LENGTH,
               F.substring(line, AIR_PREFIX_LENGTH + 1, AIR_CELLS * AIR_CELL_WIDTH)).alias("cells"),
        "file",
    )


def malformed_air_lines(air_raw: DataFrame) -> DataFrame:
    """Raw lines that cannot be decoded, kept raw, with the reason."""
    return (air_raw.select("file", "line", malformed_reason(strip_line_tail(F.col("line"))).alias("reason"))
            .where(F.col("reason").isNotNull()))


def well_formed_air(air_raw: DataFrame) -> DataFrame:
    """Decodable lines with typed prefix fields and the 186-character cell block."""
    line = strip_line_tail(F.col("line"))
    return (air_raw.where(malformed_reason(line).isNull())
            .select(F.substring(line, 1, 8).alias("station"),
                    *[to_type(F.substring(line, start, 2), "int").alias(name)
                      for name, start in AIR_PREFIX_FIELDS],
                    F.substring(line, AIR_PREFIX_LENGTH + 1, AIR_CELLS * AIR_CELL_WIDTH).alias("cells"),
                    "file"))


# Prepared air files: the full 10-field form and the short 7-field form.
AIR_FILE_SCHEMAS = {
    "full": ("product string, road string, station string, measurement int, type int, "
             "time_format int, year int, month int, day int, value decimal(9,4)"),
    "short": "product string, road string, station string, year int, month int, day int, value decimal(9,4)",
}


def read_air_files(spark: SparkSession, paths: str | list[str], layout: str = "full") -> DataFrame:
    """Prepared headerless pipe air files, typed; also the SQL view ``air``.

    Station codes stay text, and quotes are part of a field. Years below 100 (the earlier stored form) get 2000 added.
    """
    air = (spark.read.schema(AIR_FILE_SCHEMAS[layout]).option("sep", "|").option("header", False)
           .option("quote", "").option("mode", "PERMISSIVE").csv(paths)
           .withColumn("year", F.when(F.col("year") < 100, F.col("year") + 2000).otherwise(F.col("year"))))
    air.createOrReplaceTempView("air")
    return air
