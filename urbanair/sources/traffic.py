"""Readers for raw traffic files and for 12-field traffic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, StringType, StructField, StructType)

from urbanair.functions import (clean_id, four_digit_year, is_blank, let, parse_exact_timestamp,
                                strip_message_end, to_type, try_date)

# Columns of one raw monthly traffic file, in file order (the header is not used).
RAW_TRAFFIC_SCHEMA = StructType([
    StructField("identif", StringType()),
    StructField("ts", StringType()),
    StructField("intensity", IntegerType()),
    StructField("occupation", IntegerType()),
    StructField("load", IntegerType()),
    StructField("type", StringType()),
    StructField("velocity", IntegerType()),
    StructField("error", StringType()),
    StructField("integration", IntegerType()),
])

MEASURES = ("intensity", "occupation", "load", "velocity", "integration")

# Field order of the 12-field pipe form used by prepared files and messages.
TRAFFIC_LINE_FIELDS = ("identif", "year", "month", "day", "intensity", "occupation", "load",
                       "type", "velocity", "error", "integration", "station")
# 1-based positions of the fields that must be integers.
TRAFFIC_LINE_INT_FIELDS = (2, 3, 4, 5, 6, 7, 9, 11)


def read_raw_traffic_csv(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Every ``*csv`` file of one or more folders: semicolons, a header, quoted strings.

    Several monthly folders or files are read as one table, repeats kept.

    Ids are declared as text so leading zeros survive; ``file`` is the source
    file name. Unreadable numbers become null and are rejected later.
    """
    return (spark.read.schema(RAW_TRAFFIC_SCHEMA)
            .option("sep", ";").option("header", True).option("quote", '"')
            .option("mode", "PERMISSIVE").option("pathGlobFilter", "*csv")
            .csv(folder)
            .withColumn("file", F.col("_metadata.file_name")))


def reject_reason(identif_raw: Column, ts_text: Column, ts: Column) -> Column:
    """First failing check of a raw traffic row, or null when the row is usable."""
    missing_measure = F.lit(False)
    for m in MEASURES:
        missing_measure = missing_measure | F.col(m).isNull()
    return (F.when(F.coalesce(clean_id(identif_raw), F.lit("")) == "", "no_id")
            .when(is_blank(ts_text), "no_date")
            .when(ts.isNull(), "bad_date")
            .when(missing_measure, "bad_measure"))


def classify_raw_traffic(raw: DataFrame) -> DataFrame:
    """Raw rows with cleaned id, parsed time and ``reason`` (null when accepted)."""
    ts = parse_exact_timestamp(F.col("ts"))
    return raw.select(
        F.col("identif").alias("identif_raw"),
        clean_id(F.col("identif")).alias("identif"),
        ts.alias("ts"),
        F.col("ts").alias("ts_text"),
        *MEASURES[:3], "type", "velocity", "error", "integration", "file",
        reject_reason(F.col("identif"), F.col("ts"), ts).alias("reason"),
    )


def read_raw_traffic(raw: DataFrame) -> DataFrame:
    """One typed row per raw line, nothing dropped; ``ts`` null when unparsable."""
    return classify_raw_traffic(raw).select(
        "identif", "ts", "ts_text", "intensity", "occupation", "load", "type", "velocity",
        "error", "integration", "file")


def traffic_rejects(raw: DataFrame) -> DataFrame:
    """Raw lines that cannot become readings, with the first reason that applies."""
    return (classify_raw_traffic(raw).where(F.col("reason").isNotNull())
            .select(F.col("identif_raw").alias("identif"), F.col("ts_text").alias("ts"),
                    "file", "reason"))


def accepted_traffic(raw: DataFrame) -> DataFrame:
    """Usable raw rows with date parts; no station yet."""
    return (classify_raw_traffic(raw).where(F.col("reason").isNull())
            .select("identif", "ts", F.to_date("ts").alias("date"),
                    F.year("ts").alias("year"), F.month("ts").alias("month"),
                    F.dayofmonth("ts").alias("day"), "intensity", "occupation", "load",
                    "type", "velocity", "error", "integration", "file"))


def _reading(t: Column) -> Column:
    """The reading (or rejection) of one typed field struct ``t``."""
    well = t["n"] == 12
    ints_ok = F.lit(True)
    for i in TRAFFIC_LINE_INT_FIELDS:
        ints_ok = ints_ok & t[f"i{i}"].isNotNull()
    year = four_digit_year(t["i2"])
    date = try_date(year, t["i3"], t["i4"])
    reason = F.when(~well, "fields").when(~ints_ok, "number").when(date.isNull(), "date")
    station = t["f12"]
    return F.struct(
        reason.alias("reason"),
        F.when(well, t["f1"]).alias("identif"),
        F.when(well, date).alias("date"),
        F.when(well, year).alias("year"),
        F.when(well, t["i3"]).alias("month"),
        F.when(well, t["i4"]).alias("day"),
        F.when(well, t["i5"]).alias("intensity"),
        F.when(well, t["i6"]).alias("occupation"),
        F.when(well, t["i7"]).alias("load"),
        F.when(well, t["f8"]).alias("type"),
        F.when(well, t["i9"]).cast("double").alias("velocity"),
        F.when(well, t["f10"]).alias("error"),
        F.when(well, t["i11"]).alias("integration"),
        F.when(well & (station != "") & (station != "None"), station).alias("station"))


def _typed_fields(p: Column) -> Column:
    """Field count, the text fields and the integer fields of a split line."""
    return F.struct(F.size(p).alias("n"),
                    *[F.get(p, i).alias(f"f{i + 1}") for i in range(len(TRAFFIC_LINE_FIELDS))],
                    *[to_type(F.get(p, i - 1), "int").alias(f"i{i}") for i in TRAFFIC_LINE_INT_FIELDS])


def parse_traffic_lines(messages: DataFrame) -> DataFrame:
    """Split 12-field pipe messages; ``reason`` says why a message is unusable.

    Keeps ``offset``, the raw ``value`` and, if there is one, ``arrival``. ``reason`` is ``fields`` (not 12
    fields), ``number`` (a numeric field is not an integer) or ``date`` (no real
    day); null for well-formed readings. Each line is split and typed once
    per row (see ``functions.let``), also where a filter on ``reason`` is
    pushed down to the scan.
    """
    parts = F.split(strip_message_end(F.col("value")), r"\|", -1)
    reading = let(parts, lambda p: let(_typed_fields(p), _reading))
    kept = [c for c in ("offset", "value", "arrival") if c in messages.columns]
    return messages.select(*kept, reading.alias("r")).select(*kept, "r.*")


READING_COLUMNS = ("offset", "identif", "date", "year", "month", "day", "intensity",
                   "occupation", "load", "type", "velocity", "error", "integration", "station")


def read_traffic_lines(messages: DataFrame) -> DataFrame:
    """Well-formed readings of 12-field messages; every accepted message is a row."""
    return parse_traffic_lines(messages).where(F.col("reason").isNull()).select(*READING_COLUMNS)


def traffic_feed_rejects(messages: DataFrame) -> DataFrame:
    """Messages that are not well-formed readings: offset, raw value, reason."""
    return (parse_traffic_lines(messages).where(F.col("reason").isNotNull())
            .select("offset", "value", "reason"))


def read_traffic_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Prepared 12-field pipe files (one or more folders or globs) as typed readings.

    Malformed lines are dropped here; use ``parse_traffic_lines`` on
    ``spark.read.text(...)`` to see them. The result is also available to SQL
    as the view ``traffic``.
    """
    lines = spark.read.text(paths).select(F.lit(None).cast("bigint").alias("offset"),
                                          F.concat("value", F.lit("\n")).alias("value"))
    readings = read_traffic_lines(lines).drop("offset")
    readings.createOrReplaceTempView("traffic")
    return readings
