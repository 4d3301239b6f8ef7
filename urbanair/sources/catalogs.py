"""Dimension tables: stations, pollutants, sensor points, addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanair.functions import decimal_comma, with_wgs84

# Road value of a city's network-average station, which is not a place.
NETWORK_AVERAGE_ROAD = "RED"

SENSOR_TEXT_FIELDS = ("id", "element_type", "central_code", "location")


def station_names(air_stations: DataFrame) -> DataFrame:
    """One road, city and note per station code: the greatest road, then city, note."""
    best = F.max(F.struct("road", "city", "note"))
    return (air_stations.groupBy("station").agg(best.alias("b"))
            .select("station", "b.road", "b.city", "b.note"))


def pollutant_names(pollutants: DataFrame) -> DataFrame:
    """One name per pollutant code: the greatest name, with the unit of that row."""
    return (pollutants.groupBy("measurement").agg(F.max(F.struct("product", "unit")).alias("b"))
            .select("measurement", "b.product", "b.unit"))


def read_sensor_points(sensor_points: DataFrame) -> DataFrame:
    """Trimmed sensor records with projected metres and WGS84 degrees."""
    return with_wgs84(sensor_metres(sensor_points), "x", "y")


def sensor_metres(sensor_points: DataFrame) -> DataFrame:
    """Trimmed sensor records with x and y as doubles (metres), not yet in degrees."""
    return sensor_points.select(*[F.trim(c).alias(c) for c in SENSOR_TEXT_FIELDS],
                                decimal_comma(F.col("x")).alias("x"),
                                decimal_comma(F.col("y")).alias("y"))


def read_sensor_points_csv(spark: SparkSession, path: str) -> DataFrame:
    """Semicolon sensor file without header: id, type, controller, location, x, y."""
    return (spark.read.schema("id string, element_type string, central_code string, "
                              "location string, x string, y string")
            .option("sep", ";").option("header", False).csv(path))


def read_sensor_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Pipe catalog files written by the catalog job, typed."""
    return (spark.read.schema("id string, element_type string, central_code string, "
                              "location string, lat double, lon double, station string, "
                              "km double")
            .option("sep", "|").option("header", False).csv(path))


def read_stations_file(spark: SparkSession, path: str, city: str | None = None) -> DataFrame:
    """Pipe station file: code, road, note and city; for a file without cities, the caller gives its ``city``."""
    stations = (spark.read.schema("station string, road string, note string, city string")
                .option("sep", "|").option("header", False).csv(path))
    return stations if city is None else stations.withColumn("city", F.lit(city))


def read_station_lists(spark: SparkSession, folder: str, cities: DataFrame) -> DataFrame:
    """``station, road, city`` of many lists whose lines (code, road, note) don't name the city.

    Each list is a folder ``list=<name>`` below ``folder``; ``cities`` gives the ``city`` of each ``list``.
    """
    fields = F.split("line", r"\|", -1)
    lines = spark.read.schema("line string, list string").text(folder)
    return (lines.join(cities, "list")
            .select(F.get(fields, F.lit(0)).alias("station"), F.get(fields, F.lit(1)).alias("road"), "city"))


def read_pollutants_file(spark: SparkSession, path: str) -> DataFrame:
    """Pipe pollutant file: code, name, unit; further fields are ignored."""
    return (spark.read.schema("measurement int, product string, unit string")
            .option("sep", "|").option("header", False).csv(path))
