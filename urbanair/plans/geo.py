"""Jobs that place stations and sensors and build the sensor catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanair.functions import with_wgs84
from urbanair.operators import geo
from urbanair.session import new_job_dir, store_table
from urbanair.sources import catalogs
from urbanair.sources.tables import read_table


def locate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose address the gazetteer knows, with that address's position."""
    return geo.locate_stations(read_table(spark, data_dir, "air_stations"),
                               read_table(spark, data_dir, "gazetteer"))


def locate_station_lists(spark: SparkSession, folder: str, cities: DataFrame, gazetteer: DataFrame,
                         report_dir: str | None = None) -> DataFrame:
    """Load each city's own station list (see ``read_station_lists``) and place its stations.

    Stations at an unknown address keep a null position; they are also reported as
    Parquet in ``report_dir`` (a fresh job folder by default), without the network average.
    """
    placed = geo.place_stations(catalogs.read_station_lists(spark, folder, cities), gazetteer)
    unplaced = placed.where(F.col("lat").isNull() & (F.col("road") != catalogs.NETWORK_AVERAGE_ROAD))
    (unplaced.select("station", "road", "city").write.mode("errorifexists")
     .parquet(report_dir or new_job_dir(spark, "unlocated_stations")))
    return placed


def unlocated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station addresses the gazetteer cannot place, to be fixed by hand."""
    return geo.unlocated_stations(read_table(spark, data_dir, "air_stations"),
                                  read_table(spark, data_dir, "gazetteer"))


def suggest_station_addresses(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """For each station that the gazetteer can't place, the closest address within ``limit`` edits, and its position."""
    return suggest_addresses(unlocated_stations(spark, data_dir).select("station", F.concat_ws(" ", "road", "city").alias("typed")),
                             read_table(spark, data_dir, "gazetteer"), limit)


def suggest_addresses(stations: DataFrame, gazetteer: DataFrame, limit: int = 5) -> DataFrame:
    """``station, typed, address, edits, lat, lon`` for the stations whose ``typed`` address the gazetteer lacks."""
    unknown = store_table(stations.select("station", "typed").join(gazetteer.select(F.col("address").alias("typed")), "typed", "left_anti"),
                          "unknown_addresses")
    return (unknown.join(geo.suggest_addresses(unknown, gazetteer, limit), "typed", "left")
            .select("station", "typed", "address", "edits", "lat", "lon"))


def read_sensor_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor records with trimmed text, projected metres and WGS84 degrees."""
    return catalogs.read_sensor_points(read_table(spark, data_dir, "sensor_points"))


def sensor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (id, lat, lon) of the sensor records that have a position.

    Duplicates are removed on the projected metres, before the conversion to
    degrees, which is one-to-one.
    """
    points = read_sensor_points(spark, data_dir).select("id", "x", "y")
    metres = points.where(F.col("x").isNotNull() & F.col("y").isNotNull()).distinct()
    return (with_wgs84(metres, "x", "y")
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("id", "lat", "lon"))


def station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every positioned sensor record to every located station."""
    return geo.station_distances(sensor_positions(spark, data_dir),
                                 locate_stations(spark, data_dir))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each positioned sensor: the nearest located station and its distance."""
    positions = store_table(sensor_positions(spark, data_dir), "sensor_positions")  # one value of each degree for both sides
    best = geo.nearest_station(positions, locate_stations(spark, data_dir))
    return positions.join(best, ["lat", "lon"]).select("id", "lat", "lon", "station", "km")


def shortest_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest distance from each positioned sensor id to any located station."""
    return nearest_station(spark, data_dir).groupBy("id").agg(F.min("km").alias("km"))


def sensor_catalog(sensor_points: DataFrame, air_stations: DataFrame,
                   gazetteer: DataFrame) -> DataFrame:
    """Each distinct trimmed sensor record with its nearest located station.

    Records without a position keep a null station and km.
    """
    trimmed = sensor_points.select(*[F.trim(c).alias(c) for c in sensor_points.columns]).distinct()
    records = store_table(catalogs.read_sensor_points(trimmed), "sensor_points")  # one value of each degree for both sides
    best = geo.nearest_station(records, geo.locate_stations(air_stations, gazetteer))
    return (records.join(best, ["lat", "lon"], "left")
            .select("id", "element_type", "central_code", "location", "lat", "lon", "station", "km"))


def load_sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog of the folder's sensors, computed once and stored for the jobs that use it."""
    catalog = sensor_catalog(read_table(spark, data_dir, "sensor_points"),
                             read_table(spark, data_dir, "air_stations"),
                             read_table(spark, data_dir, "gazetteer"))
    return store_table(catalog, "sensor_catalog")


def build_sensor_catalog(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Assign every sensor record to its nearest located station.

    The catalog is also written as headerless pipe files, the form the traffic
    preparation reads, to ``output_dir`` or a fresh job folder.
    """
    catalog = load_sensor_catalog(spark, data_dir)
    write_sensor_catalog(catalog, output_dir or new_job_dir(spark, "sensor_catalog_files"))
    return catalog


def write_sensor_catalog(catalog: DataFrame, output_dir: str) -> None:
    """Write the catalog as headerless pipe files into a new ``output_dir``."""
    (catalog.write.mode("errorifexists").option("sep", "|").option("header", False)
     .option("nullValue", "").csv(output_dir))


def sensors_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per located station: distinct sensors it serves and its farthest sensor."""
    served = (load_sensor_catalog(spark, data_dir).where(F.col("station").isNotNull())
              .groupBy("station").agg(F.count_distinct("id").alias("sensors"),
                                      F.max("km").alias("max_km")))
    return (locate_stations(spark, data_dir).select("station").join(served, "station", "left")
            .select("station", F.coalesce("sensors", F.lit(0)).cast("bigint").alias("sensors"),
                    "max_km"))
