"""Access to the stored input tables: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Names of the raw tables the jobs read.
TABLES = ("traffic_raw", "air_raw", "air_stations", "pollutants", "sensor_points",
          "gazetteer", "traffic_feed", "text_feed")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))
