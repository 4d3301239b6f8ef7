"""Batch reads of the stored message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanair.sources import traffic
from urbanair.sources.tables import read_table


def read_traffic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed readings of the traffic topic, re-sent messages included."""
    return traffic.read_traffic_lines(read_table(spark, data_dir, "traffic_feed"))
