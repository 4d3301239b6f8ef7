"""Daily totals per station and their join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALID_ERROR = "N"


def daily_air(air: DataFrame, by_pollutant: bool = False) -> DataFrame:
    """Sum of ``value`` per station and date (and pollutant when asked).

    Different pollutants are added together unless ``by_pollutant``; units are
    not converted. Partial sums are taken before the shuffle.
    """
    if by_pollutant:
        return (air.groupBy("station", "measurement", "date")
                .agg(F.max("product").alias("product"), F.sum("value").alias("value_air"))
                .select("station", "measurement", "product", "date", "value_air"))
    return (air.groupBy("station", "date")
            .agg(F.sum("value").alias("value_air"), F.count(F.lit(1)).alias("cells")))


def valid_traffic(traffic: DataFrame) -> DataFrame:
    """Readings flagged exactly ``N`` (not faulty) with a station."""
    return traffic.where((F.col("error") == VALID_ERROR) & F.col("station").isNotNull())


def daily_traffic(traffic: DataFrame) -> DataFrame:
    """Sum of valid ``intensity`` and count of valid readings per station and date."""
    return (valid_traffic(traffic).groupBy("station", "date")
            .agg(F.sum("intensity").cast("bigint").alias("intensity"),
                 F.count(F.lit(1)).alias("readings")))


def for_stations(df: DataFrame, stations: Sequence[str] | None) -> DataFrame:
    """Rows of the given station codes; all rows when ``stations`` is None."""
    if stations is None:
        return df
    return df.where(F.col("station").isin(list(stations)))


def join_daily(air_days: DataFrame, traffic_days: DataFrame) -> DataFrame:
    """Station-days present in both tables (inner join on station and date)."""
    return air_days.join(traffic_days, ["station", "date"], "inner")


def store_by_station_day(days: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Store daily rows below ``path`` as the new catalog table ``table``, bucketed by station and date.

    Tables with the same number of buckets join on both columns without a shuffle. The date is part of
    the bucket, so a station with many rows is spread over all of them. Each bucket is one sorted file.
    """
    (days.repartition(buckets, "station", "date").write.bucketBy(buckets, "station", "date").sortBy("station", "date")
     .option("path", path).saveAsTable(table))
    return days.sparkSession.table(table)
