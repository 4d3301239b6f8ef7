"""Jobs that hand tables to other systems: document collections and topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanair.plans.air import load_prepared_air
from urbanair.plans.traffic import prepared_readings, traffic_lines
from urbanair.plans.training import DEFAULT_STATIONS, daily_pollution_traffic
from urbanair.session import new_job_dir
from urbanair.sources import sinks
from urbanair.sources.traffic import read_traffic_lines

# A daily document as it is read back; an empty collection has no fields to infer.
DAILY_SCHEMA = "value_air double, year bigint, month bigint, day bigint, intensity bigint, station string"
# Fields of an air document in the short form.
AIR_SHORT_FIELDS = ("product", "road", "station", "year", "month", "day", "value")


def export_daily_documents(spark: SparkSession, data_dir: str,
                           stations: Sequence[str] = DEFAULT_STATIONS,
                           collection: str | None = None,
                           fmt: str = sinks.DEFAULT_COLLECTION_FORMAT) -> DataFrame:
    """Append the daily pollution and traffic rows as documents and read them back."""
    target = collection or new_job_dir(spark, "daily_documents")
    docs = daily_pollution_traffic(spark, data_dir, stations).select(
        F.col("value_air").cast("double").alias("value_air"), "year", "month", "day",
        "intensity", "station")
    sinks.write_collection(docs, target, fmt)
    empty = docs.isEmpty() and spark.read.format(fmt).schema(DAILY_SCHEMA).load(target).isEmpty()
    return (sinks.read_collection(spark, target, fmt, schema=DAILY_SCHEMA if empty else None)
            .select("station", "year", "month", "day", "value_air", "intensity"))


def export_fact_documents(spark: SparkSession, data_dir: str, folder: str | None = None,
                          fmt: str = sinks.DEFAULT_COLLECTION_FORMAT) -> DataFrame:
    """Load prepared traffic (full form) and air (short form) into two collections.

    Returns each collection's name and the number of documents read back.
    """
    base = folder or new_job_dir(spark, "fact_documents")
    sinks.write_collection(prepared_readings(spark, data_dir).withColumn("ts", F.col("ts").cast("string")),
                           f"{base}/traffic", fmt)
    sinks.write_collection(load_prepared_air(spark, data_dir).select(*AIR_SHORT_FIELDS)
                           .withColumn("value", F.col("value").cast("double")), f"{base}/air", fmt)
    counts = [(name, sinks.read_collection(spark, f"{base}/{name}", fmt).count())
              for name in ("traffic", "air")]
    return spark.createDataFrame(counts, "collection string, documents bigint")


def publish_traffic_lines(spark: SparkSession, data_dir: str, fmt: str = "text",
                          options: dict[str, str] | None = None,
                          path: str | None = None) -> DataFrame:
    """Send every prepared reading as a keyless 12-field message.

    With ``fmt='kafka'`` the messages go to the topic named in ``options``;
    otherwise to files under ``path`` (a fresh job folder by default), which are
    read back and returned as ``key, value``.
    """
    messages = sinks.to_messages(traffic_lines(spark, data_dir))
    if fmt == "kafka":
        sinks.publish_messages(messages, fmt, options)
        return messages
    target = path or new_job_dir(spark, "published_traffic")
    sinks.publish_messages(messages, fmt, options, target)
    if fmt == "text":
        return sinks.read_text_messages(spark, target)
    return spark.read.format(fmt).load(target).select("key", "value")


def read_published_readings(messages: DataFrame) -> DataFrame:
    """Readings parsed back from published messages (offset-less)."""
    return read_traffic_lines(messages.withColumn("offset", F.lit(None).cast("bigint")))
