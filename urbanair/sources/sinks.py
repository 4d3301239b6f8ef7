"""Writers: month-partitioned text files, document collections, message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Format used for document collections when no connector is configured:
# one JSON document per line.
DEFAULT_COLLECTION_FORMAT = "json"
# Every document repeats the field names, so compressed files take a small part of the space. One task reads
# such a file from start to end, hence the limit on its documents.
DEFAULT_COLLECTION_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "1000000"}


def write_lines(lines: DataFrame, folder: str, by: str = "file") -> None:
    """Overwrite ``folder`` with ``line`` text, one sub-folder per value of ``by``.

    Each source month file gets its own output set (``file=07-2023.csv/``).
    Rows are not shuffled: every task sorts its own rows by month and writes
    one file per month it holds, so a large month is written by many tasks.
    """
    (lines.select(by, "line").sortWithinPartitions(by).write.mode("overwrite")
     .partitionBy(by).text(folder))


def read_lines(spark: SparkSession, folder: str, by: str = "file") -> DataFrame:
    """Read text written by ``write_lines`` back as ``by, line``."""
    return (spark.read.schema(f"line string, {by} string").text(folder)
            .select(by, "line"))


def write_collection(df: DataFrame, target: str, fmt: str = DEFAULT_COLLECTION_FORMAT,
                     options: dict[str, str] | None = None) -> None:
    """Append one document per row to a collection.

    ``fmt`` is any Spark data source; with the default it is a folder of compressed JSON
    Lines files, with a document-store connector ``target`` names the collection.
    """
    defaults = DEFAULT_COLLECTION_OPTIONS if fmt == DEFAULT_COLLECTION_FORMAT else {}
    writer = df.write.format(fmt).mode("append").options(**defaults | (options or {}))
    writer.save(target)


def read_collection(spark: SparkSession, target: str, fmt: str = DEFAULT_COLLECTION_FORMAT,
                    options: dict[str, str] | None = None, schema: str | StructType | None = None) -> DataFrame:
    """Scan a whole collection with ``schema``, else an inferred one, which an empty collection doesn't have."""
    reader = spark.read.format(fmt).options(**(options or {}))
    return (reader.schema(schema) if schema is not None else reader).load(target)


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines with an inferred schema."""
    return spark.read.json(path)


def to_messages(lines: DataFrame) -> DataFrame:
    """Keyless messages: ``key`` null, ``value`` the line plus one newline."""
    return lines.select(F.lit(None).cast("string").alias("key"),
                        F.concat(F.col("line"), F.lit("\n")).alias("value"))


def read_text_messages(spark: SparkSession, path: str) -> DataFrame:
    """Messages written by ``publish_messages(fmt='text')``, newline restored."""
    return spark.read.text(path).select(F.lit(None).cast("string").alias("key"),
                                        F.concat("value", F.lit("\n")).alias("value"))


def publish_messages(messages: DataFrame, fmt: str = "kafka",
                     options: dict[str, str] | None = None, path: str | None = None) -> None:
    """Send ``key, value`` rows to a topic (``fmt='kafka'``, ``topic`` in options).

    With ``fmt='text'`` or ``'parquet'`` the messages go to files under ``path``
    instead, which is how the job runs where no broker is reachable.
    """
    writer = messages.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    elif fmt == "text":
        # A text file holds the messages back to back: each value already ends
        # in its newline, so the record separator is that newline.
        (messages.select(F.regexp_replace("value", r"\n\z", "").alias("value"))
         .write.mode("append").text(path))
    else:
        writer.mode("append").save(path)
