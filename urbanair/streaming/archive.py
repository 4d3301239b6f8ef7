"""An archive of messages whose small files are merged, day by day, while others read it.

Short batches leave many small files, which slow down every later read. The archive therefore keeps a list of the
folders that count. A batch adds its folders to the list, and a merge puts a day's new folder in the place of the old
ones. Readers take the newest complete list, so they see each message exactly once before, during and after a merge.
A batch or merge that breaks off leaves files that no list names, and is simply run again.

One job at a time changes an archive. Merged files stay until the next merge, for readers under way, and then go if
the same run wrote them.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urbanair.streaming.jobs import start_query
from urbanair.streaming.sources import MESSAGE_SCHEMA
from urbanair.streaming.versions import complete_folders, remove_folder

LIST_SCHEMA = "ingest_date date, path string, messages long, files long, last_batch long"
MESSAGE_COLUMNS = MESSAGE_SCHEMA.fieldNames()
# How Spark names the folder of rows without a partition value.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


class MergedArchive:
    """Messages by the date of ``ts`` (null is a date of its own); a merged file has at most ``max_messages``."""

    def __init__(self, folder: str, max_messages: int = 1_000_000):
        self.folder, self.max_messages = folder, max_messages
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def _list(self, spark: SparkSession) -> list[Row]:
        lists = complete_folders(spark, f"{self.folder}/lists")
        return spark.read.schema(LIST_SCHEMA).parquet(f"{self.folder}/lists/{lists[-1]}").collect() if lists else []

    def _publish(self, spark: SparkSession, entries: list[Row]) -> None:
        lists = complete_folders(spark, f"{self.folder}/lists")
        target = f"{self.folder}/lists/{1 + int(lists[-1] if lists else 0):012d}"
        spark.createDataFrame(entries, LIST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(target)

    def _write(self, rows: DataFrame, group: str) -> list[Row]:
        """Store ``rows`` in a folder per date with files per ``group``, and describe the folders."""
        spark, data = rows.sparkSession, f"{self.folder}/data/{uuid.uuid4().hex}"
        rows.write.partitionBy("ingest_date", group).parquet(data)
        # Reads no column of the messages: counts come from file footers, dates and groups from folder names.
        stored = spark.read.schema(f"offset long, ingest_date date, {group} long").parquet(data)
        days = (stored.groupBy("ingest_date", F.col("_metadata.file_path").alias("file"))
                .agg(F.count(F.lit(1)).alias("messages"), F.max(group).alias(group))
                .groupBy("ingest_date").agg(F.sum("messages"), F.count("file"), F.max(group)).collect())
        entries = [(day, f"{data}/ingest_date={day or NO_DATE}", *figures) for day, *figures in days]
        self._written |= {path for _, path, *_ in entries}
        return [Row(ingest_date=day, path=path, messages=messages, files=files, last_batch=last) for day, path, messages, files, last in entries]

    def _read(self, spark: SparkSession, entries: list[Row]) -> DataFrame:
        if not entries:
            return spark.createDataFrame([], MESSAGE_SCHEMA)
        return spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(*[e.path for e in entries])

    def read(self, spark: SparkSession) -> DataFrame:
        """The archived messages with their ``ingest_date``."""
        return self._read(spark, self._list(spark)).withColumn("ingest_date", F.to_date("ts"))

    def add(self, batches: DataFrame) -> None:
        """Archive messages with an ascending ``batch_id``, in files per batch; batches that are stored already change nothing."""
        spark = batches.sparkSession
        entries = self._list(spark)
        last = max((e.last_batch for e in entries), default=-1)
        new = batches.where(F.col("batch_id") > last).select(*MESSAGE_COLUMNS, F.to_date("ts").alias("ingest_date"), "batch_id")
        if added := self._write(new, "batch_id"):
            self._publish(spark, entries + added)

    def merge(self, spark: SparkSession) -> None:
        """Give every day as few files as ``max_messages`` allows; days that have no more are left alone."""
        days = defaultdict(list)
        for entry in self._list(spark):
            days[entry.ingest_date].append(entry)
        crowded = {day for day, parts in days.items()
                   if sum(e.files for e in parts) > -(-sum(e.messages for e in parts) // self.max_messages)}
        self._remove_replaced(spark)
        if not crowded:
            return
        old = [e for day in crowded for e in days[day]]
        last = {day: max(e.last_batch for e in days[day]) for day in crowded}
        merged = [Row(**e.asDict() | {"last_batch": last[e.ingest_date]}) for e in self._write(self._chunks(self._read(spark, old)), "chunk")]
        self._publish(spark, [e for day, parts in days.items() if day not in crowded for e in parts] + merged)
        self._replaced = {e.path for e in old}

    def _chunks(self, messages: DataFrame) -> DataFrame:
        """Number each day's messages by file and place in it, without a sort, and cut them into full chunks."""
        rows = messages.select("*", F.to_date("ts").alias("ingest_date"), F.col("_metadata.file_path").alias("file"),
                               F.col("_metadata.row_index").alias("place"))
        earlier = Window.partitionBy("ingest_date").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
        starts = (rows.groupBy("ingest_date", "file").agg(F.count(F.lit(1)).alias("size"))
                  .select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start")))
        chunk = F.floor((F.col("start") + F.col("place")) / self.max_messages).alias("chunk")
        return (rows.join(starts, "file").select(*MESSAGE_COLUMNS, "ingest_date", chunk)
                .repartition("ingest_date", "chunk").sortWithinPartitions("ingest_date", "chunk", "ts", "offset"))

    def _remove_replaced(self, spark: SparkSession) -> None:
        for path in self._replaced & self._written:
            remove_folder(spark, path)
        self._written -= self._replaced
        self._replaced = set()

    def finish(self, spark: SparkSession) -> None:
        """Remove the files that the last merge replaced, once nobody reads them."""
        self._remove_replaced(spark)


def start_merged_archive(messages: DataFrame, archive: MergedArchive, merge_every: int = 100,
                         trigger: dict | None = None) -> StreamingQuery:
    """Archive every message unchanged, and merge the files after every ``merge_every`` batches.

    The checkpoint lies in the archive's folder, because batch ids tell which messages it holds.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        archive.add(batch.withColumn("batch_id", F.lit(batch_id).cast("long")))
        if (batch_id + 1) % merge_every == 0:
            archive.merge(batch.sparkSession)
    return start_query(messages.writeStream.foreachBatch(store).option("checkpointLocation", f"{archive.folder}/checkpoint"), trigger)


def merge_batches(batches: DataFrame, folder: str, max_messages: int = 1_000_000) -> DataFrame:
    """Archive messages with a ``batch_id`` in ``folder``, merge their files, and count what each day's files hold.

    ``chars`` sums the values' lengths in code points, and ``files`` counts the files with the day's messages.
    """
    spark, archive = batches.sparkSession, MergedArchive(folder, max_messages)
    archive.add(batches)
    archive.merge(spark)
    archive.finish(spark)
    return (archive.read(spark).groupBy("ingest_date", F.col("_metadata.file_path").alias("file"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(F.char_length("value")).alias("chars"))
            .groupBy("ingest_date").agg(F.sum("messages").alias("messages"), F.sum("chars").alias("chars"), F.count("file").alias("files")))
