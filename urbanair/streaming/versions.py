"""A stored table with one row per key, of which a change rewrites only the parts it touches.

Rows are dealt into parts by a hash of their key. A change writes new files for the parts that its keys
fall in, and then a short list of the files that count now: one path per part. Readers take the newest
complete list, so they see a change as a whole or not at all, and never merge rows.

Changes carry new values, not additions, as the state of a stream gives them. So a micro-batch that is
replayed after a failure changes nothing. Files that a list replaced stay until the next change, for readers
under way, and then go if the same run wrote them. One job at a time changes a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanair.session import store_table

PARTS = 64
# Stands for the files of a table that started without rows.
NO_PART = -1


def _path(spark: SparkSession, path: str):
    """The file system of ``path`` and its handle there."""
    handle = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return handle.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), handle


def complete_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders below ``folder`` whose write has finished, in ascending order."""
    files, root = _path(spark, folder)
    if not files.exists(root):
        return []
    names = [s.getPath().getName() for s in files.listStatus(root) if s.isDirectory()]
    return sorted(n for n in names if files.exists(_path(spark, f"{folder}/{n}/_SUCCESS")[1]))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself."""
    files, handle = _path(spark, path)
    files.delete(handle, True)


class ServedTable:
    """A table with the columns ``keys``, whole-number ``values`` and ``totals``, which are SQL expressions of the values."""

    def __init__(self, folder: str, keys: Sequence[str], values: Sequence[str], totals: Mapping[str, str], parts: int = PARTS):
        self.folder, self.keys, self.values, self.totals, self.parts = folder, list(keys), list(values), dict(totals), parts
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def _paths(self, spark: SparkSession) -> dict[int, str]:
        """The folder of each part that has rows."""
        lists = complete_folders(spark, f"{self.folder}/lists")
        return dict(spark.read.parquet(f"{self.folder}/lists/{lists[-1]}").select("part", "path").collect()) if lists else {}

    def exists(self, spark: SparkSession) -> bool:
        return bool(complete_folders(spark, f"{self.folder}/lists"))

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as it is stored."""
        return spark.read.parquet(*self._paths(spark).values())

    def merge(self, changes: DataFrame) -> None:
        """Set the values in ``changes``, which has the keys and some of the values, one row per key; new keys start at 0."""
        spark = changes.sparkSession
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int").alias("part")
        changes = store_table(changes.select("*", part), "table_changes")
        touched = [row["part"] for row in changes.select("part").distinct().collect()]
        if not touched and self.exists(spark):
            return
        paths = self._paths(spark)
        rows = changes
        if old := [paths[number] for number in touched if number in paths]:
            given = {c: f"new_{c}" for c in changes.columns if c in self.values}
            rows = spark.read.parquet(*old).join(changes.drop("part").withColumnsRenamed(given), self.keys, "full")
            rows = rows.withColumns({c: F.coalesce(new, c) for c, new in given.items()})
        zero = F.lit(0).cast("bigint")
        rows = rows.select(*self.keys, *[F.coalesce(c, zero).alias(c) if c in rows.columns else zero.alias(c) for c in self.values])
        rows = rows.select("*", *[F.expr(total).alias(c) for c, total in self.totals.items()], part)
        data = f"{self.folder}/data/{uuid.uuid4().hex}"
        if touched:
            rows.repartition("part").write.partitionBy("part").parquet(data)
        else:
            rows.drop("part").write.parquet(data)
        new = {number: f"{data}/part={number}" for number in touched} or {NO_PART: data}
        self._list(spark, paths | new)
        for path in self._replaced & self._written:
            remove_folder(spark, path)
        self._written = self._written - self._replaced | set(new.values())
        self._replaced = {paths[number] for number in touched if number in paths}

    def _list(self, spark: SparkSession, paths: dict[int, str]) -> None:
        lists = complete_folders(spark, f"{self.folder}/lists")
        target = f"{self.folder}/lists/{1 + int(lists[-1] if lists else 0):012d}"
        spark.createDataFrame(list(paths.items()), "part int, path string").coalesce(1).write.mode("overwrite").parquet(target)

    def writer(self, summarise: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that merges what ``summarise`` makes of each batch of an update-mode stream."""
        return lambda batch, batch_id: self.merge(summarise(batch))

    def finish(self, spark: SparkSession) -> None:
        """Remove the last replaced files of this run, once nobody reads them."""
        for path in self._replaced & self._written:
            remove_folder(spark, path)
        self._replaced = set()
