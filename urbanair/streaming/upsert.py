"""An idempotent upsert table without a table format.

Each micro-batch of an ``update``-mode aggregation carries the new absolute
values of the keys it touched. The batch is written to its own
``batch_id=<n>`` folder, replacing whatever a failed attempt of that batch
left, so replaying a batch after a restart is harmless. The table's current
state is, per key, the row of the highest batch id.

Every so many batches the current state is also stored as a snapshot beside the
table. Readers start from the latest snapshot, so they read a bounded number of
folders; what a snapshot replaces stays until the next one, for readers and
replays under way, and then goes if the same run wrote it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanair.streaming.versions import complete_folders, remove_folder

# Batches between two snapshots.
SNAPSHOT_EVERY = 50


def upsert_writer(folder: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                  keys: Sequence[str] = (), snapshot_every: int = SNAPSHOT_EVERY
                  ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch (after ``transform``) to its folder.

    With ``keys`` given, it also stores a snapshot every ``snapshot_every`` batches.
    """
    written: list[tuple[int, str]] = []  # batch and path of each folder of this run

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        written.append((batch_id, f"{folder}/batch_id={batch_id}"))
        if keys and (batch_id + 1) % snapshot_every == 0:
            spark = batch.sparkSession
            earlier = _snapshots(spark, folder, before=batch_id)
            snapshot = f"{folder}_snapshots/{batch_id:012d}-{uuid.uuid4().hex}"
            _latest_rows(spark, folder, keys, earlier, batch_id).write.parquet(snapshot)
            written.append((batch_id, snapshot))
            for old in [w for w in written if earlier and w[0] < _batch(earlier[-1])]:
                remove_folder(spark, old[1])
                written.remove(old)
    return write


def _batch(snapshot: str) -> int:
    return int(snapshot.split("-")[0])


def _snapshots(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    """Names of the complete snapshots in order, or of those of batches earlier than ``before``."""
    return [n for n in complete_folders(spark, f"{folder}_snapshots") if before is None or _batch(n) < before]


def _latest_rows(spark: SparkSession, folder: str, keys: Sequence[str], snapshots: Sequence[str],
                 upto: int | None = None) -> DataFrame:
    """Per key, the latest row of the last of ``snapshots`` and the batches after it, up to ``upto``."""
    start = _batch(snapshots[-1]) if snapshots else -1
    ids = [int(n.removeprefix("batch_id=")) for n in complete_folders(spark, folder)]
    later = [f"{folder}/batch_id={b}" for b in ids if b > start and (upto is None or b <= upto)]
    rows = spark.read.option("basePath", folder).parquet(*later) if later or not snapshots else None
    if snapshots:
        snapshot = spark.read.parquet(f"{folder}_snapshots/{snapshots[-1]}").withColumn("batch_id", F.lit(start))
        rows = snapshot if rows is None else snapshot.unionByName(rows)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return rows.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[f"v.{c}" for c in values])


def read_upserted(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """Current rows of an upsert table: per key, the row of the latest batch."""
    return _latest_rows(spark, folder, keys, _snapshots(spark, folder))


def compact(spark: SparkSession, folder: str, keys: Sequence[str], target: str) -> None:
    """Write the current rows of ``folder`` as batch 0 of a new upsert table ``target``.

    A long-running stream can then continue into ``target`` with the same
    checkpoint, since later batch ids are larger.
    """
    (read_upserted(spark, folder, keys).write.mode("errorifexists")
     .parquet(f"{target}/batch_id=0"))
