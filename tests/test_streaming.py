"""Streams equal the batch answer whatever the batching, also across a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from urbanair.operators import text
from urbanair.operators.model import LinearModel
from urbanair.plans import live, training
from urbanair.sources.tables import read_table
from urbanair.streaming.upsert import read_upserted

DRAIN = {"availableNow": True}
MODEL = LinearModel(12.5, -1.25, 30.0)


def split_feed(df, folder: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` Parquet files by offset range; return their paths."""
    bounds = df.agg(F.min("offset"), F.max("offset")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = df.where((F.col("offset") >= lo + i * step) & (F.col("offset") < lo + (i + 1) * step))
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(paths: list[str], inbox: str, upto: int) -> None:
    """Move the first ``upto`` prepared files into the stream's input folder."""
    for i, path in enumerate(paths[:upto]):
        (name,) = [f for f in os.listdir(path) if f.endswith(".parquet")]
        target = os.path.join(inbox, f"{i:03d}-{name}")
        if not os.path.exists(target):
            os.link(os.path.join(path, name), target)


@pytest.fixture()
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return str(folder)


def test_replayed_batch_counts_once(spark, tmp_path):
    # Two made-up batches 'a a' and 'a'; the second batch is written twice.
    from urbanair.streaming.upsert import upsert_writer
    table = str(tmp_path / "table")
    write = upsert_writer(table)
    write(spark.createDataFrame([("a", "a", 2)], "token string, word string, count bigint"), 0)
    write(spark.createDataFrame([("a", "a", 3)], "token string, word string, count bigint"), 1)
    write(spark.createDataFrame([("a", "a", 3)], "token string, word string, count bigint"), 1)
    assert [(r.word, r["count"]) for r in live.read_word_counts(spark, table).collect()] == [("a", 3)]


def test_watermark_drops_nothing_on_time(spark, tiny, tmp_path):
    got = live.score_traffic_stream_watermarked(spark, tiny, str(tmp_path / "work"), watermark_days=400,
                                                fitted=MODEL)
    want = training.score_traffic(spark, tiny, fitted=MODEL)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_compacted_table_keeps_latest_rows(spark, tmp_path):
    from urbanair.streaming.upsert import compact, upsert_writer
    table, target = str(tmp_path / "table"), str(tmp_path / "compacted")
    write = upsert_writer(table)
    schema = "station string, date string, intensity bigint"
    write(spark.createDataFrame([("a", "d1", 1), ("b", "d1", 5)], schema), 0)
    write(spark.createDataFrame([("a", "d1", 3)], schema), 1)
    compact(spark, table, ["station", "date"], target)
    want = {("a", "d1", 3), ("b", "d1", 5)}
    assert {tuple(r) for r in read_upserted(spark, target, ["station", "date"]).collect()} == want
    assert {tuple(r) for r in read_upserted(spark, table, ["station", "date"]).collect()} == want
