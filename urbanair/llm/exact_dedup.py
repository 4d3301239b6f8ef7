"""Exact deduplication against a history of text digests.

The history holds every distinct SHA-256 digest once, in buckets. Each bucket has
a minimal perfect hash: levels of bit arrays that give each of its n digests its own
slot from 0 to n - 1. A slot holds the full digest, the document that stays, and how
many copies there are. A digest that the history lacks can land on any slot, so each
lookup compares all bytes. What the history lacks is grouped by itself.

Texts are equal when they are identical after lower-casing A-Z. The largest doc_id
of a group stays. Null texts count as empty. Null ids lose against all others; rows
that repeat both id and text are one document and get the same result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from urbanair.llm.batches import chunks

# Digests of the history that share a perfect hash, on average.
BUCKET_DIGESTS = 4096
# Rows that one task looks up in a bucket; larger buckets are copied to several tasks.
LOOKUP_ROWS = 50_000


def text_digests(documents: DataFrame) -> DataFrame:
    """doc_id and digest (32 bytes) of each whole text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                plain = pc.ascii_lower(texts).cast(pa.binary())
                digests = [hashlib.sha256(text).digest() for text in plain.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(digests, pa.binary())], ["doc_id", "digest"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, "doc_id long, digest binary")


def distinct_digests(digests: DataFrame) -> DataFrame:
    """One row per digest: the document that stays (keep_id) and group_size."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys[:, 0] + np.uint64(level) * (keys[:, 1] | np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)


def _as_keys(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests[:, :16]).view("<u8")


def build_hash(digests: np.ndarray) -> np.ndarray:
    """Bits of a minimal perfect hash over distinct digests (rows of bytes).

    A level has two bits for each digest that is left. A bit is set where exactly
    one of them falls; the others go on to the next level.
    """
    keys, levels = _as_keys(digests), []
    while len(keys):
        at = _places(keys, len(levels), 2 * len(keys))
        alone = np.bincount(at, minlength=2 * len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return np.concatenate([np.zeros(0, bool), *levels])


def find_slots(digests: np.ndarray, bits: np.ndarray, members: int) -> np.ndarray:
    """Slot of each digest; -1 for some that aren't members, any slot for the rest of those."""
    keys, slots = _as_keys(digests), np.full(len(digests), -1)
    ranks = np.cumsum(bits) - bits
    rows, start, level = np.arange(len(digests)), 0, 0
    while members:
        at = start + _places(keys[rows], level, 2 * members)
        hit = bits[at]
        slots[rows[hit]] = ranks[at[hit]]
        rows, start, level = rows[~hit], start + 2 * members, level + 1
        members -= int(bits[start - 2 * members: start].sum())
    return slots


def _bytes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def build_index(history: DataFrame, digests: int) -> DataFrame:
    """Index of ``history``, whose rows are distinct digests, about ``digests`` in number; one row per bucket."""
    buckets = max(1, math.ceil(digests / BUCKET_DIGESTS))

    def build(table: pa.Table) -> pa.Table:
        found = _bytes(table["digest"])
        bits = build_hash(found)
        order = np.argsort(find_slots(found, bits, len(found)))
        slots = pa.StructArray.from_arrays([table[name].combine_chunks().take(pa.array(order)) for name in ("digest", "keep_id", "group_size")],
                                           ["digest", "keep_id", "group_size"])
        return pa.table({"bucket": table["bucket"][:1], "buckets": pa.array([buckets]), "bits": pa.array([np.packbits(bits).tobytes()]),
                         "slots": pa.ListArray.from_arrays(pa.array([0, len(slots)], pa.int32()), slots)})

    schema = ("bucket long, buckets long, bits binary, "
              "slots array<struct<digest: binary, keep_id: bigint, group_size: bigint>>")
    return (history.select(F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket"), "digest", "keep_id", "group_size")
            .groupBy("bucket").applyInArrow(build, schema))


def look_up(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Add keep_id and group_size from the index to ``digests``; ``member`` is false where it lacks a digest.

    ``digests`` and ``index`` should be stored tables, since both are read twice.
    """
    buckets = (index.select("buckets").first() or [1])[0]
    rows = digests.select("doc_id", "digest", F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket"))
    # One row for each LOOKUP_ROWS rows at most, so this stays small beside the input.
    crowded = (rows.groupBy("bucket").count().filter(F.col("count") > LOOKUP_ROWS)
               .select("bucket", F.ceil(F.col("count") / LOOKUP_ROWS).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    rows = rows.join(F.broadcast(crowded), "bucket", "left").select(
        "doc_id", "digest", "bucket", F.pmod(F.xxhash64(F.monotonically_increasing_id()), parts).alias("part"))
    copies = index.join(F.broadcast(crowded), "bucket", "left").select(
        "bucket", "bits", "slots", F.explode(F.sequence(F.lit(0).cast("long"), (parts - 1).cast("long"))).alias("part"))

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        member, slot = np.zeros(left.num_rows, bool), np.zeros(left.num_rows, np.int64)
        keep = size = pa.nulls(left.num_rows, pa.int64())
        if left.num_rows and right.num_rows:
            slots = right["slots"].combine_chunks().flatten()
            known, wanted = _bytes(slots.field("digest")), _bytes(left["digest"])
            bits = np.unpackbits(np.frombuffer(right["bits"][0].as_py(), np.uint8)).astype(bool)
            slot = find_slots(wanted, bits, len(known))
            member = (slot >= 0) & (known[slot] == wanted).all(1)
            at = pa.array(slot, mask=~member)
            keep, size = slots.field("keep_id").take(at), slots.field("group_size").take(at)
        return pa.table({"doc_id": left["doc_id"], "digest": left["digest"], "member": pa.array(member), "keep_id": keep, "group_size": size})

    return (rows.groupBy("bucket", "part").cogroup(copies.groupBy("bucket", "part"))
            .applyInArrow(find, "doc_id long, digest binary, member boolean, keep_id long, group_size long"))


def group_repeats(found: DataFrame) -> DataFrame:
    """Result of a lookup with the digests that the history lacks grouped among themselves.

    ``found`` should be a stored table. Gives doc_id, digest, keep_id, group_size and kept.
    """
    new = found.filter("NOT member").select("doc_id", "digest")
    grouped = new.join(distinct_digests(new), "digest").select("doc_id", "digest", "keep_id", "group_size")
    return (found.filter("member").drop("member").unionByName(grouped)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))
