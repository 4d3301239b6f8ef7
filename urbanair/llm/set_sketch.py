"""Near duplicates by SetSketch registers of word shingles.

Each distinct set of shingles gets a sketch of 144 registers. A register is the minimum of
exponential hash values over the set, on a scale of powers of 1.2 and cut to one byte. So the
register of a union is the larger one of both, and similar sets agree in many registers.

Sets that agree in all registers of a band meet in a bucket. How likely they are to be similar
is judged from all registers together: how many are larger in one set, in the other, or equal,
given both sizes. What is not ruled out is confirmed on the full sets.

Buckets never give all their pairs. First, each bucket's most central set is compared with the
others. Only sets that this leaves apart from it are then compared with the whole bucket, in
blocks, and one link to each group of already linked sets is kept. Groups are the same as if
all pairs in a bucket had been compared. Two sets at the limit of similarity share no bucket
with a probability below 0.001 %.

Words are runs of characters other than ASCII white space, A-Z in lower case. Texts with fewer
words than a shingle are one shingle; texts without words, null ones included, are linked with
nothing. Rows that repeat a text are linked, also if they repeat the id or have none; null ids
lose against all others. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from urbanair.llm.batches import chunks
from urbanair.llm.components import connected_components
from urbanair.llm.meetings import meet

BANDS, BAND_REGISTERS = 24, 6
REGISTERS = BANDS * BAND_REGISTERS
# Ratio of neighbouring register values, and the rate of the exponential values.
_BASE, _RATE = 1.2, 20.0
# Sets that a task holds at a time.
BLOCK_SETS = 2048
# Pairs stay if the limit of similarity is at most exp(12) times less likely than the likeliest registers.
_LEAST_LIKELY = 12.0
_MIX = np.random.default_rng(8).integers(1 << 62, 1 << 63, REGISTERS + 64, np.uint64) * np.uint64(2) + np.uint64(1)
_PART = 1 << 12


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of a text in lower case."""
    import xxhash

    found = text.split()  # bytes split at ASCII white space only
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    mixed = np.full(count, size, np.uint64)
    for place in range(size):
        mixed = (mixed ^ hashes[place: place + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def sketch(shingles: np.ndarray) -> bytes:
    """Registers of a non-empty set, a byte each."""
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for first in range(0, len(shingles), _PART):
        lowest = np.minimum(lowest, (shingles[None, first: first + _PART] * _MIX[:REGISTERS, None]).min(1))
    value = -np.log1p(-(lowest.astype(np.float64) + 0.5) / 2.0 ** 64 * (1 - 1e-16)) / _RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(_BASE)), 0, 255).astype(np.uint8).tobytes()


def merge_sketches(one: bytes, other: bytes) -> bytes:
    """The sketch of the union of two sets."""
    return np.maximum(np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)).tobytes()


def _larger(share: np.ndarray) -> np.ndarray:
    return -np.log1p(-share * (_BASE - 1) / _BASE) / np.log(_BASE)


def may_be_similar(own: np.ndarray, own_size: int, others: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sets can have at least the given Jaccard similarity with another, judged by likelihood from all registers."""
    fits = np.minimum(sizes, own_size) >= similarity * np.maximum(sizes, own_size) - 1e-9
    at = np.flatnonzero(fits)
    part = own_size / (own_size + sizes[at])
    up = np.count_nonzero(own > others[at], axis=1)
    down = np.count_nonzero(own < others[at], axis=1)
    seen = np.stack([up, down, REGISTERS - up - down])
    chance = np.stack([_larger(np.maximum(part - (1 - part) * similarity, 1e-12)), _larger(np.maximum(1 - part - part * similarity, 1e-12))])
    chance = np.concatenate([chance, 1 - chance.sum(0, keepdims=True)])
    less_likely = (seen * np.log(np.maximum(seen, 1) / (REGISTERS * chance))).sum(0)
    fits[at] = (less_likely <= _LEAST_LIKELY) | (seen[2] >= REGISTERS * chance[2])
    return fits


def _read_texts(documents: DataFrame, words: int, with_shingles: bool) -> DataFrame:
    """doc_id, size, digest and registers of each text's set of shingles, or its shingles in place of the registers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                sets = [shingle_set(text, words) for text in pc.ascii_lower(texts).cast(pa.binary()).to_pylist()]
                content = [found.tobytes() if with_shingles else sketch(found) if len(found) else None for found in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(map(len, sets), pa.int64()),
                     pa.array([hashlib.md5(found).digest() for found in sets], pa.binary()), pa.array(content, pa.binary())],
                    ["doc_id", "size", "digest", "content"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, size long, digest binary, content binary")


def _prepare(block: pa.Table) -> tuple:
    shingles = [np.frombuffer(content, np.uint64) for content in block["shingles"].to_pylist()]
    registers = np.frombuffer(b"".join(block["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
    return block["node"].to_numpy(), block["root"].to_numpy(), registers, np.array([len(s) for s in shingles]), shingles


def _links(block: tuple, queries: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Confirmed links of each query with the block's sets, one for each root among them."""
    nodes, roots, registers, sizes, shingles = block
    pairs = []
    for node, root, own_registers, content in zip(*(queries[name].to_pylist() for name in ("node", "root", "registers", "shingles"))):
        own = np.frombuffer(content, np.uint64)
        at = np.flatnonzero(may_be_similar(np.frombuffer(own_registers, np.uint8), len(own), registers, sizes, percent / 100)
                            & ((roots != root) | (root == nodes)) & (nodes != node))
        if not len(at):
            continue
        values = np.concatenate([shingles[i] for i in at])
        shared = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
        common = np.add.reduceat(shared.astype(np.int64), np.cumsum(sizes[at]) - sizes[at])
        linked = at[100 * common >= percent * (len(own) + sizes[at] - common)]
        _, first = np.unique(roots[linked], return_index=True)
        pairs += [(node, other) for other in nodes[linked[first]].tolist()]
    return pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])


def _shared_buckets(sets: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """bucket, node, size and pivot (the most central set) for buckets with several sets; equal buckets come once."""
    bands = F.array(*(F.xxhash64(F.lit(band), F.substring("registers", band * BAND_REGISTERS + 1, BAND_REGISTERS)) for band in range(BANDS)))
    members = sets.select("node", F.explode(bands).alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("one"),
                                            F.bit_xor(F.xxhash64("node", F.lit(1))).alias("two")).filter("size > 1")
    buckets = buckets.groupBy("size", "one", "two").agg(F.min("bucket").alias("bucket")).select("bucket", "size")
    members = store(members.join(buckets, "bucket"))
    central = members.groupBy("node").agg(F.sum("size").alias("weight"))
    pivots = members.join(central, "node").groupBy("bucket").agg(F.max_by("node", F.struct("weight", "node")).alias("pivot"))
    return store(members.join(pivots, "bucket"))


def find_links(documents: DataFrame, sets: DataFrame, words: int, percent: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links a, b between nodes of ``sets`` that join the same sets as all similar pairs do.

    ``sets`` has node, doc_id, digest and registers of each distinct set of shingles in ``documents``.
    """
    buckets = _shared_buckets(sets, store)
    needed = sets.join(buckets.select("node").distinct(), "node", "left_semi")
    ids = needed.select(F.col("doc_id").alias("needed_id")).distinct()
    texts = documents.join(ids, F.col("doc_id").cast("long").eqNullSafe(F.col("needed_id")), "left_semi")
    full = _read_texts(texts, words, True).select("digest", F.col("content").alias("shingles")).dropDuplicates(["digest"])
    full = store(needed.select("node", "digest", "registers").join(full, "digest").drop("digest"))

    def compare(rows: DataFrame, queries: DataFrame) -> DataFrame:
        columns = ["at", "node", "root", "registers", "shingles"]
        return meet(rows.join(full, "node").select(columns), queries.join(full, "node").select(columns), _prepare,
                    lambda block, part: _links(block, part, percent), "a long, b long")

    # Each pivot with all sets that it shares a bucket with; each is its own root yet.
    stars = store(buckets.filter("node <> pivot").select("pivot", "node").distinct())
    parts = stars.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("parts"))
    place = F.xxhash64("pivot", "part").alias("at")
    rows = stars.join(parts, "pivot").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    queries = parts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    links = store(compare(rows.select(place, "node", F.col("node").alias("root")),
                          queries.select(place, F.col("pivot").alias("node"), F.col("pivot").alias("root"))))

    # Sets still apart from their bucket's pivot meet the whole bucket.
    roots = store(connected_components(links, store))
    rooted = (buckets.filter("size > 2").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    pivot_roots = rooted.filter("node = pivot").select("bucket", F.col("root").alias("pivot_root"))
    rooted = store(rooted.join(pivot_roots, "bucket").withColumn("parts", F.ceil(F.col("size") / BLOCK_SETS)))
    apart = rooted.filter("root <> pivot_root")
    place = F.xxhash64("bucket", "part").alias("at")
    rows = rooted.join(apart.select("bucket").distinct(), "bucket", "left_semi").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    queries = apart.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return store(links.union(compare(rows.select(place, "node", "root"), queries.select(place, "node", "root"))))


def near_duplicates(documents: DataFrame, words: int, percent: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that a document is linked to, itself included.

    Documents are linked if their sets of shingles of ``words`` words share at least ``percent`` % of their union.
    ``store`` writes a table where all executors can read it, and reads it back.
    """
    read = store(_read_texts(documents, words, False).withColumnsRenamed({"content": "registers"}))
    found = read.filter("size > 0")
    sets = store(found.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.any_value("registers").alias("registers"))
                 .withColumn("node", F.monotonically_increasing_id()))
    roots = connected_components(find_links(documents, sets, words, percent, store), store)
    rooted = (sets.join(roots, "node", "left").select("digest", "doc_id", F.coalesce("root", "node").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = rooted.join(lowest, "root").select("digest", "component_id")
    linked = found.join(groups, "digest").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    return linked.unionByName(read.filter("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id")))
