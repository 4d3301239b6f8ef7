"""Near duplicates by SimHash fingerprints.

A fingerprint has 64 bits. Texts whose fingerprints differ in few bits are linked,
and linked texts form groups. To find links without comparing all pairs, each
fingerprint is mapped to the number of set bits in each of its 32 segments of two
bits. The Manhattan distance of two such points is never more than the number of
differing bits. With at most three differing bits, one half of the segments is at a
distance of one or less. So each half is a cell of a grid, and a point meets the
points in its own cell and in the neighbouring cells, one step up in one segment.
Pairs found there are checked by their whole Manhattan distance and then bit by bit.

Equal fingerprints are compared only once. Null and empty texts have fingerprint
zero and are linked like any other. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from urbanair.llm.batches import chunks
from urbanair.llm.components import connected_components

HASH_SEED = 42
# The grid finds every pair up to this distance.
MAX_DISTANCE = 3
_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bits that are set in more than half the XXH64 hashes of the text's shingles, repeats included."""
    import xxhash

    words = text.split()  # bytes split at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    last = ends[min(shingle_words, len(words)) - 1:]
    counts, hash_of = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for first in range(0, len(last), _BLOCK):
        part = last[first: first + _BLOCK]
        starts = [0, *ends][first: first + len(part)]
        hashes = np.array([hash_of(joined[a: b - 1], HASH_SEED) for a, b in zip(starts, part)], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit integer) of each whole text, A-Z in lower case."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                plain = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
                values = [fingerprint(text, shingle_words) for text in plain]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def segment_counts(value: Column) -> Column:
    """Set bits in each two-bit segment, written as 00, 01 or 11, so that distances are counts of differing bits."""
    other = F.shiftrightunsigned(value, 1)
    some = value.bitwiseOR(other).bitwiseAND(F.lit(_LOW_BITS))
    both = value.bitwiseAND(other).bitwiseAND(F.lit(_LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def find_links(values: DataFrame, max_distance: int) -> DataFrame:
    """Pairs a, b of distinct ``fingerprint`` values that differ in 1 to ``max_distance`` bits; a pair can come twice."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    points = values.select("fingerprint", segment_counts(F.col("fingerprint")).alias("point"))
    halves = [F.struct(F.lit(half).alias("half"), F.shiftrightunsigned("point", 32 * half).bitwiseAND(F.lit(0xFFFFFFFF)).alias("cell"))
              for half in (0, 1)]
    cells = points.select("fingerprint", "point", F.explode(F.array(*halves)).alias("at")).select("fingerprint", "point", "at.*")
    # One step up in a segment turns 00 into 01 or 01 into 11; a segment at 11 has no step.
    steps = [F.lit(0).cast("long")]
    for low in range(0, _SEGMENTS, 2) if max_distance > 1 else ():
        one, two = F.lit(1 << low).cast("long"), F.lit(2 << low).cast("long")
        steps.append(F.when(F.col("cell").bitwiseAND(one) == 0, one).when(F.col("cell").bitwiseAND(two) == 0, two))
    near = cells.select("fingerprint", "point", "half", "cell", F.explode(F.array(*steps)).alias("step")).filter("step IS NOT NULL")
    near = near.select("half", F.col("cell").bitwiseOR(F.col("step")).alias("cell"), "step",
                       F.col("fingerprint").alias("a"), F.col("point").alias("point_a"))
    cells = cells.select("half", "cell", F.col("fingerprint").alias("b"), F.col("point").alias("point_b"))
    close = ((F.bit_count(F.col("point_a").bitwiseXOR(F.col("point_b"))) <= max_distance)
             & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
             & ((F.col("step") != 0) | (F.col("a") < F.col("b"))))
    near, cells = near.alias("near"), cells.alias("cells")
    same_cell = (F.col("near.half") == F.col("cells.half")) & (F.col("near.cell") == F.col("cells.cell"))
    return near.join(cells, same_cell & close).select("a", "b")


def near_duplicates(documents: DataFrame, shingle_words: int, max_distance: int,
                    store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id that a document is linked to, itself included.

    ``store`` writes a table where all executors can read it, and reads it back.
    """
    marked = store(fingerprints(documents, shingle_words))
    values = store(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(find_links(values, max_distance), store)
    rooted = (values.join(roots, values["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
