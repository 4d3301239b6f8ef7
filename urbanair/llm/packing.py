"""Packing of tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut into full pieces and a first, shorter
one. Shorter pieces are packed by sums of squares: with ``n[g]`` open sequences
that have ``g`` places left, a piece goes where the sum of all ``n[g]`` squared
becomes smallest. Long pieces go first. Full sequences are then closed, and the
pieces of the others are packed again while that saves sequences.

Pieces are packed in groups of a bounded number of rows, dealt by a hash, so
tasks and memory do not grow with the corpus. Web texts need about 0.2 % more
sequences than if every one were full, lengths without any short pieces up to 2 %.

Null and empty texts are pieces of one end token. Rows that repeat a document are
packed each on its own. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from urbanair.llm.batches import chunks
from urbanair.llm.tokens import KNOWN_PIECES, text_encoder

# Pieces that are packed together in one task.
GROUP_PIECES = 50_000
# The same where their token ids are at hand too.
SEQUENCE_GROUP_PIECES = 10_000
_ROUNDS = 8
_NONE = np.int64(1) << 40


def cut_documents(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int,
                  known_pieces: int = KNOWN_PIECES) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length and ids (little-endian 32-bit).

    A worker remembers the ids of up to about ``known_pieces`` words; fewer take less memory and more time.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file, known_pieces)
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                owner, piece, start, ids = [], [], [], []
                for row, tokens in enumerate(encoder.encode(texts)):
                    tokens = np.append(tokens, end_id).astype("<u4")
                    head = (len(tokens) - 1) % capacity + 1
                    cuts = [0, *range(head, len(tokens) + 1, capacity)]
                    owner += [row] * (len(cuts) - 1)
                    piece += range(len(cuts) - 1)
                    start += cuts[:-1]
                    ids += [tokens[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)).take(pa.array(owner)), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def _sum_of_squares(order: np.ndarray, lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """One pass over the pieces in ``order``; gives the pieces of each sequence."""
    counts = np.zeros(capacity + 1, np.int64)  # open sequences by places left
    waiting: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    full = []
    for row, length in zip(order.tolist(), lengths[order].tolist()):
        # Half the change of the sum for a sequence that has k places left afterwards.
        change = counts[: capacity + 1 - length] - counts[length:] + 1.0
        change[0] = 0.5 - counts[length]
        change[counts[length:] == 0] = _NONE
        left = int(change.argmin())
        if change[left] <= counts[capacity - length] + 0.5:
            sequence = waiting[left + length].pop()
            counts[left + length] -= 1
        else:
            sequence, left = [], capacity - length
        sequence.append(row)
        if left:
            waiting[left].append(sequence)
            counts[left] += 1
        else:
            full.append(sequence)
    return full + [sequence for group in waiting for sequence in group]


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    rows, done, best = np.argsort(-lengths, kind="stable"), [], None
    for _ in range(_ROUNDS):
        packed = _sum_of_squares(rows, lengths, capacity)
        if best is not None and len(done) + len(packed) >= len(best):
            break
        best = done + packed
        full = [s for s in packed if lengths[s].sum() == capacity]
        done = done + full
        rest = np.array([row for s in packed[len(full):] for row in s], np.int64)
        rows = rest[np.argsort(-lengths[rest], kind="stable")]
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, sequence in enumerate(best or []):
        number[sequence] = i
        offset[sequence] = np.cumsum(lengths[sequence]) - lengths[sequence]
    return number, offset


def _deal(pieces: DataFrame, capacity: int, group_pieces: int) -> tuple[DataFrame, int]:
    """Pieces that leave room in a sequence, with the ``_group`` that they are packed in, and the number of groups."""
    short = pieces.filter(F.col("length") < capacity)
    groups = max(1, math.ceil(short.count() / group_pieces))
    # Row numbers, since doc_ids can repeat.
    return short.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))), groups


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` of 1 to ``capacity``.

    ``pieces`` should be a stored table, since it is read twice. Its other columns
    travel along, so leave out what is not needed; columns with the new names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    short, groups = _deal(pieces, capacity, group_pieces)
    columns = pieces.columns
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        number, offset = pack_lengths(group["length"].to_numpy(), capacity)
        group = group.select(columns).append_column("sequence_id", pa.array(number * groups + key[0].as_py()))
        return group.append_column("offset", pa.array(offset))

    packed = short.groupBy("_group").applyInArrow(pack, schema)
    alone = pieces.filter(F.col("length") >= capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)


def build_sequences(pieces: DataFrame, capacity: int, group_pieces: int = SEQUENCE_GROUP_PIECES) -> DataFrame:
    """Training sequences: sequence_id, the documents of its pieces (doc_ids), their lengths, and all ids in a row.

    ``pieces`` (see ``cut_documents``) should be a stored table. Sequences are put together in the task that packs
    them, so the token ids are shuffled once, and those of full pieces not at all. The ids are little-endian 32-bit
    integers. A piece without doc_id has a null in doc_ids.
    """
    short, groups = _deal(pieces.select("doc_id", "length", "ids"), capacity, group_pieces)

    def build(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        number, offset = pack_lengths(group["length"].to_numpy(), capacity)
        order = np.lexsort((offset, number))
        group = group.take(order).combine_chunks()
        found, starts = np.unique(number[order], return_index=True)
        ends = pa.array([*starts, len(order)], pa.int32())
        doc_ids, lengths, ids = (pa.ListArray.from_arrays(ends, group[name].combine_chunks()) for name in ("doc_id", "length", "ids"))
        return pa.table({"sequence_id": found * groups + key[0].as_py(), "doc_ids": doc_ids, "lengths": lengths, "ids": pc.binary_join(ids, b"")})

    schema = "sequence_id long, doc_ids array<long>, lengths array<long>, ids binary"
    alone = pieces.filter(F.col("length") >= capacity).select(
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.array("doc_id").alias("doc_ids"), F.array("length").alias("lengths"), "ids")
    return short.groupBy("_group").applyInArrow(build, schema).unionByName(alone)
