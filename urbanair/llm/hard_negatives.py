"""Hard negatives for contrastive training, by exact integer inner products.

An anchor's positives are the rows of its own label with the highest inner products.
Its hard negatives are rows of other labels that score a given share of a positive's
score: close enough to be hard, not so close that they may be positives themselves.

Every anchor meets every row. The products are packed: the components of several rows
are made non-negative and put into separate bit fields of one wide integer, so that one
multiplication with an anchor's component serves them all. The sums never leave their
fields, hence the scores cut out of them are exact. The wide integers are held in
doubles, which are exact below 2**53 and multiply fastest. Components too large for
that are multiplied as they are, in 64-bit integers, which the scores must fit.

Rows without id, label or vector take no part; shorter vectors are padded with zeros.
Rows that repeat an id are rows of their own. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from urbanair.llm.meetings import meet

# Rows that a task compares with anchors at a time, on average.
BLOCK_ROWS = 16_384
# Labels are dealt into this many groups, so that a search for positives skips most other labels.
LABEL_GROUPS = 16
# Bits of a double's exact integers.
_WIDE_BITS = 53
_MAX_COMPONENT = 1 << 24
_ANCHORS, _FIRST_ROWS, _MOST_ROWS = 256, 512, 8192
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def packed_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner product of each row of ``left`` with each row of ``right``, both 64-bit integers."""
    size = left.shape[1]
    if not size or not len(left) or not len(right):
        return np.zeros((len(left), len(right)), np.int64)
    low_left, low_right = int(left.min()), int(right.min())
    if max(-low_left, -low_right, int(left.max()), int(right.max())) > _MAX_COMPONENT:
        return left @ right.T
    raised_left, raised_right = left - low_left, right - low_right
    bits = (size * int(raised_left.max()) * int(raised_right.max())).bit_length() or 1
    fields = _WIDE_BITS // bits
    if not fields:
        return left @ right.T
    width = -(-len(right) // fields)
    packed = np.zeros((width, size))
    for field in range(fields):
        part = raised_right[field * width: (field + 1) * width]
        packed[: len(part)] += part * 2.0 ** (field * bits)
    wide = (raised_left.astype(np.float64) @ packed.T).astype(np.int64)
    scores = np.concatenate([wide >> field * bits & (1 << bits) - 1 for field in range(fields)], axis=1)[:, : len(right)]
    scores += low_right * left.sum(1)[:, None] + low_left * right.sum(1)[None, :] - size * low_left * low_right
    return scores


def _matrix(vectors: pa.Array, size: int = 0) -> np.ndarray:
    """Lists of integers as the rows of a matrix with at least ``size`` columns."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(vectors), max(size, int(lengths.max(initial=0)))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _keep_best(found: list[np.ndarray], count: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The first ``count`` of each anchor among (anchor, score, id), and which of them is the last that fits."""
    anchor, score, ids = found
    order = np.lexsort((ids, -score, anchor))
    anchor = anchor[order]
    rank = np.arange(len(order)) - np.searchsorted(anchor, anchor)
    order, rank = order[rank < count], rank[rank < count]
    return [column[order] for column in found], rank == count - 1


def _search(block: tuple, anchors: pa.RecordBatch, same_label: bool, count: int) -> pa.RecordBatch:
    """The best ``count`` rows of a block for each range of scores of each anchor."""
    rows, ids, labels, vectors = block
    own = _matrix(anchors["vector"], vectors.shape[1])
    vectors = np.pad(vectors, ((0, 0), (0, own.shape[1] - vectors.shape[1])))
    lows, highs = (_matrix(anchors[name]) for name in ("lows", "highs"))
    ranges = anchors["lows"].value_lengths().to_numpy()
    own_row, own_label = anchors["row"].to_numpy(), anchors["label"].to_numpy()
    results = []
    for first in range(0, len(own), _ANCHORS):
        at = slice(first, first + _ANCHORS)
        low, high = lows[at].copy(), highs[at]
        low[np.arange(low.shape[1]) >= ranges[at, None]] = _HIGHEST
        best = [[np.zeros(0, np.int64)] * 3 for _ in range(low.shape[1])]
        start, width = 0, _FIRST_ROWS
        while start < len(rows):
            part = slice(start, start + width)
            scores = packed_products(own[at], vectors[part])
            fits = (scores >= low.min(1, initial=_HIGHEST)[:, None]) & (scores <= high.max(1, initial=_LOWEST)[:, None])
            fits &= (own_label[at, None] == labels[part]) == same_label
            fits &= own_row[at, None] != rows[part]
            anchor, row = np.nonzero(fits)
            score, found = scores[anchor, row], ids[part][row]
            for number in range(low.shape[1]):
                hit = (score >= low[anchor, number]) & (score <= high[anchor, number])
                joined = [np.concatenate(pair) for pair in zip(best[number], (anchor[hit], score[hit], found[hit]))]
                best[number], last = _keep_best(joined, count)
                low[best[number][0][last], number] = best[number][1][last]
            start, width = start + width, min(2 * width, _MOST_ROWS)
        results += [(own_row[at][a], np.full(len(a), number), i, s) for number, (a, s, i) in enumerate(best)]
    columns = [np.concatenate(column) if column else np.zeros(0, np.int64) for column in zip(*results)] or [np.zeros(0, np.int64)] * 4
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["row", "number", "vec_id", "score"])


def _best_rows(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """row, number, rank, vec_id and score of the best ``count`` rows for each anchor and range of scores."""

    def prepare(block: pa.Table) -> tuple:
        return *(block[name].to_numpy() for name in ("row", "vec_id", "label")), _matrix(block["vector"])

    columns = ["at", "row", "vec_id", "label", "vector", "lows", "highs"]
    none = F.lit(None).cast("array<long>")
    found = meet(rows.withColumns({"lows": none, "highs": none}).select(columns), anchors.select(columns), prepare,
                 lambda block, part: _search(block, part, same_label, count), "row long, number long, vec_id long, score long")
    order = Window.partitionBy("row", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int, negatives: int, low_percent: int, high_percent: int,
                        store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and vector (an array of integers). For each anchor and each of its
    ``positives`` best rows of the same label, these are the ``negatives`` best rows of other labels
    that score from ``low_percent`` to ``high_percent`` of the positive's score. Equal scores come by
    ascending vec_id. ``store`` writes a table where all executors can read it, and reads it back.
    """
    group = F.pmod(F.hash("label"), F.lit(LABEL_GROUPS))
    rows = store(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"),
                                F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
                 .filter("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
                 .withColumns({"row": F.monotonically_increasing_id(), "label_group": group}))
    sizes = {row["label_group"]: row["count"] for row in rows.groupBy("label_group").count().collect()}
    blocks = [-(-sizes.get(number, 0) // BLOCK_ROWS) for number in range(LABEL_GROUPS)]
    if not sum(blocks):
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    first = F.get(F.array(*(F.lit(sum(blocks[:number])) for number in range(LABEL_GROUPS))), F.col("label_group"))
    of_label = F.get(F.array(*map(F.lit, blocks)), F.col("label_group"))
    anchors = rows.filter("anchor")
    rows = rows.withColumn("at", first + F.pmod(F.xxhash64("row"), of_label))

    near = _best_rows(rows, anchors.select("*", F.explode(F.sequence(first, first + of_label - 1)).alias("at"),
                                           F.array(F.lit(_LOWEST)).alias("lows"), F.array(F.lit(_HIGHEST)).alias("highs")), True, positives)
    near = store(near.select("row", (F.col("rank") - 1).cast("long").alias("number"), F.col("vec_id").alias("positive_id"),
                             F.col("score").alias("positive_score")))
    scores = near.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("number", "positive_score"))).alias("near"))
    # Whole numbers n with low_percent * p <= 100 * n <= high_percent * p.
    lows = F.transform("near", lambda x: F.ceil(x["positive_score"] * low_percent / F.lit(100)))
    highs = F.transform("near", lambda x: F.floor(x["positive_score"] * high_percent / F.lit(100)))
    hard = _best_rows(rows, anchors.join(scores, "row").select(
        "row", "vec_id", "label", "vector", lows.alias("lows"), highs.alias("highs"),
        F.explode(F.sequence(F.lit(0), F.lit(sum(blocks) - 1))).alias("at")), False, negatives)
    hard = hard.select("row", "number", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return (hard.join(near, ["row", "number"]).join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
