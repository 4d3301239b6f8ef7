"""Ranked lexical search with whole-number scores over a length-stratified index.

Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in
lower case. A document of n terms has the normaliser ``m = 50 + 50 * n / mean length``, rounded
down. A term that occurs tf times adds its weight times ``10**9 * tf / (1000 * tf + 20 * m)``.

Documents with equal m form a stratum. The index of a block of documents lists the postings of
each term by stratum, and the share of a score that a tf gives within a stratum is computed once
for each tf. The greatest share of each term in a stratum bounds all scores there. A query visits
the strata with the highest bounds first, and then only those that can still reach its last place.

Statistics cover all documents. Those without an id are left out; null texts have no terms;
rows that repeat an id are documents of their own, and so are repeated queries. An empty
table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from urbanair.llm.batches import chunks, spans
from urbanair.llm.meetings import meet

# Terms, with repeats, in the documents that a task indexes at a time.
BLOCK_TERMS = 2_000_000
_TO_WORDS = bytes(byte + 32 if chr(byte) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else byte if byte >= 128 or chr(byte).isalnum() else 32
                  for byte in range(256))


def count_terms(texts: DataFrame, key: str) -> DataFrame:
    """``key`` and n, the number of terms of each whole text, with its distinct terms, joined by spaces, and how often each occurs (counts)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in chunks(batch.column(1)):
                found = [Counter(text.translate(_TO_WORDS).split()) for text in part.cast(pa.binary()).to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                terms = pa.array(map(b" ".join, found), pa.binary()).cast(pa.string())
                counts = pa.array([count for counts in found for count in counts.values()], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), pa.array([counts.total() for counts in found], pa.int64()),
                     terms, pa.ListArray.from_arrays(ends, counts)], [key, "n", "terms", "counts"])

    return (texts.filter(F.col(key).isNotNull()).select(F.col(key).cast("long"), "text")
            .mapInArrow(count, f"{key} long, n long, terms string, counts array<int>"))


def _split(terms: pa.Array) -> pa.ListArray:
    return pc.split_pattern(terms, " ")


class _Index:
    """Postings of a block of documents, by term, stratum and document."""

    def __init__(self, block: pa.Table):
        block = block.combine_chunks()
        self.ids = block["id"].to_numpy()
        norms, stratum = np.unique(block["m"].to_numpy(), return_inverse=True)
        self.documents = np.bincount(stratum)  # of each stratum
        lists = _split(block["terms"].combine_chunks())
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        coded = lists.flatten().dictionary_encode()
        self.vocabulary = coded.dictionary
        document = np.repeat(np.arange(len(self.ids)), lengths)
        times = block["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        group = coded.indices.to_numpy().astype(np.int64) * len(norms) + stratum[document]
        order = np.argsort(group, kind="stable")
        self.document, group, times = document[order], group[order], times[order]
        # The share of a score is computed once for each tf of a stratum.
        most = int(times.max(initial=0)) + 1
        pairs, pair = np.unique(group % len(norms) * most + times, return_inverse=True)
        tf, m = pairs % most, norms[pairs // most]
        self.share = (10 ** 9 * tf // (1000 * tf + 20 * m))[pair]
        # Groups: the postings of one term in one stratum.
        self.start = np.flatnonzero(np.diff(group, prepend=-1))
        self.size = np.diff(self.start, append=len(group))
        self.stratum = group[self.start] % len(norms)
        self.bound = np.maximum.reduceat(self.share, self.start) if len(group) else self.share
        self.of_term = np.searchsorted(group[self.start] // len(norms), np.arange(len(self.vocabulary) + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the first ``count`` documents for terms, given by their numbers in the vocabulary."""
        sizes = self.of_term[terms + 1] - self.of_term[terms]
        groups, weight = spans(self.of_term[terms], sizes), np.repeat(weights, sizes)
        bounds = np.zeros(len(self.documents), np.int64)
        np.add.at(bounds, self.stratum[groups], weight * self.bound[groups])
        order = np.argsort(-bounds, kind="stable")
        visits = int(np.searchsorted(np.cumsum(self.documents[order]), 2 * count)) + 1
        scores = np.zeros(len(self.ids), np.int64)
        visit, lowest = np.zeros(len(bounds), bool), 1
        visit[order[:visits]] = True
        for _ in range(2):
            chosen = visit[self.stratum[groups]]
            part = groups[chosen]
            at = spans(self.start[part], self.size[part])
            np.add.at(scores, self.document[at], np.repeat(weight[chosen], self.size[part]) * self.share[at])
            if np.count_nonzero(scores) >= count:
                lowest = max(1, int(np.partition(scores, -count)[-count]))
            visit = ~visit & (bounds >= lowest)
        found = np.flatnonzero(scores >= lowest)
        found = found[np.lexsort((self.ids[found], -scores[found]))][:count]
        return self.ids[found], scores[found]


def _answer(index: _Index, queries: pa.RecordBatch, count: int) -> pa.RecordBatch:
    terms, weights = _split(queries["terms"]), queries["counts"].flatten().to_numpy().astype(np.int64)
    numbers = pc.fill_null(pc.index_in(terms.flatten(), index.vocabulary), -1).to_numpy()
    ends = np.cumsum([0, *terms.value_lengths().to_numpy()])
    rows = []
    for query, first, last in zip(queries["id"].to_pylist(), ends[:-1], ends[1:]):
        known = numbers[first: last] >= 0
        ids, scores = index.search(numbers[first: last][known].astype(np.int64), weights[first: last][known], count)
        rows.append((np.full(len(ids), query), ids, scores))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column), pa.int64()) for column in zip(*rows)], ["query_row", "doc_id", "score"])


def search(documents: DataFrame, queries: DataFrame, count: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """item_id, rank, doc_id and score of the first ``count`` documents with a score above 0 for each query.

    ``documents`` has doc_id and text, ``queries`` item_id and text. Equal scores come by ascending doc_id.
    ``store`` writes a table where all executors can read it, and reads it back.
    """
    counted = store(count_terms(documents, "doc_id").filter("n > 0"))
    items = store(count_terms(queries, "item_id").select(F.monotonically_increasing_id().alias("id"), "item_id", "terms"))
    total = counted.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    n_documents, n_terms = total["documents"], max(1, total["terms"])

    each = F.explode(F.split("terms", " ")).alias("term")
    wanted = items.select("id", each).filter("term <> ''")
    spread = counted.select(each).join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").count()
    weight = F.floor(1000 * F.log((2 * F.lit(n_documents) + 2) / (2 * F.col("count") + 1))).cast("int")
    weighted = wanted.join(spread, "term").groupBy("id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))

    norm = F.lit(50).cast("long") + F.expr(f"(50 * n * {n_documents}) div {n_terms}")
    counted = counted.select(F.col("doc_id").alias("id"), norm.alias("m"), "n", "terms", "counts")
    # Documents in the order of their strata, cut into blocks. Since the lengths of all add up, there are at most ten
    # times the root of n_documents strata: few enough to send to all tasks.
    strata = counted.groupBy("m").agg(F.count("*").alias("size"), F.sum("n").alias("length"))
    strata = strata.withColumn("before", F.sum("length").over(Window.orderBy("m")) - F.col("length"))
    place = F.floor((F.col("before") + F.pmod(F.xxhash64("id"), F.col("size")) / F.col("size") * F.col("length")) / BLOCK_TERMS)
    blocks = counted.join(F.broadcast(strata), "m").select(place.alias("at"), "id", "m", "terms", "counts")
    last = F.lit(n_terms // BLOCK_TERMS).cast("long")
    asked = weighted.select(F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("at"), "id",
                            F.lit(0).cast("long").alias("m"), F.array_join("terms.term", " ").alias("terms"), F.col("terms.weight").alias("counts"))
    found = meet(blocks, asked, _Index, lambda index, part: _answer(index, part, count), "query_row long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= count)
            .join(items.select(F.col("id").alias("query_row"), "item_id"), "query_row").select("item_id", "rank", "doc_id", "score"))
