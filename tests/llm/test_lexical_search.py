"""Ranked search against scoring every document in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from odd_texts import ODD_TEXTS

from urbanair.llm import lexical_search

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(A_TO_Z)))


def plain(documents, items, count):
    counted = [(doc_id, found) for doc_id, text in documents if doc_id is not None and (found := terms(text))]
    n, total = len(counted), sum(found.total() for _, found in counted)
    ranked = []
    for item_id, text in items:
        scores = Counter()
        for term in terms(text):
            holding = [(at, doc[1]) for at, doc in enumerate(counted) if term in doc[1]]
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(holding) + 1)))
            for at, found in holding:
                norm = 50 + 50 * found.total() * n // total
                scores[at] += weight * (10 ** 9 * found[term] // (1000 * found[term] + 20 * norm))
        best = sorted((-score, counted[at][0]) for at, score in scores.items() if score > 0)[:count]
        ranked += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(ranked)


@pytest.mark.parametrize("count", [1, 5, 1000])
def test_ranks_match_scoring_every_document(spark, documents, store, monkeypatch, count):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 2000)
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{int(k)}" for k in rng.zipf(1.5, rng.integers(1, 60)) % 200) for _ in range(300)]
    rows = list(enumerate([*texts, *texts[:20], *["same old w1 song"] * 90, *ODD_TEXTS])) + [(None, "w1 w2"), (5, "w1 again")]
    items = [(1, "W1, w2 w2; w3!"), (2, "w150 w151 w7"), (3, None), (4, ""), (5, "unheardof"), (6, "same song"), (7, texts[3]), (8, "東京 ÜBER über word")]
    queries = spark.createDataFrame([(*item, 3, "x") for item in items], "item_id long, text string, n int, terms string")
    found = lexical_search.search(documents(rows), queries, count, store).collect()
    assert sorted(map(tuple, found)) == plain(rows, items, count)


def test_nothing_to_search(spark, documents, store):
    queries = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.search(documents([]), queries, 5, store).collect() == []
    assert lexical_search.search(documents([None, " "]), queries, 5, store).collect() == []
    assert lexical_search.search(documents(["word"]), queries.limit(0), 5, store).collect() == []
