"""Hard negatives against comparing all rows in plain Python."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanair.llm import hard_negatives
from urbanair.llm.hard_negatives import mine_hard_negatives, packed_products

SCHEMA = "vec_id long, label int, vector array<long>, row string, at int"


def plain(rows, anchors, positives, negatives, low, high):
    rows = [row for row in rows if None not in row[:3] and None not in row[2]]
    found = []
    for anchor in (row for row in rows if row[0] in anchors):
        scored = sorted(((-sum(a * b for a, b in zip(anchor[2], row[2])), row[0], row[1]) for row in rows if row is not anchor))
        for score, positive, _ in [s for s in scored if s[2] == anchor[1]][:positives]:
            hard = [s for s in scored if s[2] != anchor[1] and low * -score <= 100 * -s[0] <= high * -score][:negatives]
            found += [(anchor[0], positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("most, size", [(1, 3), (150, 64), (20_000, 64), (1 << 20, 5), (1 << 28, 4), (0, 2), (5, 0)])
def test_packed_products_are_exact(most, size):
    rng = np.random.default_rng(most)
    left, right = (rng.integers(-most, most + 1, (count, size)) for count in (7, 11))
    assert packed_products(left, right).tolist() == (left @ right.T).tolist()


def test_all_ranks_match_comparing_all_rows(spark, store, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(2)
    # Few distinct values, so that many scores are equal; half the rows have one label.
    rows = [(n, int(rng.choice([1, 1, 1, 2, 3, 4])), rng.integers(-2, 4, 6).tolist()) for n in range(300)]
    rows += [(300, None, [1] * 6), (301, 1, None), (None, 1, [9] * 6), (302, 2, [None] * 6), (303, 9, [3] * 6), (304, 2, [4, 4]), (305, 2, []),
             (306, 3, [3] * 6), (306, 3, [3] * 6)]
    table = spark.createDataFrame([(*row, "clash", 7) for row in rows], SCHEMA)
    anchors = {*range(0, 300, 9), 301, 303, 304, 305, 306}
    found = mine_hard_negatives(table, F.col("vec_id").isin(*anchors), 4, 3, 50, 95, store).collect()
    assert sorted(map(tuple, found)) == plain(rows, anchors, 4, 3, 50, 95)


def test_nothing_to_mine(spark, store):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True), 5, 3, 50, 95, store).collect() == []
    one = spark.createDataFrame([(1, 1, [1], "", 0), (2, 2, [1], "", 0)], SCHEMA)
    assert mine_hard_negatives(one, F.lit(None).cast("boolean"), 5, 3, 50, 95, store).collect() == []
    assert mine_hard_negatives(one, F.lit(True), 5, 3, 50, 95, store).collect() == []
