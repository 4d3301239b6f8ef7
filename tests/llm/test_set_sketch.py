"""Groups by SetSketch registers against comparing all pairs of texts."""

from __future__ import annotations

import numpy as np
import pytest
from odd_texts import ODD_TEXTS

from urbanair.llm import set_sketch

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size=5):
    words = (text or "").translate(A_TO_Z).encode().split()
    return frozenset(tuple(words[at: at + size]) for at in range(max(1, len(words) - size + 1))) if words else frozenset()


def plain(rows, percent):
    """Sorted (doc_id, shingles, smallest doc_id of the group) by comparing all pairs; no id counts as the largest."""
    sets = [shingles(text) for _, text in rows]
    lowest = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    linked = [[b for b, other in enumerate(sets) if one and other and 100 * len(one & other) >= percent * len(one | other)] for one in sets]
    before = None
    while before != lowest:
        before, lowest = lowest, [min([lowest[a], *(lowest[b] for b in linked[a])]) for a in range(len(rows))]
    return sorted(((doc_id, len(found), low) for (doc_id, _), found, low in zip(rows, sets, lowest)), key=str)


@pytest.mark.parametrize("block", [2048, 20])
def test_groups_match_comparing_all_pairs(documents, store, monkeypatch, block):
    monkeypatch.setattr(set_sketch, "BLOCK_SETS", block)
    rng = np.random.default_rng(6)
    base = [f"w{n}" for n in rng.integers(0, 900, 200)]
    texts = [*ODD_TEXTS, " ".join(base)]
    for n in range(150):  # copies of one text around the limit of similarity, most of them less similar to each other
        words = list(base)
        for at in rng.integers(0, 200, n // 20):
            words[at] = f"n{n}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts)) + [(None, "no id"), (None, "no id"), (None, texts[-1]), (3, "again and"), (3, "again and"), (900, "No  ID")]
    found = [tuple(float("inf") if at == 2 and value is None else value for at, value in enumerate(row))
             for row in set_sketch.near_duplicates(documents(rows), 5, 85, store).collect()]
    assert sorted(found, key=str) == plain(rows, 85)


def test_no_documents(documents, store):
    assert set_sketch.near_duplicates(documents([]), 5, 85, store).collect() == []
    assert [tuple(row) for row in set_sketch.near_duplicates(documents([None]), 5, 85, store).collect()] == [(0, 0, 0)]


def test_sketch_of_a_union_is_the_merged_sketch():
    rng = np.random.default_rng(1)
    one, other = (np.unique(rng.integers(0, 1 << 63, size, np.uint64)) for size in (9000, 50))
    assert set_sketch.merge_sketches(set_sketch.sketch(one), set_sketch.sketch(other)) == set_sketch.sketch(np.union1d(one, other))


def test_registers_agree_as_often_as_sets_are_similar():
    """Bands find similar sets, and the likelihood rules out others but none at the limit."""
    rng = np.random.default_rng(3)
    agreeing, ruled_out = [], 0
    for size in (20, 200, 3000):
        for _ in range(100):
            values = rng.integers(0, 1 << 63, size * 115 // 100, np.uint64)
            cut = (len(values) - size) // 2
            one, other = np.unique(values[: len(values) - cut]), np.unique(values[cut:])
            similarity = len(np.intersect1d(one, other)) / len(values)
            first, second = (np.frombuffer(set_sketch.sketch(found), np.uint8) for found in (one, other))
            agreeing.append((first == second).mean() - similarity)
            assert set_sketch.may_be_similar(first, len(one), second[None], np.array([len(other)]), similarity)[0]
            far = np.frombuffer(set_sketch.sketch(values[len(values) // 2:]), np.uint8)
            ruled_out += not set_sketch.may_be_similar(first, len(one), far[None], np.array([len(one)]), 0.85)[0]
    assert abs(np.mean(agreeing)) < 0.02 and ruled_out > 290
