"""Exact and near deduplication against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import xxhash
from odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from urbanair.llm import exact_dedup, simhash
from urbanair.llm.components import connected_components

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_perfect_hash_gives_each_member_its_own_slot():
    for count in (0, 1, 2, 5000):
        digests = np.random.default_rng(count).integers(0, 256, (count, 32), np.uint8)
        bits = exact_dedup.build_hash(digests)
        assert sorted(exact_dedup.find_slots(digests, bits, count)) == list(range(count))


def test_repeats_are_found_among_members_and_new_texts(documents, store, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 4)
    monkeypatch.setattr(exact_dedup, "LOOKUP_ROWS", 3)
    rows = list(enumerate(["Word", "wOrd", "ÄB", "äb", *ODD_TEXTS, *["hot"] * 30])) + [(None, "word"), (None, "lonely"), (7, "hot"), (7, "hot")]
    texts = [(doc_id, (text or "").translate(A_TO_Z)) for doc_id, text in rows]
    digests = store(exact_dedup.text_digests(documents(rows)))
    # A history without the hot text: it is grouped among the new ones.
    for history in (digests, digests.filter(F.col("digest") != F.unhex(F.lit(hashlib.sha256(b"hot").hexdigest())))):
        index = store(exact_dedup.build_index(exact_dedup.distinct_digests(history), digests.count()))
        found = exact_dedup.group_repeats(store(exact_dedup.look_up(digests, index))).collect()
        groups = defaultdict(list)
        for doc_id, text in texts:
            groups[hashlib.sha256(text.encode()).digest()].append(doc_id)
        assert len(found) == len(rows)
        for row in found:
            same = groups[bytes(row["digest"])]
            keep = max((i for i in same if i is not None), default=None)
            assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(same), row["doc_id"] == keep)


def test_exact_dedup_of_an_empty_table(documents, store):
    digests = store(exact_dedup.text_digests(documents([])))
    index = store(exact_dedup.build_index(exact_dedup.distinct_digests(digests), 0))
    assert exact_dedup.group_repeats(store(exact_dedup.look_up(digests, index))).collect() == []


def plain_fingerprint(text: str | None, size: int) -> int:
    words = (text or "").translate(A_TO_Z).encode().split()
    shingles = [b" ".join(words[i: i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_comparing_all_pairs(documents, store):
    rng = np.random.default_rng(5)
    base = [f"w{n}" for n in rng.integers(0, 500, 400)]
    texts = [*ODD_TEXTS]
    for n in range(60):
        words = list(base)
        for at in rng.integers(0, 400, n // 10):
            words[at] = f"n{n}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts)) + [(None, "no id"), (3, "again"), (3, "again")]
    found = simhash.near_duplicates(documents(rows), 3, 3, store).collect()
    values = {simhash_value & (1 << 64) - 1 for simhash_value in (row["fingerprint"] for row in found)}
    assert values == {plain_fingerprint(text, 3) for _, text in rows}
    lowest = {value: min([i for i, t in rows if i is not None and plain_fingerprint(t, 3) == value], default=10 ** 9) for value in values}
    for _ in values:
        lowest = {a: min(lowest[b] for b in values if (a ^ b).bit_count() <= 3) for a in values}
    assert len(found) == len(rows)
    assert all((row["component_id"] if row["component_id"] is not None else 10 ** 9) == lowest[row["fingerprint"] & (1 << 64) - 1] for row in found)


def test_links_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(1)
    values = set()
    for base in rng.integers(-2 ** 63, 2 ** 63 - 1, 30).tolist():
        for _ in range(20):
            flips = sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False))
            values.add(int(np.uint64((base ^ flips) & (1 << 64) - 1).astype(np.int64)))
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for most in (0, 1, 2, 3):
        found = {frozenset(row) for row in simhash.find_links(table, most).collect()}
        mask = (1 << 64) - 1
        assert found == {frozenset((a, b)) for a in values for b in values if a < b and ((a ^ b) & mask).bit_count() <= most}


def test_components_of_chains_stars_and_nothing(spark, store):
    links = [(n, n + 1) for n in range(100, 160)] + [(5, n) for n in range(6, 30)] + [(3, 3), (70, 69), (69, 70)]
    found = {tuple(row) for row in connected_components(spark.createDataFrame(links, "a long, b long"), store).collect()}
    assert found == {(n, 100) for n in range(101, 161)} | {(n, 5) for n in range(6, 30)} | {(70, 69)}
    assert connected_components(spark.createDataFrame([], "a long, b long"), store).collect() == []
