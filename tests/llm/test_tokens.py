"""Token files, packing and rank codec against the plain libraries."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from odd_texts import ODD_TEXTS

from urbanair.llm import packing, rank_codec, token_files
from urbanair.llm.tokens import TextEncoder


@pytest.fixture(scope="module")
def tokenizer():
    import os

    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    return plain


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("known_pieces", [1_000_000, 1])
def test_pieces_give_the_ids_of_whole_texts(tokenizer, tokenizer_path, known_pieces):
    encoder = TextEncoder(tokenizer_path("byte_bpe_50k.json"), known_pieces)
    for _ in range(2):  # the second time, all pieces are known, or forgotten again
        found = encoder.encode(pa.array(ODD_TEXTS, pa.string()))
        assert [ids.tolist() for ids in found] == [ids_of(tokenizer, text) for text in ODD_TEXTS]


@pytest.mark.parametrize("texts", [["a b\n", ""], ["a b\n", "c\n\nd", "e"], ["a ", "b\n", "c\t", None, "d"]])
def test_white_space_at_the_end_of_a_text_stays_apart_from_the_next(tokenizer, tokenizer_path, texts):
    found = TextEncoder(tokenizer_path("byte_bpe_50k.json")).encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in found] == [ids_of(tokenizer, text) for text in texts]


def test_token_files_hold_all_documents_in_order(spark, documents, tokenizer, tokenizer_path, tmp_path):
    rows = [(100 - n, text) for n, text in enumerate(ODD_TEXTS)]
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents(rows), path, tokenizer_path("byte_bpe_50k.json"), 2)
    tokens = token_files.read_token_files(spark, path)
    expected, start = [], 0
    for doc_id, text in sorted(rows):
        ids = np.array([*ids_of(tokenizer, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_files.document_checksums(tokens).collect())) == expected
    one = tokens.filter("doc_id = 96")
    assert one.first()["ids"] == [*ids_of(tokenizer, "word"), 2]
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,96)]" in one._jdf.queryExecution().toString()


def test_token_files_of_an_empty_table_and_of_null_ids(spark, documents, tokenizer_path, tmp_path):
    for name, rows, count in (("none", [], 0), ("nulls", [(None, "a"), (None, None), (1, "b"), (1, "b")], 4)):
        path = str(tmp_path / name)
        token_files.write_token_files(documents(rows), path, tokenizer_path("byte_bpe_50k.json"), 2)
        found = token_files.document_checksums(token_files.read_token_files(spark, path)).collect()
        assert len(found) == count
        ends = {0} | {row["start"] + row["n_tokens"] for row in found}
        assert len(ends) == count + 1 and {row["start"] for row in found} == ends - {max(ends)} or not count


def test_packing_places_every_token_once(spark, documents, store, tokenizer, tokenizer_path):
    rows = [(n, text) for n, text in enumerate(ODD_TEXTS)] + [(3, "again"), (None, "no id")]
    pieces = store(packing.cut_documents(documents(rows), tokenizer_path("byte_bpe_50k.json"), 2, 64))
    packed = packing.pack_pieces(pieces.withColumn("offset", pieces["length"]), 64, group_pieces=7).collect()
    sequences: dict = {}
    for row in packed:
        assert len(row["ids"]) == 4 * row["length"]
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    by_document: dict = {}
    for row in sorted(packed, key=lambda r: (str(r["doc_id"]), r["start"], r["piece"])):
        by_document.setdefault(row["doc_id"], []).append(row)
    for doc_id, text in rows[:3] + rows[4:-2]:
        parts = by_document[doc_id]
        assert np.frombuffer(b"".join(p["ids"] for p in parts), "<u4").tolist() == [*ids_of(tokenizer, text), 2]
        assert [p["length"] for p in parts[1:]] == [64] * (len(parts) - 1)
    built = packing.build_sequences(pieces, 64, group_pieces=7).collect()
    assert len({row["sequence_id"] for row in built}) == len(built)
    found = []
    for row in built:
        assert len(row["ids"]) == 4 * sum(row["lengths"]) <= 256
        ends = np.cumsum(row["lengths"]) * 4
        found += [(str(doc_id), bytes(row["ids"][end - 4 * size: end])) for doc_id, size, end in zip(row["doc_ids"], row["lengths"], ends)]
    want = [(str(row["doc_id"]), bytes(row["ids"])) for row in packed]
    assert sorted(found) == sorted(want)


def test_packing_needs_hardly_more_sequences_than_best_fit_decreasing():
    lengths = np.random.default_rng(3).integers(1, 1024, 5000)
    number, _ = packing.pack_lengths(lengths, 1024)
    assert np.bincount(number, lengths).max() <= 1024
    left: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [(room, at) for at, room in enumerate(left) if room >= length]
        if fitting:
            left[min(fitting)[1]] -= length
        else:
            left.append(1024 - length)
    assert number.max() + 1 <= 1.02 * len(left)


def test_packing_keeps_large_ids_next_to_null_ones(spark, store):
    rows = [(2 ** 53 + 1, 5), (None, 3), (2 ** 63 - 1, 64), (-2 ** 53 - 1, 7)]
    packed = packing.pack_pieces(store(spark.createDataFrame(rows, "doc_id long, length long")), 64).collect()
    assert {tuple(row)[:2] for row in packed} == set(rows)


def test_packing_of_nothing(documents, store, tokenizer_path):
    pieces = store(packing.cut_documents(documents([]), tokenizer_path("byte_bpe_50k.json"), 2, 64))
    assert packing.pack_pieces(pieces, 64).collect() == []


@pytest.mark.parametrize("text", ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, " \t" * 600_000 + "\nend", "x" * 300_000 + "\u3000" * 10_000 + "é"])
def test_long_runs_of_white_space_are_encoded(tokenizer_path, text):
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    ids = rank_codec.encode_text(text, ranks).tolist()
    assert rank_codec._encoding(ranks).decode_bytes(ids) == text.encode()


def test_white_space_runs_get_the_librarys_ids(tokenizer_path):
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    for text in ["a" + " " * 10_000 + "b", " " * 20_000, "a\n" + "\n" * 12_000 + " b" + "\t" * 15_000, "\xa0" * 10_001 + "," + " " * 9_999 + "1"]:
        assert rank_codec.encode_text(text, ranks).tolist() == rank_codec._encoding(ranks).encode_ordinary(text)


def test_rank_codec_gives_the_librarys_ids_and_the_text_back(documents, tokenizer_path):
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    plain = rank_codec._encoding(ranks)
    for size in (1, 10, 1 << 17):
        for text in ODD_TEXTS:
            parts = list(rank_codec.text_parts(text or "", size))
            assert [i for part in parts for i in plain.encode_ordinary(part)] == plain.encode_ordinary(text or "")
    encoded = rank_codec.encode_documents(documents(ODD_TEXTS), ranks)
    found = {row["doc_id"]: row for row in encoded.withColumn("bytes", rank_codec.decode_ids(encoded["ids"], ranks)).collect()}
    for number, text in enumerate(ODD_TEXTS):
        assert np.frombuffer(found[number]["ids"], "<u4").tolist() == plain.encode_ordinary(text or "")
        assert hashlib.sha256(found[number]["bytes"]).digest() == hashlib.sha256((text or "").encode()).digest()
