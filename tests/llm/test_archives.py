"""Archives: round trip through files, revisits, other writers' files, and damage (made on purpose)."""

from __future__ import annotations

import hashlib
import struct

import numpy as np
import zstandard
from pyspark.sql import functions as F

from urbanair.llm import archives

DATE = "2024-01-01T00:00:00Z"


def test_round_trip_with_revisits(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "FILE_RECORDS", 5)
    long, short = b"<p>long \xc3\xa9</p>" * 100, b"<p>short</p>"
    rows = [(n, f"http://a.example/{n}\r\nX: y", long if n % 3 == 0 else short if n % 3 == 1 else str(n).encode() * 900) for n in range(40)]
    rows += [(50, None, b""), (51, "", b""), (None, "http://none/", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary")
    path = str(tmp_path / "archives")
    archives.write_archives(archives.mark_revisits(pages, store(archives.shared_payloads(pages))), path)
    found = {row["record_id"]: row for row in archives.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    for number, _, payload in rows:
        row = found[number]
        revisit = payload == long and number != 39
        assert row["problem"] is None
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 39) if revisit else ("response", None))
        assert row["payload"] == (None if revisit else payload)


def test_empty_table(spark, store, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, payload binary")
    path = str(tmp_path / "archives")
    archives.write_archives(archives.mark_revisits(pages, store(archives.shared_payloads(pages))), path)
    assert archives.read_archives(spark, path).collect() == []


def test_files_without_separators_or_with_a_compressed_dictionary_can_be_read():
    records = [archives.format_record(n, "http://a/", b"x" * n, None, DATE) for n in range(3)]
    dictionary = zstandard.ZstdCompressionDict(b"WARC/1.1 Content-Length http" * 20)
    coder = zstandard.ZstdCompressor(dict_data=dictionary)
    packed = zstandard.compress(dictionary.as_bytes())
    for head, encode in ((b"", zstandard.compress), (struct.pack("<II", 0x184D2A5D, len(packed)) + packed, coder.compress)):
        found = list(archives.read_archive(head + b"".join(map(encode, records))))
        assert [row["payload"] for row in found] == [b"", b"x", b"xx"]


def test_damage_is_reported():
    good = archives.format_record(1, "http://a/", b"payload", None, DATE)
    for bad in (good.replace(b"payload", b"pAyload"), good.replace(b"WARC/1.1", b"WARC/9"), good[:-2], good.replace(b"WARC-Date", b"X-Date"),
                good.replace(b"record:1>", b"record:one>"), b""):
        assert archives.parse_record(bad)["problem"]
    assert "problem" not in archives.parse_record(good)
    frame = zstandard.compress(good)
    assert [bool(row.get("problem")) for row in archives.read_archive(frame + frame[:-5])] == [False, True]
    assert [bool(row.get("problem")) for row in archives.read_archive(frame + b"\x00" * 20)] == [False, True]


def test_large_pages_start_new_files(spark, tmp_path, monkeypatch):
    """Made-up pages that can't be compressed."""
    monkeypatch.setattr(archives, "FILE_BYTES", 1 << 20)
    rng = np.random.default_rng(1)
    payloads = {n: rng.bytes(int(size)) for n, size in enumerate(rng.integers(0, 600_000, 30))}
    pages = spark.createDataFrame([(n, None, bytearray(payload), None) for n, payload in payloads.items()],
                                  "page_id long, url string, payload binary, refers_to long").coalesce(1)
    archives.write_archives(pages, str(tmp_path / "out"))
    files = [path for path in (tmp_path / "out").iterdir() if path.name.startswith("part")]
    assert len(files) > 4 and max(path.stat().st_size for path in files) < 2 << 20
    found = archives.read_archives(spark, str(tmp_path / "out")).collect()
    assert {row["record_id"]: bytes(row["payload"]) for row in found} == payloads and not any(row["problem"] for row in found)
