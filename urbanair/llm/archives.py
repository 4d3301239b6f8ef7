"""Web archives (WARC 1.1) compressed with Zstandard and a shared dictionary.

A file starts with a skippable frame that holds the dictionary. Each record is one
Zstandard frame of its own. Between records stands an empty skippable frame, which
decoders pass over; it lets Spark's text writer put the files into any file system.

A payload that another record of the same run holds already is written as a revisit
record, which has headers only. The reader checks each record's form, its lengths,
and the payload's digest. A damaged record keeps its place, with the fault in
``problem``; after a frame that can't be decoded, the rest of its file can't be read.

Null payloads are empty. An empty table gives files without records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

# Smaller payloads are always stored in full.
MIN_REVISIT_BYTES = 1000
# Most records in a file, and the compressed bytes after which a new one starts, so that one task can hold a file.
FILE_RECORDS, FILE_BYTES = 4000, 64 << 20
# Payloads, and bytes of each, that the dictionary is trained on; its size.
DICTIONARY_PAYLOADS, DICTIONARY_PAYLOAD_BYTES, DICTIONARY_BYTES = 400, 32_768, 32_768
_DICTIONARY_MAGIC = 0x184D2A5D
_EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
_READ_BYTES = 1 << 14
RECORD_SCHEMA = ("record_id long, url string, record_type string, refers_to long, payload binary, "
                 "payload_bytes long, payload_digest string, problem string")


def train_dictionary(payloads: list[bytes]) -> bytes:
    """A Zstandard dictionary, or plain content where there is too little to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads).as_bytes()
    except zstandard.ZstdError:
        return b"".join(payloads)[-DICTIONARY_BYTES:].rjust(8)


def format_record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: an HTTP response, or a revisit without its payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: <urn:record:{'' if record_id is None else record_id}>", f"WARC-Payload-Digest: sha1:{digest}"]
    if url:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:record:{refers_to}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _number(uri: str) -> int | None:
    number = uri.removeprefix("<urn:record:").removesuffix(">")
    return int(number) if number else None


def parse_record(record: bytes) -> dict:
    """Fields of a record by the names in ``RECORD_SCHEMA``; ``problem`` says what is wrong with it."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    warc = _headers(lines[1:])
    if not gap or lines[0] != b"WARC/1.1":
        return {"problem": "not a WARC 1.1 record"}
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - warc.keys():
        return {"problem": f"header missing: {', '.join(sorted(missing))}"}
    try:
        found = {"record_id": _number(warc["warc-record-id"]), "url": warc.get("warc-target-uri"),
                 "record_type": warc["warc-type"], "refers_to": _number(warc.get("warc-refers-to", ""))}
        length = int(warc["content-length"])
        http, gap, payload = rest[:length].partition(b"\r\n\r\n")
        size = int(_headers(http.split(b"\r\n")[1:])["content-length"])
        digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    except (KeyError, ValueError) as error:
        return {"problem": f"bad header: {error}"}
    found |= {"payload_bytes": size, "payload_digest": digest}
    if rest[length:] != b"\r\n\r\n" or not gap:
        return found | {"problem": "length differs from Content-Length"}
    if found["record_type"] == "revisit":
        return found | ({"problem": "revisit with a payload"} if payload else {})
    if len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
        return found | {"problem": "payload differs from its length or digest"}
    return found | {"payload": payload}


def read_archive(content: bytes) -> Iterator[dict]:
    """Records of one archive file, decoded frame by frame with the dictionary in front."""
    import zstandard

    view, at, decoder = memoryview(content), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at >= 8 and view[at + 1: at + 4] == b"\x2a\x4d\x18" and view[at] >> 4 == 5:
            magic, size = struct.unpack_from("<II", view, at)
            if magic == _DICTIONARY_MAGIC and at == 0:
                dictionary = bytes(view[8: 8 + size])
                if dictionary.startswith(b"\x28\xb5\x2f\xfd"):  # itself compressed
                    dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at += 8 + size
            continue
        frame, parts = decoder.decompressobj(), []
        try:
            while not frame.eof and at < len(view):
                part = view[at: at + _READ_BYTES]
                parts.append(frame.decompress(part))
                at += len(part) - len(frame.unused_data)
        except zstandard.ZstdError as error:
            yield {"problem": f"frame can't be decoded: {error}"}
            return
        yield parse_record(b"".join(parts)) if frame.eof else {"problem": "file ends within a frame"}


def mark_revisits(pages: DataFrame, first: DataFrame) -> DataFrame:
    """Add refers_to: the record that holds the same payload, null for that record itself.

    ``pages`` has page_id, url and payload; ``first`` is what ``shared_payloads`` gives.
    """
    marked = pages.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    return marked.join(first, ["digest", "size"], "left").select(
        "page_id", "url", "payload", F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder")).alias("refers_to"))


def shared_payloads(pages: DataFrame) -> DataFrame:
    """Payloads that several pages have, and the largest page_id with each (digest, size, holder)."""
    marked = pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    groups = marked.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest", "size")
    return groups.agg(F.max("page_id").alias("holder"), F.count("*").alias("pages")).filter("pages > 1").drop("pages")


def write_archives(records: DataFrame, path: str) -> None:
    """Write ``records`` (page_id, url, payload, refers_to) as archives to the new folder ``path``."""
    sample = records.select(F.substring("payload", 1, DICTIONARY_PAYLOAD_BYTES)).limit(DICTIONARY_PAYLOADS).collect()
    dictionary = train_dictionary([bytes(row[0]) for row in sample])
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        trained = zstandard.ZstdCompressionDict(dictionary)
        # The text writer puts an empty frame after each row. None may occur within a record.
        encoders = [zstandard.ZstdCompressor(level, dict_data=trained) for level in (3, 1, 6, 9)]
        leader, written, size = struct.pack("<II", _DICTIONARY_MAGIC, len(dictionary)) + dictionary, 0, 0
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                frames = []
                for row in batch.slice(begin, 500).to_pylist():
                    if size > FILE_BYTES:  # the writer starts a file after so many rows, so fill this one with empty frames
                        frames += [b""] * (-written % FILE_RECORDS)
                        written, size = 0, 0
                    if written % FILE_RECORDS == 0:
                        frames.append(leader)
                        written += 1
                    record = format_record(row["page_id"], row["url"], row["payload"], row["refers_to"], date)
                    frames.append(next(f for e in encoders if _EMPTY_FRAME not in (f := e.compress(record))))
                    written, size = written + 1, size + len(frames[-1])
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    (records.select("page_id", "url", "payload", "refers_to").mapInArrow(compress, "frame binary")
     .select(F.col("frame").cast("string")).write
     .option("lineSep", _EMPTY_FRAME.decode()).option("maxRecordsPerFile", FILE_RECORDS).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in folder ``path``, see ``RECORD_SCHEMA``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [(name, pa.binary() if kind == "binary" else pa.int64() if kind == "long" else pa.string())
                  for name, kind in map(str.split, RECORD_SCHEMA.split(", "))]
        for batch in batches:
            for content in batch.column(0):
                rows: list[dict] = []
                for row in read_archive(content.as_py()):
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD_SCHEMA)
