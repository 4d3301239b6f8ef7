"""Byte-level BPE with the ``tiktoken`` library and a local rank file.

Long texts are cut where the split pattern always starts a new match: between a
letter or digit and a following space or newline. Memory then stays bounded and
the ids are those of the whole text. Long runs of white space, which the pattern can't
match at once, are encoded by themselves; as in the pattern, the last character of a run
belongs to what follows. Decoding gives raw bytes, since an id can stand for a part of a
character.

Null and empty texts have no ids and decode to no bytes. Repeated rows and null doc_ids
are encoded like any other. An empty table gives no rows.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Split pattern that the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 17
# Unicode white space, as the split pattern knows it, from this many characters on.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_SAFE_CUT = re.compile(r"(?<=[^\W_])(?=[ \n])")


@functools.lru_cache(maxsize=4)
def _encoding(rank_file: str, pattern: str = SPLIT_PATTERN):
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at safe places, each the first after ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start: cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str | None, rank_file: str) -> np.ndarray:
    """Ids of a whole text, as the library would give them if it could match any run of white space."""
    text, start, ids = text or "", 0, []
    encode = _encoding(rank_file).encode_ordinary
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += [encode(part) for part in text_parts(text[start: run.start()])]
        ids.append(_encoding(rank_file, r"\s+").encode_ordinary(text[run.start(): end]))
        start = end
    ids += [encode(part) for part in text_parts(text[start:])]
    return np.concatenate([np.array(part, "<u4") for part in ids])


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) of each whole text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [encode_text(text.as_py(), rank_file).tobytes() for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(ids: Column, rank_file: str) -> Column:
    """Column of the raw bytes that ``ids`` stand for."""

    def decode(column: pa.Array) -> pa.Array:
        to_bytes = _encoding(rank_file).decode_bytes
        return pa.array([to_bytes(np.frombuffer(x.as_py(), "<u4").tolist()) for x in column], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)
