"""Token ids of a corpus in ORC files.

Documents lie in ascending id order across and within the files. ORC stores the
ids with integer run-length encoding, in stripes that tasks read in parallel. Row
indexes and Bloom filters on the document id let a reader skip stripes and row
groups without decoding them.

Null ids come first. Rows that repeat an id lie next to each other, each with its
own ids. A null or empty text has only the end token. An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from urbanair.llm.batches import chunks
from urbanair.llm.tokens import text_encoder

STRIPE_BYTES = 64 << 20
ROW_INDEX_STRIDE = 1000
FILE_SCHEMA = "doc_id long, file_start long, n_tokens int, ids array<int>"


def encode_documents(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Ids of each text with ``end_id`` at the end, in the rows' order, and how many ids precede them in the partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = text_encoder(tokenizer_file), 0
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                rows = [part for ids in encoder.encode(texts) for part in (ids, [end_id])]
                sizes = np.fromiter(map(len, rows), np.int64, len(rows)).reshape(-1, 2).sum(1)
                ends = np.concatenate(([0], np.cumsum(sizes)))
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(before + ends[:-1]), pa.array(sizes, pa.int32()), ids],
                    ["doc_id", "file_start", "n_tokens", "ids"])
                before += int(ends[-1])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, FILE_SCHEMA)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the token files of ``documents`` (doc_id, text) to the new folder ``path``."""
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (encode_documents(ordered, tokenizer_file, end_id).write
     .option("compression", "zstd")
     .option("maxRecordsPerFile", 0)
     .option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.row.index.stride", ROW_INDEX_STRIDE)
     .option("orc.bloom.filter.columns", "doc_id")
     .option("orc.bloom.filter.fpp", 0.01)
     .orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the token files: doc_id, file, file_start, n_tokens, ids. A filter on doc_id skips stripes."""
    return (spark.read.schema(FILE_SCHEMA).orc(path)
            .select("doc_id", F.col("_metadata.file_path").alias("file"), "file_start", "n_tokens", "ids"))


def file_starts(tokens: DataFrame) -> DataFrame:
    """How many ids lie in the files before each file; one row per file."""
    files = tokens.groupBy("file").agg(F.min("doc_id").alias("lowest"), F.sum("n_tokens").alias("size"))
    before = Window.orderBy(F.col("lowest").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))


def document_checksums(tokens: DataFrame) -> DataFrame:
    """Each document's place in the whole corpus and the CRC-32 of its ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(4)
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sums, pa.int64())],
                                             ["doc_id", "file", "file_start", "n_tokens", "ids_crc32"])

    sums = tokens.mapInArrow(check, "doc_id long, file string, file_start long, n_tokens int, ids_crc32 long")
    return sums.join(file_starts(tokens), "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"),
        F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")
