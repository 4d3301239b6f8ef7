"""The operators of this package applied to the stored tables documents, labels, pages, embeddings and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from urbanair.llm import (archives, exact_dedup, hard_negatives, lexical_search, packing, pseudonyms, quality, rank_codec, set_sketch,
                          simhash, token_files, toxicity, url_filter)
from urbanair.llm.storage import table_store
from urbanair.session import new_job_dir
from urbanair.sources.tables import read_table

END_ID = 2
SEQUENCE_TOKENS = 1024
TOXIC_SCORE = 0.3
SHINGLE_WORDS = 3
MAX_BITS = 3
# Words that a worker remembers while it encodes training sequences, when earlier steps have already filled its memory.
SEQUENCE_KNOWN_PIECES = 300_000
ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")
# Anyone with the key can undo pseudonyms. Jobs on real data pass their own secret.
EXAMPLE_KEY = "example key"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and give each one's place and checksum as read from them."""
    path = new_job_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_files.document_checksums(token_files.read_token_files(spark, path))


def pack_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Place of each document's pieces in training sequences of 1,024 tokens."""
    pieces = packing.cut_documents(documents, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(table_store(spark, "packing")(checked), SEQUENCE_TOKENS)


def training_sequences(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Sequences of up to 1,024 tokens that hold all ``documents`` (see ``packing.build_sequences``)."""
    pieces = packing.cut_documents(documents, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS, SEQUENCE_KNOWN_PIECES)
    return packing.build_sequences(table_store(spark, "sequences")(pieces.select("doc_id", "length", "ids")), SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pack_documents`` for the documents table."""
    return pack_documents(spark, read_table(spark, data_dir, "documents"))


def is_held_out(doc_id: str = "doc_id"):
    """Documents that training never sees: a quarter, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.train(documents, labels.filter(~is_held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document by a model trained on those labels that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity_model(documents, read_table(spark, data_dir, "labels"))
    return (documents.select("doc_id", is_held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by resemblance to the URLs that rules decide."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document's ids in a second vocabulary, and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = rank_codec.encode_documents(read_table(spark, data_dir, "documents"), ranks)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(rank_codec.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document, and whether it passes all quality rules."""
    return quality.judge_documents(read_table(spark, data_dir, "documents"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    documents = read_table(spark, data_dir, "documents")
    return documents.withColumn("text", pseudonyms.pseudonymize(F.col("text"), EXAMPLE_KEY))


def find_repeats(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Equal texts among ``documents``, whose own digests are the history that each row is looked up in."""
    store = table_store(spark, "exact-dedup")
    digests = store(exact_dedup.text_digests(documents))
    index = store(exact_dedup.build_index(exact_dedup.distinct_digests(digests), digests.count()))
    return exact_dedup.group_repeats(store(exact_dedup.look_up(digests, index)))


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one with an equal text that stays."""
    found = find_repeats(spark, read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, and list the records as read from them."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    shared = table_store(spark, "archives")(archives.shared_payloads(pages))
    path = new_job_dir(spark, "archives")
    archives.write_archives(archives.mark_revisits(pages, shared), path)
    return archives.read_archives(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS, table_store(spark, "simhash"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three hard negatives for each of the five nearest rows of every fiftieth embedding.

    A seventh of the labels is shifted by one, and components become whole 256ths. Vectors with a
    null, infinite or undefined component are left out.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    finite = embeddings.filter("NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = finite.select("vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0, 5, 3, 50, 95, table_store(spark, "hard-negatives"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their terms."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 50,
                                 table_store(spark, "lexical-search"))


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles; the first of each group is kept."""
    found = set_sketch.near_duplicates(read_table(spark, data_dir, "documents"), 5, 85, table_store(spark, "set-sketch"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
