"""Cleaning and packing of a text corpus, in stages that each store their result.

Toxic documents go first, then exact and near copies; personal data is replaced by
pseudonyms; what is left is packed into training sequences. Each stage takes the
documents that its predecessor kept, with all their columns, whatever their names; only the
last gives sequences instead. Null texts count as empty, and empty tables stay empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from urbanair.llm import pseudonyms, queries, simhash, toxicity
from urbanair.llm.storage import table_store
from urbanair.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity limit."""
    model = queries.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < queries.TOXIC_SCORE)


def _number_rows(docs: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs``, stored as the column ``doc`` with a unique number of each ``row``, since ids can be null or repeat."""
    return store(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))


def _keep_first(docs: DataFrame, groups: DataFrame, order: list[Column], store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Numbered ``docs`` with only the first row, by ``order``, of each group; ``groups`` has row and group."""
    groups = store(groups.join(docs.select("row", "doc.doc_id"), "row"))
    first = groups.groupBy("group").agg(F.min_by("row", F.struct(*order, "row")).alias("row"))
    dropped = store(groups.join(first, "row", "left_anti").select("row"))
    return docs.join(dropped, "row", "left_anti").select("doc.*")


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts: one with the largest doc_id, or with none if all are null."""
    store = table_store(spark, "repeats")
    docs = _number_rows(docs, store)
    found = queries.find_repeats(spark, docs.select(F.col("row").alias("doc_id"), "doc.text")).filter("group_size > 1")
    groups = found.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
    return _keep_first(docs, groups, [F.col("doc_id").isNull(), F.bitwise_not("doc_id")], store)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group with similar fingerprints: one with the smallest doc_id, or with none if all are null."""
    store = table_store(spark, "similar")
    docs = _number_rows(docs, store)
    found = simhash.near_duplicates(docs.select(F.col("row").alias("doc_id"), "doc.text"), queries.SHINGLE_WORDS, queries.MAX_BITS, store)
    groups = found.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    return _keep_first(docs, groups, [F.col("doc_id").isNull(), F.col("doc_id")], store)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms of the same form for personal data."""
    return docs.withColumn("text", pseudonyms.pseudonymize(F.col("text"), queries.EXAMPLE_KEY))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: their documents and the token ids of all pieces, ready to train on."""
    return queries.training_sequences(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_repeats),
    ("near dedup", drop_similar),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    docs, store = read_table(spark, sf_dir, "documents"), table_store(spark, "pipeline")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
