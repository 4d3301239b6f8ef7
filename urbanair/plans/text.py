"""Batch word counts over the text topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanair.operators import text
from urbanair.sources.tables import read_table


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded word counts over every stored text message."""
    return text.word_counts(read_table(spark, data_dir, "text_feed"))
