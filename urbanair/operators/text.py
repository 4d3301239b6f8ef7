"""Word counts over text messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanair.functions import ascii_fold


def tokens(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per token: the value split on single spaces, empty tokens kept.

    The trailing newline of a message stays on its last token.
    """
    return messages.select(F.explode(F.split(F.col(value_col), " ", -1)).alias("token"))


def fold_counts(token_counts: DataFrame) -> DataFrame:
    """Fold ``token, count`` rows to ASCII words and add counts of equal words.

    Folding runs once per distinct token after the partial counts, not per
    occurrence, which keeps the Python work proportional to the vocabulary.
    """
    return (token_counts.withColumn("word", ascii_fold(F.col("token")))
            .groupBy("word").agg(F.sum("count").alias("count")))


def word_counts(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """``word, count`` over all messages: split, fold (NFKD, ASCII only), count."""
    per_token = tokens(messages, value_col).groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    return fold_counts(per_token)
