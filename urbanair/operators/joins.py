"""Join helpers for dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def table_join(fact: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a fact table to a dimension read (and filtered or grouped) from stored files.

    Spark knows the stored size of such a dimension. It broadcasts it below
    ``spark.sql.autoBroadcastJoinThreshold``, so the facts aren't shuffled; beyond
    it both sides are, and adaptive execution splits the partitions of hot keys.
    """
    return fact.join(dim, on, how)
