"""Connected components of a link table, by joins and groupings alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``root`` (the smallest node that it reaches) for every node with a link to a smaller one.

    ``links`` has columns a and b. Each round first hangs a node's larger neighbours,
    then its smaller ones, on the smallest neighbour, until nothing changes; that
    takes about the logarithm of the longest chain. ``store`` writes a table and
    reads it back, so a round never repeats the ones before.
    """

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs = store(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := state(pairs)) != before:
        before = now
        both = pairs.union(pairs.select("b", "a"))
        large = (both.join(smallest(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        large = store(large)
        low = smallest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
        pairs = store(small.union(low).distinct())
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
