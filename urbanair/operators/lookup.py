"""Sensor catalog lookup: which air station a traffic identifier belongs to.

A reading's identifier is looked up first among sensor ids, then among
controller codes. Either also matches with one ``0`` put before the catalog
value (``01001`` finds id ``1001``; ``1001`` does not find ``01001``). Ids are
text and never compared as numbers.

The catalog is turned into one row per possible key with the winning station
(earliest pass, then smallest id, then smallest station), so the lookup is a
single equi-join that cannot multiply readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanair.operators.joins import table_join


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """``key, station, pass`` with one row per key, from catalog ``id, central_code, station``.

    Each catalog row yields its four keys in one pass (id and controller code,
    each as is and with a leading ``0``).
    """
    forms = F.array(*[F.struct(F.concat(F.lit(prefix), F.col(col)).alias("key"),
                               F.lit(pass_no).alias("pass"))
                      for pass_no, col in ((1, "id"), (2, "central_code")) for prefix in ("", "0")])
    keys = (catalog.select("id", "station", F.inline(forms))
            .where(F.col("key").isNotNull()))
    # Rank: pass, then id, then station with nulls after codes.
    rank = F.struct("pass", "id", F.col("station").isNull().alias("no_station"), "station")
    return (keys.groupBy("key").agg(F.min(rank).alias("r"))
            .select("key", F.col("r.station").alias("station"), F.col("r.pass").alias("pass")))


def assign_station(facts: DataFrame, catalog: DataFrame, id_col: str = "identif",
                   with_pass: bool = False) -> DataFrame:
    """Add ``station`` (and ``pass`` if asked) to rows keyed by ``id_col``; misses stay null.

    ``catalog`` should be a stored table, so that Spark knows whether its keys can be broadcast.
    """
    keys = catalog_keys(catalog).withColumnRenamed("key", id_col)
    if not with_pass:
        keys = keys.drop("pass")
    return table_join(facts, keys, id_col)
