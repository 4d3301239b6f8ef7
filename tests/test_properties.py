"""Properties over generated inputs; every message and catalog row is made up for the test."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import rows_of_spark
from urbanair.operators import lookup
from urbanair.plans import traffic
from urbanair.sources import traffic as traffic_source
from urbanair.sources.tables import read_table

FIELD = st.one_of(st.integers(-5, 3000).map(str), st.sampled_from(["", "n/a", "None", "07001", "N", "E", "C"]))


def python_reason(value: str):
    line = value[:-2] if value.endswith("\r\n") else value[:-1] if value.endswith("\n") else value
    f = line.split("|")
    if len(f) != 12:
        return "fields"
    try:
        ints = [int(f[i - 1].strip()) for i in (2, 3, 4, 5, 6, 7, 9, 11)]
    except ValueError:
        return "number"
    year = ints[0] + 2000 if ints[0] < 100 else ints[0]
    try:
        dt.date(year, ints[1], ints[2])
    except ValueError:
        return "date"
    return None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.lists(FIELD, min_size=10, max_size=13), st.sampled_from(["\n", "\r\n", ""])),
                min_size=1, max_size=40))
def test_every_message_is_read_or_rejected_once(spark, messages):
    # Made-up messages: random pipe fields, some malformed on purpose.
    rows = [(i, "|".join(fields) + end) for i, (fields, end) in enumerate(messages)]
    df = spark.createDataFrame(rows, "offset bigint, value string")
    good = {r.offset for r in traffic_source.read_traffic_lines(df).collect()}
    bad = {r.offset: r.reason for r in traffic_source.traffic_feed_rejects(df).collect()}
    assert good.isdisjoint(bad) and good | set(bad) == {i for i, _ in rows}
    for i, value in rows:
        assert bad.get(i) == python_reason(value)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["1001", "01001", "001001", "2002", "0900", "x"]),
                          st.sampled_from(["0900", "01001", "7", "0"]),
                          st.sampled_from(["28079004", "28079008", None])), min_size=1, max_size=12))
def test_lookup_keeps_every_reading_once(spark, catalog_rows):
    catalog = spark.createDataFrame(catalog_rows, "id string, central_code string, station string")
    ids = spark.createDataFrame([(v,) for v in ["1001", "01001", "001001", "0900", "00900", "7", "07", "x"] * 3],
                                "identif string")
    assert lookup.assign_station(ids, catalog).count() == ids.count()


def test_results_do_not_depend_on_partitioning(spark, tiny):
    raw = read_table(spark, tiny, "traffic_raw")
    catalog = traffic.load_sensor_catalog(spark, tiny)
    one = traffic.prepared_traffic(raw.coalesce(1), catalog)
    many = traffic.prepared_traffic(raw.repartition(7), catalog)
    assert rows_of_spark(one) == rows_of_spark(many)


def test_hot_sensor_through_a_shuffle_join(spark):
    from pyspark.sql import functions as F
    from urbanair.operators import daily
    # Made-up readings: sensor 'HOT' holds a third of all rows.
    n = 30000
    facts = (spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("S%04d", F.col("id") % 997)).alias("identif"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 30).cast("int")).alias("date"),
        (F.col("id") % 50).cast("int").alias("intensity"),
        F.when(F.col("id") % 11 == 0, "E").otherwise("N").alias("error")))
    catalog = spark.createDataFrame(
        [("HOT", "C1", "28079004")] + [(f"S{i:04d}", f"C{i % 9}", f"2807{i % 13:04d}") for i in range(997)],
        "id string, central_code string, station string")
    confs = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
             "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k) for k in confs}
    try:
        for k, v in confs.items():
            spark.conf.set(k, v)
        shuffled = daily.daily_traffic(lookup.assign_station(facts, catalog))
        got = rows_of_spark(shuffled)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    want = rows_of_spark(daily.daily_traffic(lookup.assign_station(facts, catalog)))
    assert got == want
    # 'HOT' rows have ids divisible by 3, so they fall on 10 of the 30 days.
    assert sum(c for row, c in got.items() if row[0] == "28079004") == 10
