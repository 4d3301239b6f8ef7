"""Readings of one very busy sensor; the rows are made up for these tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from urbanair.operators import lookup
from urbanair.plans import traffic
from urbanair.sources.tables import read_table


@pytest.fixture()
def busy(spark, tiny, tmp_path) -> str:
    """The small tables with 3,000 readings of one catalog sensor, in three hours of two days."""
    for name in os.listdir(tiny):
        if name != "traffic_raw.parquet":
            (tmp_path / name).symlink_to(f"{tiny}/{name}")
    raw = read_table(spark, tiny, "traffic_raw")
    sensor = read_table(spark, tiny, "sensor_points").agg(F.min(F.trim("id"))).first()[0]
    hours = F.element_at(F.array(*map(F.lit, ("2023-01-05 08", "2023-01-05 09", "2023-01-06 08"))), (F.col("id") % 3 + 1).cast("int"))
    values = {"identif": F.lit(sensor), "ts": F.concat(hours, F.lit(":15:00")), "type": F.lit("URB"), "error": F.lit("N"), "file": F.lit("01-2023.csv")}
    (spark.range(3000).select(*[values.get(f.name, F.lit(12)).cast(f.dataType).alias(f.name) for f in raw.schema])
     .write.parquet(str(tmp_path / "traffic_raw.parquet")))
    return str(tmp_path)


@pytest.mark.parametrize("query, most", [(traffic.daily_traffic_level, 3), (traffic.station_coverage_by_day, 2)])
def test_a_busy_sensor_is_few_rows_in_the_station_lookup(spark, busy, monkeypatch, query, most):
    met = []
    assign = lookup.assign_station

    def counted(facts, catalog):
        met.append(facts.count())
        return assign(facts, catalog)

    monkeypatch.setattr(lookup, "assign_station", counted)
    assert query(spark, busy).count() == 2
    assert met == [most]


def test_sums_are_spread_over_more_tasks_as_the_table_grows(spark, busy, monkeypatch):
    monkeypatch.setattr(traffic, "READINGS_PER_TASK", 100)
    sums = traffic.summed_readings(spark, busy, ["identif", "date"], F.count(F.lit(1)).alias("readings"))
    assert sums.rdd.getNumPartitions() == 30
    assert [r.readings for r in sums.orderBy("date").collect()] == [2000, 1000]
