"""Jobs that take in new data only. Small rows are made up for these tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from urbanair.operators import geo
from urbanair.plans import refresh, training, updates
from urbanair.sources.tables import read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_no_address_is_closer_than_the_one_proposed(spark, limit):
    names = ["Calle de la Leme Mardena", "Calle de la Lame Mardena", "Calle del Olmo Mardena", "Paseo del Lirano Mardena", "Ñu", "", "a", "abcdef",
             "Plaza Ñandú Villa", "Plaza Nandu Villa", "Calle de la Leme Villa"]
    typed = ["Calle la Lem Mardena", "Paseo Liran Mardena", "Calle de la Lme Mardena", "Plaza Ñandu Villa", "abc", "", "Nu", "xyz", "fedcba",
             "nothing like any address", "calle de la leme mardena", "Calle de la  Leme Mardena"]
    gazetteer = spark.createDataFrame([(name, float(n), -1.0) for n, name in enumerate(names)] * 2, "address string, lat double, lon double")
    found = geo.suggest_addresses(spark.createDataFrame([(t,) for t in [*typed, None, "abc"]], "typed string"), gazetteer, limit).collect()
    want = []
    for text in typed:
        count, name = min((edits(text, name), name.encode()) for name in names)
        want.append((text, name.decode(), count, float(names.index(name.decode())), -1.0) if count <= limit else (text, None, None, None, None))
    assert sorted(map(tuple, found)) == sorted(want)


def test_addresses_are_never_compared_with_all_others(spark):
    texts = spark.createDataFrame([("a b",)], "typed string")
    plan = geo._within_edits(texts, texts.withColumnRenamed("typed", "address"), 2)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_models_updated_in_steps_equal_models_fitted_anew(spark, sf001, tmp_path):
    days = training.training_features(spark, sf001)
    days.write.parquet(str(tmp_path / "days"))
    days = spark.read.parquet(str(tmp_path / "days"))
    whole = rows_of_spark(updates.update_models(spark, days, str(tmp_path / "whole")))
    parts = [F.col("date") < "2023-04-01", F.col("date").between("2023-04-01", "2024-02-29"), F.col("date") > "2024-02-29"]
    stepwise = [rows_of_spark(updates.update_models(spark, days.where(part), str(tmp_path / "steps"))) for part in parts]
    assert stepwise[0] + stepwise[1] + stepwise[2] == whole
    newest = {r.station: r for r in updates.read_models(spark, str(tmp_path / "steps")).collect()}
    anew = {r.station: r for r in training.model.ols_coefficients(days, ["station"]).collect()}
    assert newest.keys() == anew.keys()
    for station, row in anew.items():
        for name in ("intercept", "w_weekday", "w_class", "n"):
            assert newest[station][name] == pytest.approx(row[name], rel=1e-9, abs=1e-9)


def test_only_changed_months_are_prepared_again(spark, tiny, tmp_path):
    raw = {name: read_table(spark, tiny, f"{name}_raw") for name in ("traffic", "air")}
    lookups = [read_table(spark, tiny, name) for name in ("sensor_points", "air_stations", "gazetteer", "pollutants")]
    sources = [refresh.stored_files(str(tmp_path / name)) for name in raw]
    work = str(tmp_path / "work")

    def deliver(name, where):
        (raw[name].where(where).repartition("file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file").parquet(str(tmp_path / name)))

    def run():
        return rows_of_spark(refresh.refresh_daily_table(spark, work, *sources, *lookups))

    def stored():
        return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
                for table in ("traffic", "air") for folder, _, names in os.walk(f"{work}/{table}") for name in names if name.startswith("part")}

    changed = F.col("file") == "06-2024.csv"
    deliver("traffic", ~changed | (F.col("intensity") % 2 == 0))
    deliver("air", F.col("file") != "03-2023.txt")
    first, before = run(), stored()
    deliver("traffic", changed)
    deliver("traffic", F.col("file") == "07-2024.csv")  # the same lines in a new file
    deliver("air", F.col("file") == "03-2023.txt")
    second, after = run(), stored()
    assert first != second == rows_of_spark(training.daily_air_traffic(spark, tiny))
    renewed = {path.split("file=")[1].split("/")[0] for path in after.keys() - before.keys()}
    assert renewed == {"06-2024.csv", "03-2023.txt"}
    assert all(after[path] == time for path, time in before.items() if path in after)
    assert run() == second and stored() == after
    rejects = refresh.read_current(spark, work, "traffic").where("reason IS NOT NULL")
    assert rejects.count() == read_table(spark, tiny, "traffic_raw").count() - refresh.read_current(spark, work, "traffic").where("reason IS NULL").count()
