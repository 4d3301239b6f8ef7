"""Stored tables that live jobs keep up to date, and training from stored files. Small rows are made up for these tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from urbanair.operators import model, text
from urbanair.plans import geo, live, traffic, training
from urbanair.sources.tables import read_table
from urbanair.streaming.upsert import read_upserted, upsert_writer
from urbanair.streaming.versions import ServedTable, complete_folders

def growing_tables(spark, source: str, folder, topic: str, parts: int):
    """``source``'s tables with an empty ``topic`` folder, and a function that adds its next part."""
    folder.mkdir()
    for name in os.listdir(source):
        if name != f"{topic}.parquet":
            (folder / name).symlink_to(f"{source}/{name}")
    feed = read_table(spark, source, topic)

    def arrive(part: int) -> None:
        feed.where(F.col("offset") % parts == part).coalesce(1).write.mode("append").parquet(str(folder / f"{topic}.parquet"))
    return arrive


def served_table(folder, parts=8):
    return ServedTable(folder, ["word"], ["old", "live"], {"count": "old + live"}, parts)


def test_replayed_batches_count_once(spark, tmp_path):
    folder = str(tmp_path / "table")
    table = served_table(folder)
    table.merge(spark.createDataFrame([("a", 1), (None, 4)], "word string, old bigint"))
    live = "word string, live bigint"
    for rows in ([("a", 2), ("b", 1)], [("a", 2), ("b", 1)], [("b", 6)]):
        table.merge(spark.createDataFrame(rows, live))
    # The job restarts and repeats its last batch, then gets one without rows.
    restarted = served_table(folder)
    restarted.merge(spark.createDataFrame([("b", 6)], live))
    restarted.merge(spark.createDataFrame([], live))
    assert {tuple(r) for r in restarted.read(spark).select("word", "old", "live", "count").collect()} == {("a", 1, 2, 3), ("b", 0, 6, 6), (None, 4, 0, 4)}


def test_changes_rewrite_only_the_parts_they_touch(spark, tmp_path):
    folder = str(tmp_path / "table")
    table = served_table(folder)
    table.merge(spark.createDataFrame([(f"w{n}", n) for n in range(100)], "word string, old bigint"))
    before = set(table.read(spark).inputFiles())
    for count in range(1, 6):
        table.merge(spark.createDataFrame([("w5", count)], "word string, live bigint"))
        assert len(set(table.read(spark).inputFiles()) - before) == 1
    table.finish(spark)
    # Seven parts as first written, and the changed one once.
    stored = [name for _, _, names in os.walk(f"{folder}/data") for name in names if name.endswith(".parquet")]
    assert len(before) == len(stored) == 8
    assert {tuple(r) for r in table.read(spark).where("live > 0").select("word", "count").collect()} == {("w5", 10)}
    assert table.read(spark).count() == 100


def test_upserts_read_few_folders_after_many_batches(spark, tmp_path):
    folder, schema = str(tmp_path / "table"), "word string, count bigint"
    want = {}
    for first, last in ((0, 11), (10, 20)):  # the second run replays the last batch of the first
        write = upsert_writer(folder, keys=["word"], snapshot_every=4)
        for batch in range(first, last):
            rows = {f"w{batch % 3}": batch, "all": batch}
            write(spark.createDataFrame(list(rows.items()), schema), batch)
            want |= rows
            assert {tuple(r) for r in read_upserted(spark, folder, ["word"]).collect()} == set(want.items())
    # The last batch made a snapshot, which alone is read; batches covered by two snapshots are gone.
    assert len({os.path.dirname(f) for f in read_upserted(spark, folder, ["word"]).inputFiles()}) == 1
    assert not {11, 12, 13, 14} & {int(n.split("=")[1]) for n in complete_folders(spark, folder)}


def test_served_word_counts_across_a_restart(spark, tiny, tmp_path):
    arrive = growing_tables(spark, tiny, tmp_path / "tables", "text_feed", 2)
    feed, work = read_table(spark, tiny, "text_feed"), str(tmp_path / "work")
    for part in (0, 1):
        arrive(part)
        served = live.serve_word_counts(spark, str(tmp_path / "tables"), work)
    late = F.to_date("ts") >= "2025-03-01"
    before, after = ({r.word: r["count"] for r in text.word_counts(feed.where(c)).collect()} for c in (~late, late))
    assert before and after
    want = {(w, before.get(w, 0), after.get(w, 0), before.get(w, 0) + after.get(w, 0)) for w in before | after}
    got = [tuple(r) for r in served.collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("cutoff", ["2024-01-01", "2030-01-01"])
def test_served_totals_do_not_depend_on_the_cutoff(spark, tiny, cutoff):
    got = live.serve_word_counts(spark, tiny, cutoff=cutoff).select("word", "count")
    assert rows_of_spark(got) == rows_of_spark(text.word_counts(read_table(spark, tiny, "text_feed")))


def test_refreshed_totals_across_a_restart(spark, tiny, tmp_path):
    arrive = growing_tables(spark, tiny, tmp_path / "tables", "traffic_feed", 2)
    for part in (0, 1):
        arrive(part)
        refreshed = live.refresh_daily_traffic(spark, str(tmp_path / "tables"), str(tmp_path / "work"))
    want = {}
    for rows in (traffic.daily_traffic(spark, tiny), live.stream_daily_traffic(spark, tiny)):
        for r in rows.collect():
            old = want.get((r.station, r.date), (0, 0))
            want[r.station, r.date] = old[0] + r.intensity, old[1] + r.readings
    got = [((r.station, r.date), (r.intensity, r.readings)) for r in refreshed.collect()]
    assert len(got) == len(want) and dict(got) == want


def test_training_from_stored_files(spark, tmp_path):
    for name, lines in {
        # 30 February exists only as a renumbered cell and matches nothing; the two values of the 3rd add up to 100.
        "air": ["Ozone|\"North\" Square|28079004|14|08|04|23|01|03|040", "Ozone||28079004|14|08|04|23|01|03|060",
                "Ozone||28079004|14|08|04|23|02|30|060"],
        "traffic": ["01001|23|01|03|900|1|1|C|0|N|15|28079004", "01001|23|01|03|900|1|1|C|0|N|15|28079004",
                    "01001|23|01|03|900|1|1|C|0|E|15|28079004", "01001|23|01|03|900|1|1|C|0|N|15|None"],
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.txt").write_text("\n".join(lines) + "\n")
    fit = training.train_from_files(spark, str(tmp_path / "air"), str(tmp_path / "traffic"), str(tmp_path / "out"))
    (row,) = fit.collect()
    # One example, Tuesday (1) and class 7 with label 100: the first step is 1e-7 * 100 * x, the second that over sqrt(2).
    assert (row.steps, row.n) == (2, 1)
    assert row.w_weekday == pytest.approx(1.7071e-5, rel=1e-4) and row.w_class == pytest.approx(1.1950e-4, rel=1e-4)
    assert row.mse == pytest.approx((100 - row.w_weekday - 7 * row.w_class) ** 2)
    assert model.load_model(spark, str(tmp_path / "out" / "model")).w_class == row.w_class
    (day,) = spark.read.json(str(tmp_path / "out" / "daily")).collect()
    assert (day.value_air, day.intensity, day.year) == (100.0, 1800, 2023)
    with pytest.raises(ValueError):
        training.train_from_files(spark, str(tmp_path / "air"), str(tmp_path / "traffic"), str(tmp_path / "none"), ["1"])


def test_holdout_error_of_each_station(spark):
    rows = [("a", "2024-06-03", 10.0, 0, 1), ("a", "2024-06-04", 20.0, 1, 1), ("a", "2024-07-03", 35.0, 2, 1),
            ("b", "2024-06-03", 10.0, 0, 1), ("c", "2024-07-01", 10.0, 0, 1)]
    examples = (spark.createDataFrame(rows, "station string, date string, label double, weekday int, intensity_class int")
                .withColumn("date", F.to_date("date")))
    (row,) = model.holdout_error(examples, "2024-07-01").collect()
    # The earlier days give 10 + 10 * weekday, hence 30 for the later one; their mean is 15.
    assert (row.station, row.train_days, row.test_days) == ("a", 2, 1)
    assert row.mse_test == pytest.approx(25.0) and row.mse_mean == pytest.approx(400.0)


def test_station_lists_take_the_callers_city(spark, tmp_path):
    for name, lines in {"one": ["001|North Square|", "002|North Square|old", "003|RED|mean"], "two": ["004|North Square|"]}.items():
        (tmp_path / "lists" / f"list={name}").mkdir(parents=True)
        (tmp_path / "lists" / f"list={name}" / "stations.txt").write_text("\n".join(lines) + "\n")
    cities = spark.createDataFrame([("one", "Villa"), ("two", "Puebla")], "list string, city string")
    gazetteer = spark.createDataFrame([("North Square Villa", 40.0, -3.0), ("RED Villa", 1.0, 1.0)],
                                      "address string, lat double, lon double")
    placed = geo.locate_station_lists(spark, str(tmp_path / "lists"), cities, gazetteer, str(tmp_path / "report"))
    assert {tuple(r) for r in placed.collect()} == {
        ("001", "North Square", "Villa", 40.0, -3.0), ("002", "North Square", "Villa", 40.0, -3.0),
        ("003", "RED", "Villa", None, None), ("004", "North Square", "Puebla", None, None)}
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "report")).collect()] == [("004", "North Square", "Puebla")]
