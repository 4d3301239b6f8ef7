"""Edge cases on small rows made up for these tests (ids, codes and values are invented)."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from urbanair.functions import (ascii_fold, haversine_km, intensity_class, parse_exact_timestamp,
                                unit_xyz, with_wgs84)
from urbanair.operators import air, daily, geo, lookup, model, render, text
from urbanair.operators.model import LinearModel
from urbanair.sources import air as air_source
from urbanair.sources import traffic

STATIONS = [("28079004", "Calle Uno", "", "Villa"), ("28079008", "Calle Dos", "", "Villa")]
POLLUTANTS = [(8, "Nitrogen dioxide", "ug/m3"), (14, "Ozone", "ug/m3")]


def air_line(prefix: str, cells: list[str]) -> str:
    cells = cells + ["00000N"] * (31 - len(cells))
    return prefix + "".join(cells)


def air_frames(spark, lines):
    raw = spark.createDataFrame([("02-2023.txt", ln) for ln in lines], "file string, line string")
    stations = spark.createDataFrame(STATIONS, "station string, road string, note string, city string")
    pollutants = spark.createDataFrame(POLLUTANTS, "measurement int, product string, unit string")
    return air_source.well_formed_air(raw), stations, pollutants


def test_intensity_class_cut_points(spark):
    values = [9, 10, 49, 50, 99, 100, 499, 500, 999, 1000, 1499, 1500, None]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = [r[0] for r in df.select(intensity_class(F.col("x"))).collect()]
    assert got == [1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6, 7, None]


def test_day_is_cell_position_and_legacy_renumbers(spark):
    line = air_line("280790040812042301", ["00071V", "00000N", "00092V"])
    lines, stations, pollutants = air_frames(spark, [line])
    rows = air.valid_air_rows(lines, stations, pollutants).orderBy("day").collect()
    assert [(r.day, float(r.value)) for r in rows] == [(1, 71.0), (3, 92.0)]
    legacy = air.legacy_air_rows(lines, stations, pollutants).orderBy("day").collect()
    assert [(r.day, r.value) for r in legacy] == [(1, 71), (2, 92)]


def test_decimal_values_and_legacy_truncation(spark):
    line = air_line("280790040812042301", ["00.35V", "000.4V", "01234V"])
    lines, stations, pollutants = air_frames(spark, [line])
    rows = air.valid_air_rows(lines, stations, pollutants).orderBy("day").collect()
    assert [float(r.value) for r in rows] == [0.35, 0.4, 1234.0]
    legacy = air.legacy_air_rows(lines, stations, pollutants).orderBy("day").collect()
    assert [r.value for r in legacy] == [35, 4, 234]
    rendered = air.legacy_air_rows(lines, stations, pollutants).select(render.air_line(legacy=True)).collect()
    assert [r[0].split("|")[-1] for r in rendered] == ["035", "004", "234"]


def test_valid_cell_on_missing_day_gives_no_row(spark):
    cells = ["00010N"] * 29 + ["00055V"]  # day 30 of February 2023
    lines, stations, pollutants = air_frames(spark, [air_line("280790040812042302", cells)])
    assert air.valid_air_rows(lines, stations, pollutants).count() == 0
    assert air.legacy_air_rows(lines, stations, pollutants).count() == 1


def test_unknown_station_and_pollutant_are_kept(spark):
    line = air_line("280799990912042301", ["00010V"])
    lines, stations, pollutants = air_frames(spark, [line])
    (row,) = air.valid_air_rows(lines, stations, pollutants).collect()
    assert row.product == "N/A" and row.road is None and row.station == "28079999"


def test_malformed_air_lines(spark):
    good = air_line("280790040812042301", ["00010V"])
    raw = spark.createDataFrame([("f", good + "\r"), ("f", good[:-1]), ("f", "2807900A" + good[8:])],
                                "file string, line string")
    reasons = sorted(r.reason for r in air_source.malformed_air_lines(raw).collect())
    assert reasons == ["length", "prefix"]


def test_pollutants_added_or_split(spark):
    rows = spark.createDataFrame(
        [("28079004", 8, "NO2", "2023-01-05", 30.0), ("28079004", 14, "O3", "2023-01-05", 12.0)],
        "station string, measurement int, product string, date string, value double"
    ).withColumn("date", F.to_date("date"))
    (total,) = daily.daily_air(rows).collect()
    assert total.value_air == 42.0 and total.cells == 2
    assert daily.daily_air(rows, by_pollutant=True).count() == 2


def test_day_with_only_faulty_traffic_has_no_joined_row(spark):
    air_days = spark.createDataFrame([("28079004", "2023-01-05", 42.0)], "station string, date string, value_air double")
    readings = spark.createDataFrame([("28079004", "2023-01-05", 100, "E")],
                                     "station string, date string, intensity int, error string")
    assert daily.join_daily(air_days, daily.daily_traffic(readings)).count() == 0


def test_utm_and_haversine_known_points(spark):
    df = spark.createDataFrame([(500000.0, 4427757.2187)], "x double, y double")
    row = with_wgs84(df, "x", "y").select(
        "lat", "lon", haversine_km(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)).alias("km")).first()
    assert row.lat == pytest.approx(40.0, abs=1e-7)
    assert row.lon == pytest.approx(-3.0, abs=1e-9)
    assert row.km == pytest.approx(111.19508, abs=1e-5)


def _brute_nearest(points, stations):
    def km(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        h = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
        return 2 * 6371.009 * math.asin(math.sqrt(min(1.0, h)))
    out = {}
    for p in points:
        out[p] = min((km(p, (s[1], s[2])), s[0]) for s in stations)
    return out


def test_nearest_station_matches_brute_force(spark):
    rnd = random.Random(7)
    stations = [(f"2807{i:04d}", 40.3 + rnd.random() * 0.2, -3.8 + rnd.random() * 0.2) for i in range(30)]
    stations.append(("28070100", stations[3][1], stations[3][2]))  # same point as a lower code
    stations.append(("28070200", -33.9, 151.2))                      # far away, on another continent
    points = [(40.25 + rnd.random() * 0.3, -3.85 + rnd.random() * 0.3) for _ in range(200)]
    points += [(stations[5][1], stations[5][2]), (stations[3][1], stations[3][2]), (-34.0, 151.0),
               (10.0, 10.0)]
    st_df = spark.createDataFrame(stations, "station string, lat double, lon double")
    pt_df = spark.createDataFrame(points, "lat double, lon double")
    got = {(r.lat, r.lon): (r.km, r.station) for r in geo.nearest_station(pt_df, st_df).collect()}
    want = _brute_nearest(points, stations)
    assert set(got) == set(want)
    for p, (km, code) in want.items():
        assert got[p][1] == code
        assert got[p][0] == pytest.approx(km, abs=1e-9)
    assert got[(stations[5][1], stations[5][2])] == (0.0, stations[5][0])
    assert got[(stations[3][1], stations[3][2])][1] == stations[3][0]


def test_a_distant_station_leaves_the_search_grid_fine(spark):
    rnd = random.Random(3)
    stations = [(f"S{i:05d}", 40 + rnd.random() * 0.3, -3.8 + rnd.random() * 0.3) for i in range(3000)]
    stations.append(("FAR", -33.9, 151.2))
    sx, sy, sz = unit_xyz(F.col("lat"), F.col("lon"))
    st_df = spark.createDataFrame(stations, "station string, lat double, lon double")
    edge = geo._first_cell_km(st_df.select(sx.alias("sx"), sy.alias("sy"), sz.alias("sz")))
    assert edge < 1.5  # 3000 stations on about 25 km by 33 km: a few in each cube
    points = [(40.1, -3.7), (40.29, -3.51), (-30.0, 150.0)]
    got = {(r.lat, r.lon): r.station for r in geo.nearest_station(spark.createDataFrame(points, "lat double, lon double"), st_df).collect()}
    assert got == {p: code for p, (_, code) in _brute_nearest(points, stations).items()}


def test_catalog_lookup_order(spark):
    catalog = spark.createDataFrame(
        [("1001", "0900", "28079004"), ("2002", "01001", "28079008"), ("01003", "0700", "28079008")],
        "id string, central_code string, station string")
    ids = spark.createDataFrame([("01001",), ("1001",), ("001001",), ("0001001",), ("1003",), ("0900",),
                                 ("00900",)], "identif string")
    got = {r.identif: (r.station, r["pass"]) for r in
           lookup.assign_station(ids, catalog, with_pass=True).collect()}
    assert got["01001"] == ("28079004", 1)   # padded id beats an exact controller code
    assert got["1001"] == ("28079004", 1)
    assert got["001001"] == ("28079008", 2)  # one 0 before the controller code 01001
    assert got["0001001"] == (None, None)     # never two zeros
    assert got["1003"] == (None, None)      # the catalog value is padded, never the reading
    assert got["0900"] == ("28079004", 2)
    assert got["00900"] == ("28079004", 2)


def test_traffic_rejects_reasons(spark):
    # Made-up raw rows, one per failing check, plus a usable one.
    raw = spark.createDataFrame([
        ('" "', "2023-01-05 08:30:00", 1, 1, 1, "C", 0, "N", 5, "01-2023.csv"),
        ("07001", "   ", 1, 1, 1, "C", 0, "N", 5, "01-2023.csv"),
        ("07001", "5/1/23 8:30", 1, 1, 1, "C", 0, "N", 5, "01-2023.csv"),
        ("07001", "2023-02-30 08:30:00", 1, 1, 1, "C", 0, "N", 5, "01-2023.csv"),
        ("07001", "2023-01-05 08:30:00", None, 1, 1, "C", 0, "N", 5, "01-2023.csv"),
        ('"07001"', "2023-01-05 08:30:00", 1, 1, 1, "C", -1, "E", 5, "01-2023.csv"),
    ], "identif string, ts string, intensity int, occupation int, load int, type string, "
       "velocity int, error string, integration int, file string")
    reasons = [r.reason for r in traffic.traffic_rejects(raw).collect()]
    assert sorted(reasons) == ["bad_date", "bad_date", "bad_measure", "no_date", "no_id"]
    (ok,) = traffic.accepted_traffic(raw).collect()
    assert ok.identif == "07001" and ok.year == 2023 and ok.day == 5


def test_traffic_messages(spark):
    # Made-up messages in the 12-field form.
    msgs = spark.createDataFrame([
        (1, "07001|13|07|15|640|5|22|C|0|N|5|28079004\n"),
        (2, "07001|2013|07|15|640|5|22|C|0|N|5|None\r\n"),
        (3, "07001|13|07\n"),
        (4, "07001|13|07|15|n/a|5|22|C|0|N|5|28079004\n"),
        (5, "07001|13|02|30|640|5|22|C|0|N|5|28079004\n"),
    ], "offset bigint, value string")
    good = {r.offset: r for r in traffic.read_traffic_lines(msgs).collect()}
    assert good[1].date == good[2].date and good[1].year == 2013
    assert good[2].station is None and good[1].velocity == 0.0
    rejects = {r.offset: r.reason for r in traffic.traffic_feed_rejects(msgs).collect()}
    assert rejects == {3: "fields", 4: "number", 5: "date"}


def test_exact_timestamp_only(spark):
    df = spark.createDataFrame([("2024-02-29 23:59:59",), ("2023-12-31 23:59:60",), ("2023-12-31 24:00:00",),
                                ("2023-12-31 10:00:00\n",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_exact_timestamp(F.col("s"))).collect()]
    assert got[0] is not None and got[1:] == [None] * 5


def test_ascii_fold_and_tokens(spark):
    # Made-up words with accents, a sharp s, a ligature and CJK.
    words = spark.createDataFrame([("López",), ("Straße",), ("ﬁn",), ("日本",)], "w string")
    assert [r[0] for r in words.select(ascii_fold("w")).collect()] == ["Lopez", "Strae", "fin", ""]
    msgs = spark.createDataFrame([("a  b ",)], "value string")
    got = {r.word: r["count"] for r in text.word_counts(msgs).collect()}
    assert got == {"a": 1, "b": 1, "": 2}


def test_gradient_descent_two_steps(spark):
    ex = spark.createDataFrame([(1, 7, 100.0)], "weekday int, intensity_class int, label double")
    (w1, w2), steps, mse = model.fit_gradient_descent(ex)
    assert steps == 2
    assert w1 == pytest.approx(1.7071e-5, rel=1e-4) and w2 == pytest.approx(1.1950e-4, rel=1e-4)
    assert mse == pytest.approx((100 - w1 - 7 * w2) ** 2)


def test_least_squares_exact_and_constant_feature(spark):
    rows = [(d % 7, 7, 10.0 + 3.0 * (d % 7)) for d in range(20)]
    ex = spark.createDataFrame(rows, "weekday int, intensity_class int, label double")
    fitted, mse, n = model.fit_ols(ex)
    assert fitted.w_class == 0.0 and fitted.w_weekday == pytest.approx(3.0)
    assert fitted.intercept == pytest.approx(10.0) and mse == pytest.approx(0.0, abs=1e-12) and n == 20
    with pytest.raises(ValueError):
        model.fit_ols(ex.limit(0))


def test_score_days(spark):
    days = spark.createDataFrame([("28079004", "2022-03-01", 4000), ("28079004", "2022-03-04", 150),
                                  ("28079004", "2022-03-11", 3)], "station string, date string, intensity int")
    days = days.withColumn("date", F.to_date("date"))
    got = model.score_days(days, LinearModel(1.0, 2.0, 3.0)).orderBy("date").collect()
    assert [(r.weekday, r.intensity_class, r.value_air) for r in got] == [
        (1, 7, 1.0 + 2 + 21), (4, 4, 1.0 + 8 + 12), (4, 1, 1.0 + 8 + 3)]


def test_rendered_lines_keep_all_fields(spark):
    df = spark.createDataFrame([("07001", 2023, 7, 5, 640, 5, 22, "C", 0, "N", 5, None)],
                               "identif string, year int, month int, day int, intensity int, occupation int, "
                               "load int, type string, velocity int, error string, integration int, station string")
    (line,) = df.select(render.traffic_line()).first()
    (legacy,) = df.select(render.traffic_line(legacy=True)).first()
    assert line == "07001|2023|07|05|640|5|22|C|0|N|5|"
    assert legacy == "07001|23|07|05|640|5|22|C|0|N|5|None"
    values = spark.createDataFrame([("42.0000",), ("4.3500",), ("0.0000",), ("120.5000",)], "v string")
    got = [r[0] for r in values.select(render.plain_decimal(F.col("v").cast("decimal(9,4)"))).collect()]
    assert got == ["42", "4.35", "0", "120.5"]


def test_collinear_features_get_minimum_norm_weights(spark):
    # Made-up examples where the class always equals the weekday plus one.
    rows = [(d % 5, d % 5 + 1, 2.0 + 4.0 * (d % 5)) for d in range(15)]
    ex = spark.createDataFrame(rows, "weekday int, intensity_class int, label double")
    fitted, mse, _ = model.fit_ols(ex)
    # Any split of slope 4 between the two features fits; the minimum-norm one splits it evenly.
    assert fitted.w_weekday == pytest.approx(2.0) and fitted.w_class == pytest.approx(2.0)
    assert mse == pytest.approx(0.0, abs=1e-9)
