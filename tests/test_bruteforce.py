"""Queries without a SQL statement, checked against plain Python on small tables."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata
from collections import Counter, defaultdict

import pytest

from compare import rows_of_spark
from urbanair.operators.model import LinearModel
from urbanair.plans import export, live, text, training
from urbanair.sources.tables import read_table

MODEL = LinearModel(5.0, 0.5, 2.0)


def fold(token: str) -> str:
    return unicodedata.normalize("NFKD", token).encode("ascii", "ignore").decode("ascii")


def test_word_counts_equal_python(spark, tiny):
    values = [r.value for r in read_table(spark, tiny, "text_feed").select("value").collect()]
    want = Counter(fold(tok) for v in values for tok in v.split(" "))
    got = {r.word: r["count"] for r in text.word_counts(spark, tiny).collect()}
    assert got == dict(want)


def test_batch_word_counts_add_up(spark, tiny, tmp_path):
    per_batch = live.batch_word_counts(spark, tiny, str(tmp_path / "work"))
    summed = per_batch.groupBy("word").sum("count").withColumnRenamed("sum(count)", "count")
    assert rows_of_spark(summed) == rows_of_spark(text.word_counts(spark, tiny))


def _python_scores(spark, data_dir, model):
    totals = defaultdict(int)
    for r in read_table(spark, data_dir, "traffic_feed").select("value").collect():
        line = r.value[:-2] if r.value.endswith("\r\n") else r.value[:-1] if r.value.endswith("\n") else r.value
        f = line.split("|")
        if len(f) != 12:
            continue
        try:
            ints = [int(f[i - 1]) for i in (2, 3, 4, 5, 6, 7, 9, 11)]
        except ValueError:
            continue
        year = ints[0] + 2000 if ints[0] < 100 else ints[0]
        try:
            day = dt.date(year, ints[1], ints[2])
        except ValueError:
            continue
        station = None if f[11] in ("", "None") else f[11]
        if f[9] == "N" and station is not None:
            totals[(station, day)] += ints[3]
    rows = []
    for (station, day), intensity in totals.items():
        cls = 1 + sum(intensity >= c for c in (10, 50, 100, 500, 1000, 1500))
        wd = day.weekday()
        rows.append((station, day, intensity, wd, cls, model.intercept + model.w_weekday * wd + model.w_class * cls))
    return rows


def test_score_traffic_equals_python(spark, tiny):
    want = _python_scores(spark, tiny, MODEL)
    got = training.score_traffic(spark, tiny, fitted=MODEL)
    assert rows_of_spark(got) == Counter(tuple(float(f"{v:.8g}") if isinstance(v, float) else v for v in r)
                                         for r in want)
    first = training.first_scored_day(spark, tiny, n=3, fitted=MODEL).collect()
    assert [(r.date, r.station) for r in first] == sorted((r[1], r[0]) for r in want)[:3]


def test_gradient_descent_equals_python(spark, tiny):
    examples = training.training_features(spark, tiny).where("station = '28079004'").collect()
    w1 = w2 = 0.0
    n = len(examples)
    steps = 0
    for t in range(1, 11):
        g1 = sum((w1 * e.weekday + w2 * e.intensity_class - e.label) * e.weekday for e in examples) / n
        g2 = sum((w1 * e.weekday + w2 * e.intensity_class - e.label) * e.intensity_class for e in examples) / n
        d1, d2 = -1e-7 / math.sqrt(t) * g1, -1e-7 / math.sqrt(t) * g2
        w1, w2, steps = w1 + d1, w2 + d2, t
        if t >= 2 and math.hypot(d1, d2) < 0.001 * max(math.hypot(w1, w2), 1.0):
            break
    mse = sum((e.label - w1 * e.weekday - w2 * e.intensity_class) ** 2 for e in examples) / n
    row = training.fit_pollution_gd(spark, tiny).first()
    assert row.steps == steps
    assert row.w_weekday == pytest.approx(w1, rel=1e-9) and row.w_class == pytest.approx(w2, rel=1e-9)
    assert row.mse == pytest.approx(mse, rel=1e-9)


def test_daily_documents_round_trip(spark, tiny, tmp_path):
    docs = export.export_daily_documents(spark, tiny, collection=str(tmp_path / "docs"))
    days = training.daily_pollution_traffic(spark, tiny).selectExpr(
        "station", "cast(year as bigint)", "cast(month as bigint)", "cast(day as bigint)",
        "cast(value_air as double)", "intensity")
    assert rows_of_spark(docs) == rows_of_spark(days)


def test_training_error_is_mean_squared_residual(spark, tiny):
    model_row = training.train_pollution_model(spark, tiny).first()
    residuals = [r.residual for r in training.score_all_training_days(spark, tiny).collect()]
    assert model_row.n == len(residuals)
    assert model_row.mse == pytest.approx(sum(r * r for r in residuals) / len(residuals), rel=1e-9)
