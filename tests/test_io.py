"""Readers and writers round-trip through real files; hand-written file contents are made up."""

from __future__ import annotations

from compare import rows_of_spark
from urbanair.operators.model import LinearModel, load_model, save_model
from urbanair.plans import export, feeds, geo, traffic
from urbanair.sources import air as air_source
from urbanair.sources import catalogs, sinks
from urbanair.sources import traffic as traffic_source
from urbanair.sources.traffic import read_traffic_lines


def test_raw_traffic_csv_folder(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    # Made-up monthly file in the raw layout: header, semicolons, quotes, CRLF.
    (folder / "07-2013.csv").write_bytes(
        b'"identif";"fecha";"intensidad";"ocupacion";"carga";"tipo";"vmed";"error";"periodo_integracion"\r\n'
        b'"07001";"2013-07-15 08:30:00";640;5;22;"C";0;"N";5\r\n'
        b'"PM10011";"2013-07-15 08:45:00";x;5;22;"M";60;"N";5')
    (folder / "notes.txt").write_text("not a traffic file\n")
    raw = traffic_source.read_raw_traffic_csv(spark, str(folder))
    rows = traffic_source.read_raw_traffic(raw).orderBy("identif").collect()
    assert [r.identif for r in rows] == ["07001", "PM10011"]
    assert rows[0].file == "07-2013.csv" and rows[0].intensity == 640
    assert [r.reason for r in traffic_source.traffic_rejects(raw).collect()] == ["bad_measure"]


def test_air_text_folder(spark, tmp_path):
    folder = tmp_path / "air"
    folder.mkdir()
    line = "280790040812042301" + "00042V" * 31
    (folder / "01-2023.txt").write_text(line + "\r\n" + line[:100] + "\n")
    (folder / "readme.md").write_text("ignored\n")
    raw = air_source.read_air_text(spark, str(folder))
    assert raw.count() == 2
    assert air_source.malformed_air_lines(raw).count() == 1
    assert air_source.well_formed_air(raw).first().station == "28079004"


def test_line_files_round_trip(spark, tiny, tmp_path):
    got = traffic.write_traffic_files(spark, tiny, str(tmp_path / "lines"))
    assert rows_of_spark(got) == rows_of_spark(traffic.traffic_lines(spark, tiny))
    assert {p.name for p in (tmp_path / "lines").iterdir() if p.name.startswith("file=")} == {
        f"file={r.file}" for r in got.select("file").distinct().collect()}


def test_published_messages_read_back_as_readings(spark, tiny, tmp_path):
    messages = export.publish_traffic_lines(spark, tiny, path=str(tmp_path / "topic"))
    readings = read_traffic_lines(messages.withColumn("offset", messages["key"].cast("bigint")))
    prepared = traffic.prepare_traffic(spark, tiny)
    assert readings.count() == prepared.count() == messages.count()
    cols = ["identif", "year", "month", "day", "intensity", "station"]
    assert rows_of_spark(readings.select(*cols)) == rows_of_spark(prepared.select(*cols))


def test_collections_and_model_round_trip(spark, tiny, tmp_path):
    docs = export.export_daily_documents(spark, tiny, collection=str(tmp_path / "daily"))
    assert dict(docs.dtypes)["year"] == "bigint" and dict(docs.dtypes)["value_air"] == "double"
    counts = {r.collection: r.documents for r in
              export.export_fact_documents(spark, tiny, str(tmp_path / "facts")).collect()}
    assert counts["traffic"] == traffic.prepare_traffic(spark, tiny).count()
    fitted = LinearModel(1.5, -2.0, 3.25)
    save_model(spark, fitted, str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")) == fitted


def test_collections_are_stored_compressed(spark, tmp_path):
    target = tmp_path / "docs"
    docs = spark.range(5000, numPartitions=1).selectExpr("id AS reading", "'28079004' AS station", "id % 7 AS intensity")
    docs.write.json(str(target))  # an earlier collection of plain files can grow
    plain = sum(f.stat().st_size for f in target.glob("part-*"))
    sinks.write_collection(docs, str(target))
    assert sum(f.stat().st_size for f in target.glob("part-*")) < 1.2 * plain
    assert rows_of_spark(sinks.read_collection(spark, str(target)).select(*docs.columns)) == rows_of_spark(docs.union(docs))


def test_catalog_files_round_trip(spark, tiny, tmp_path):
    catalog = geo.build_sensor_catalog(spark, tiny, str(tmp_path / "catalog"))
    back = catalogs.read_sensor_catalog(spark, str(tmp_path / "catalog"))
    assert rows_of_spark(back) == rows_of_spark(catalog)


def test_preparation_jobs_account_for_every_line(spark, tiny, tmp_path):
    from urbanair.plans import air
    from urbanair.sources.tables import read_table
    from urbanair.plans import live
    from urbanair.sources import sinks
    readings = traffic.prepare_traffic_job(spark, tiny, str(tmp_path / "traffic")).count()
    assert sinks.read_lines(spark, str(tmp_path / "traffic" / "readings")).count() == readings
    rejects = spark.read.parquet(str(tmp_path / "traffic" / "rejects")).count()
    assert rejects and readings + rejects == read_table(spark, tiny, "traffic_raw").count()
    rows = air.prepare_air_job(spark, tiny, str(tmp_path / "air")).count()
    assert sinks.read_lines(spark, str(tmp_path / "air" / "air")).count() == rows
    assert spark.read.parquet(str(tmp_path / "air" / "malformed")).count() == air.malformed_air_lines(spark, tiny).count()
    assert live.traffic_feed_rejects(spark, tiny).count() + feeds.read_traffic_lines(spark, tiny).count() \
        == read_table(spark, tiny, "traffic_feed").count()


def test_prepared_files_read_as_tables(spark, tiny, tmp_path):
    from urbanair.plans import air
    from urbanair.sources.air import read_air_files
    from urbanair.sources.traffic import read_traffic_files
    traffic.write_traffic_files(spark, tiny, str(tmp_path / "traffic"))
    readings = read_traffic_files(spark, str(tmp_path / "traffic"))
    cols = ["identif", "date", "intensity", "error", "station"]
    assert rows_of_spark(readings.select(*cols)) == rows_of_spark(traffic.prepare_traffic(spark, tiny).select(*cols))
    assert spark.sql("SELECT count(*) FROM traffic").first()[0] == readings.count()
    air.write_air_files(spark, tiny, str(tmp_path / "air"))
    back = read_air_files(spark, str(tmp_path / "air"))
    cols = ["station", "measurement", "year", "month", "day", "value"]
    assert rows_of_spark(back.select(*cols)) == rows_of_spark(air.prepare_air(spark, tiny).select(*cols))
    # Made-up line in the short form.
    (tmp_path / "short").mkdir()
    (tmp_path / "short" / "a.txt").write_text("Ozone|North Square|28079004|2013|07|15|42\n")
    (row,) = read_air_files(spark, str(tmp_path / "short"), layout="short").collect()
    assert row.station == "28079004" and row.year == 2013 and float(row.value) == 42.0


def test_pipeline_stages_agree_with_the_queries(spark, tiny, tmp_path):
    import pytest
    from urbanair.plans import pipeline, training
    from urbanair.sources.tables import read_table
    out = pipeline.run_pipeline(spark, tiny, str(tmp_path / "run"))
    assert out["readings"] + out["traffic_rejects"] == read_table(spark, tiny, "traffic_raw").count()
    fitted, mse, n = training.fit_pollution_model(spark, tiny)
    assert out["days"] == n and out["mse"] == pytest.approx(mse, rel=1e-9)
    assert out["model"].w_class == pytest.approx(fitted.w_class, rel=1e-9, abs=1e-12)
    scored = training.score_traffic(spark, tiny, model_path=str(tmp_path / "run" / "model"))
    assert rows_of_spark(scored) == rows_of_spark(training.score_traffic(spark, tiny, fitted=out["model"]))


def test_stored_catalog_gives_the_same_readings(spark, tiny, tmp_path):
    geo.build_sensor_catalog(spark, tiny, str(tmp_path / "catalog"))
    stored = traffic.prepare_traffic(spark, tiny, catalog_path=str(tmp_path / "catalog"))
    assert rows_of_spark(stored) == rows_of_spark(traffic.prepare_traffic(spark, tiny))


def test_command_line_finds_jobs():
    import pytest
    from urbanair.__main__ import find_job
    assert find_job("prepare_traffic") is traffic.prepare_traffic
    with pytest.raises(SystemExit):
        find_job("no_such_job")
