"""Tables that are folders of files, and files that arrive between two runs of one session."""

from __future__ import annotations

import os

import pytest

from compare import rows_of_spark
from urbanair.operators.model import LinearModel, save_model
from urbanair.plans import export, geo, live, traffic, training
from urbanair.sources import air, catalogs
from urbanair.sources.tables import read_table


@pytest.fixture(scope="module")
def split_tables(spark, tiny, tmp_path_factory):
    """The same tables, with each topic cut into four files."""
    folder = tmp_path_factory.mktemp("tables")
    for name in os.listdir(tiny):
        if name in ("traffic_feed.parquet", "text_feed.parquet"):
            spark.read.parquet(f"{tiny}/{name}").repartition(4, "offset").write.parquet(str(folder / name))
        else:
            (folder / name).symlink_to(f"{tiny}/{name}")
    return str(folder)


@pytest.mark.parametrize("job", [live.archive_text_stream, live.running_word_counts, live.stream_daily_traffic,
                                 live.traffic_feed_rejects, live.score_traffic_stream_saved_model])
def test_live_jobs_read_topics_that_are_folders(spark, tiny, split_tables, job):
    found = rows_of_spark(job(spark, split_tables))
    assert found and found == rows_of_spark(job(spark, tiny))


def test_scores_of_a_folder_and_of_single_batches(spark, tiny, split_tables, tmp_path):
    save_model(spark, LinearModel(1.0, 2.0, 3.0), str(tmp_path / "model"))
    for job in (live.score_traffic_stream, live.score_traffic_stream_watermarked):
        assert rows_of_spark(job(spark, split_tables, model_path=str(tmp_path / "model"))) == rows_of_spark(
            job(spark, tiny, model_path=str(tmp_path / "model")))
    assert live.preview_traffic_feed(spark, split_tables).count() == 10
    assert live.batch_word_counts(spark, split_tables).groupBy().sum("count").first()[0] == \
        live.running_word_counts(spark, tiny).groupBy().sum("count").first()[0]
    assert rows_of_spark(live.score_traffic_stream_saved_model(spark, tiny)) == rows_of_spark(training.score_traffic_saved_model(spark, tiny))


def test_new_sensor_files_count_in_the_same_session(spark, tiny, tmp_path):
    for name in ("air_stations.parquet", "gazetteer.parquet", "traffic_raw.parquet"):
        (tmp_path / name).symlink_to(f"{tiny}/{name}")
    points = read_table(spark, tiny, "sensor_points")
    folder = str(tmp_path / "sensor_points.parquet")
    points.where("id < '03'").write.parquet(folder)
    before = geo.build_sensor_catalog(spark, str(tmp_path)).where("station IS NOT NULL").count()
    unmatched = traffic.unmatched_traffic_ids(spark, str(tmp_path)).count()
    points.where("NOT id < '03'").write.mode("append").parquet(folder)
    after = geo.build_sensor_catalog(spark, str(tmp_path))
    assert after.where("station IS NOT NULL").count() > before
    assert rows_of_spark(after) == rows_of_spark(geo.build_sensor_catalog(spark, tiny))
    assert traffic.unmatched_traffic_ids(spark, str(tmp_path)).count() < unmatched


def test_files_of_earlier_forms(spark, tmp_path):
    (tmp_path / "stations").write_text("28079004|Calle Mayor|made up\n28079099|RED|\n")
    stations = catalogs.read_stations_file(spark, str(tmp_path / "stations"), city="Villa")
    assert [tuple(r)[1:] for r in stations.orderBy("station").collect()] == [("Calle Mayor", "made up", "Villa"), ("RED", None, "Villa")]
    (tmp_path / "air").write_text("NO2|Calle Mayor|28079004|8|8|4|23|7|1|42\nNO2|Calle Mayor|28079004|8|8|4|2024|7|1|42\n")
    assert sorted(r.year for r in air.read_air_files(spark, str(tmp_path / "air")).collect()) == [2023, 2024]


def test_export_of_a_station_without_days_has_no_rows(spark, tiny):
    assert export.export_daily_documents(spark, tiny, stations=["none"]).collect() == []
