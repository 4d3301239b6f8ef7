"""Each query equals its DuckDB statement over the same stored tables."""

from __future__ import annotations

import pytest

from compare import diff, duck, rows_of_spark, rows_of_sql
from urbanair.plans import (air, air_sql, export, feeds, feeds_sql, geo, geo_sql, live, traffic,
                            traffic_sql, training, training_sql, updates)

CASES = {
    "read_raw_air": (air.read_raw_air, air_sql.READ_RAW_AIR_SQL),
    "malformed_air_lines": (air.malformed_air_lines, air_sql.MALFORMED_AIR_LINES_SQL),
    "unpivot_air_days": (air.unpivot_air_days, air_sql.UNPIVOT_AIR_DAYS_SQL),
    "air_validity_by_station": (air.air_validity_by_station, air_sql.AIR_VALIDITY_BY_STATION_SQL),
    "prepare_air": (air.prepare_air, air_sql.PREPARE_AIR_SQL),
    "prepare_air_legacy": (air.prepare_air_legacy, air_sql.PREPARE_AIR_LEGACY_SQL),
    "daily_air": (air.daily_air, air_sql.DAILY_AIR_SQL),
    "daily_air_by_pollutant": (air.daily_air_by_pollutant, air_sql.DAILY_AIR_BY_POLLUTANT_SQL),
    "station_names": (air.station_names, air_sql.STATION_NAMES_SQL),
    "pollutant_names": (air.pollutant_names, air_sql.POLLUTANT_NAMES_SQL),
    "stations_on_road": (air.stations_on_road, air_sql.STATIONS_ON_ROAD_SQL),
    "write_air_files": (air.write_air_files, air_sql.WRITE_AIR_FILES_SQL),
    "write_air_files_legacy": (air.write_air_files_legacy, air_sql.WRITE_AIR_FILES_LEGACY_SQL),
    "locate_stations": (geo.locate_stations, geo_sql.LOCATE_STATIONS_SQL),
    "unlocated_stations": (geo.unlocated_stations, geo_sql.UNLOCATED_STATIONS_SQL),
    "read_sensor_points": (geo.read_sensor_points, geo_sql.READ_SENSOR_POINTS_SQL),
    "station_distances": (geo.station_distances, geo_sql.STATION_DISTANCES_SQL),
    "nearest_station": (geo.nearest_station, geo_sql.NEAREST_STATION_SQL),
    "shortest_distance": (geo.shortest_distance, geo_sql.SHORTEST_DISTANCE_SQL),
    "build_sensor_catalog": (geo.build_sensor_catalog, geo_sql.BUILD_SENSOR_CATALOG_SQL),
    "sensors_per_station": (geo.sensors_per_station, geo_sql.SENSORS_PER_STATION_SQL),
    "read_raw_traffic": (traffic.read_raw_traffic, traffic_sql.READ_RAW_TRAFFIC_SQL),
    "traffic_rejects": (traffic.traffic_rejects, traffic_sql.TRAFFIC_REJECTS_SQL),
    "prepare_traffic": (traffic.prepare_traffic, traffic_sql.PREPARE_TRAFFIC_SQL),
    "assign_station": (traffic.assign_station, traffic_sql.ASSIGN_STATION_SQL),
    "unmatched_traffic_ids": (traffic.unmatched_traffic_ids, traffic_sql.UNMATCHED_TRAFFIC_IDS_SQL),
    "traffic_quality_by_file": (traffic.traffic_quality_by_file, traffic_sql.TRAFFIC_QUALITY_BY_FILE_SQL),
    "daily_traffic": (traffic.daily_traffic, traffic_sql.DAILY_TRAFFIC_SQL),
    "write_traffic_files": (traffic.write_traffic_files, traffic_sql.WRITE_TRAFFIC_FILES_SQL),
    "write_traffic_files_legacy": (traffic.write_traffic_files_legacy,
                                   traffic_sql.WRITE_TRAFFIC_FILES_LEGACY_SQL),
    "daily_air_traffic": (training.daily_air_traffic, training_sql.DAILY_AIR_TRAFFIC_SQL),
    "daily_air_traffic_by_pollutant": (training.daily_air_traffic_by_pollutant,
                                       training_sql.DAILY_AIR_TRAFFIC_BY_POLLUTANT_SQL),
    "daily_pollution_traffic": (training.daily_pollution_traffic, training_sql.DAILY_POLLUTION_TRAFFIC_SQL),
    "training_features": (training.training_features, training_sql.TRAINING_FEATURES_SQL),
    "train_pollution_model": (training.train_pollution_model, training_sql.TRAIN_POLLUTION_MODEL_SQL),
    "score_all_training_days": (training.score_all_training_days,
                                training_sql.SCORE_ALL_TRAINING_DAYS_SQL),
    "per_station_models": (training.per_station_models, training_sql.PER_STATION_MODELS_SQL),
    "read_traffic_lines": (feeds.read_traffic_lines, feeds_sql.READ_TRAFFIC_LINES_SQL),
    "traffic_feed_rejects": (live.traffic_feed_rejects, feeds_sql.TRAFFIC_FEED_REJECTS_SQL),
    "stream_daily_traffic": (live.stream_daily_traffic, feeds_sql.STREAM_DAILY_TRAFFIC_SQL),
    "archive_text_stream": (live.archive_text_stream, feeds_sql.ARCHIVE_TEXT_STREAM_SQL),
    "score_traffic": (training.score_traffic, training_sql.SCORE_TRAFFIC_SQL),
    "score_traffic_stream": (live.score_traffic_stream, training_sql.SCORE_TRAFFIC_SQL),
    "first_scored_day": (training.first_scored_day, training_sql.FIRST_SCORED_DAY_SQL),
    "export_daily_documents": (export.export_daily_documents, training_sql.EXPORT_DAILY_DOCUMENTS_SQL),
    "export_fact_documents": (export.export_fact_documents, training_sql.EXPORT_FACT_DOCUMENTS_SQL),
    "publish_traffic_lines": (export.publish_traffic_lines, traffic_sql.PUBLISH_TRAFFIC_LINES_SQL),
    "late_traffic_rows": (traffic.late_traffic_rows, traffic_sql.LATE_TRAFFIC_ROWS_SQL),
    "station_coverage_by_day": (traffic.station_coverage_by_day, traffic_sql.STATION_COVERAGE_BY_DAY_SQL),
    "pollution_by_traffic_class": (training.pollution_by_traffic_class,
                                   training_sql.POLLUTION_BY_TRAFFIC_CLASS_SQL),
    "holdout_model_error": (training.holdout_model_error, training_sql.HOLDOUT_MODEL_ERROR_SQL),
    "daily_traffic_level": (traffic.daily_traffic_level, traffic_sql.DAILY_TRAFFIC_LEVEL_SQL),
    "fill_air_gaps": (air.fill_air_gaps, air_sql.FILL_AIR_GAPS_SQL),
    "traffic_pollution_lags": (training.traffic_pollution_lags, training_sql.TRAFFIC_POLLUTION_LAGS_SQL),
    "update_station_models": (updates.update_station_models, training_sql.UPDATE_STATION_MODELS_SQL),
    "refresh_daily_traffic": (live.refresh_daily_traffic, feeds_sql.REFRESH_DAILY_TRAFFIC_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql(spark, sf001, con, name):
    query, sql = CASES[name]
    got = rows_of_spark(query(spark, sf001))
    want = rows_of_sql(con, sql)
    assert got == want, diff(got, want)
