"""The batch pipeline end to end, each stage reading what the previous one wrote.

    catalog  ->  readings + rejects  ->  daily table + model
    air files + malformed lines  ---^

Writing the catalog and reading it back cuts the lineage: the traffic stage
joins stored files instead of re-running the nearest-station search, and a
lost executor never has to recompute earlier stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from urbanair.operators import model, render
from urbanair.plans.air import prepared_air
from urbanair.plans.geo import sensor_catalog, write_sensor_catalog
from urbanair.plans.traffic import prepared_traffic
from urbanair.plans.training import DEFAULT_STATIONS, stored_days, write_daily_documents
from urbanair.session import store_table
from urbanair.sources import air as air_source
from urbanair.sources import catalogs, sinks
from urbanair.sources import traffic as traffic_source
from urbanair.sources.tables import read_table


def run_pipeline(spark: SparkSession, data_dir: str, out_dir: str,
                 stations: Sequence[str] = DEFAULT_STATIONS) -> dict:
    """Run every batch stage into the new folder ``out_dir``; return counts and the model.

    Writes ``catalog/`` (pipe files), ``traffic/`` (month files), ``traffic_rejects/``,
    ``air/`` (month files), ``air_malformed/``, ``daily/`` (documents) and ``model/``.
    """
    stations_t = read_table(spark, data_dir, "air_stations")
    write_sensor_catalog(sensor_catalog(read_table(spark, data_dir, "sensor_points"), stations_t,
                                        read_table(spark, data_dir, "gazetteer")), f"{out_dir}/catalog")
    catalog = catalogs.read_sensor_catalog(spark, f"{out_dir}/catalog")

    raw_traffic = read_table(spark, data_dir, "traffic_raw")
    readings = prepared_traffic(raw_traffic, catalog)
    sinks.write_lines(readings.select("file", render.traffic_line().alias("line")), f"{out_dir}/traffic")
    traffic_source.traffic_rejects(raw_traffic).write.parquet(f"{out_dir}/traffic_rejects")

    raw_air = read_table(spark, data_dir, "air_raw")
    air_rows = prepared_air(raw_air, stations_t, read_table(spark, data_dir, "pollutants"))
    sinks.write_lines(air_rows.select("file", render.air_line().alias("line")), f"{out_dir}/air")
    air_source.malformed_air_lines(raw_air).write.parquet(f"{out_dir}/air_malformed")

    stored_traffic = traffic_source.read_traffic_files(spark, f"{out_dir}/traffic")
    stored_air = air_source.read_air_files(spark, f"{out_dir}/air")
    days = store_table(stored_days(spark, f"{out_dir}/air", f"{out_dir}/traffic", stations), "daily_pollution")
    write_daily_documents(days, f"{out_dir}/daily")
    fitted, mse, n = model.fit_ols(model.training_features(days))
    model.save_model(spark, fitted, f"{out_dir}/model")
    return {
        "catalog": catalog.count(),
        "readings": stored_traffic.count(),
        "traffic_rejects": spark.read.parquet(f"{out_dir}/traffic_rejects").count(),
        "air_rows": stored_air.count(),
        "air_malformed": spark.read.parquet(f"{out_dir}/air_malformed").count(),
        "days": n,
        "model": model.load_model(spark, f"{out_dir}/model"),
        "mse": mse,
    }
