"""Daily pollution and traffic, the regression on them, and scoring new traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanair.functions import try_date
from urbanair.operators import daily, model
from urbanair.operators.model import LinearModel
from urbanair.plans.air import load_prepared_air, write_air_files_legacy
from urbanair.plans.traffic import prepared_readings, write_traffic_files_legacy
from urbanair.session import new_job_dir, store_table
from urbanair.sources import sinks
from urbanair.sources.air import read_air_files
from urbanair.sources.tables import read_table
from urbanair.sources.traffic import read_traffic_files, read_traffic_lines

# Station analysed when no stations are given.
DEFAULT_STATIONS = ("28079004",)


def _daily_join(spark: SparkSession, data_dir: str, stations: Sequence[str] | None,
                by_pollutant: bool = False, catalog_path: str | None = None) -> DataFrame:
    air_days = daily.daily_air(daily.for_stations(load_prepared_air(spark, data_dir), stations),
                               by_pollutant)
    traffic_days = daily.daily_traffic(daily.for_stations(prepared_readings(spark, data_dir, catalog_path), stations))
    return daily.join_daily(air_days, traffic_days)


def daily_air_traffic(spark: SparkSession, data_dir: str, catalog_path: str | None = None) -> DataFrame:
    """Daily pollution and valid traffic totals for every station-day having both."""
    return _daily_join(spark, data_dir, None, catalog_path=catalog_path).select("station", "date", "value_air", "intensity")


def store_daily_tables(spark: SparkSession, data_dir: str, output_dir: str, suffix: str, buckets: int = 64,
                       catalog_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Store the daily totals as catalog tables ``daily_air_<suffix>`` and ``daily_traffic_<suffix>``.

    Analyses that join them many times then shuffle neither. Choose ``buckets`` so that one holds some
    hundred megabytes at most.
    """
    air_days = daily.daily_air(load_prepared_air(spark, data_dir))
    traffic_days = daily.daily_traffic(prepared_readings(spark, data_dir, catalog_path))
    return (daily.store_by_station_day(air_days, f"daily_air_{suffix}", f"{output_dir}/daily_air", buckets),
            daily.store_by_station_day(traffic_days, f"daily_traffic_{suffix}", f"{output_dir}/daily_traffic", buckets))


def stored_daily_air_traffic(spark: SparkSession, data_dir: str, buckets: int = 8) -> DataFrame:
    """``daily_air_traffic`` from newly stored daily tables, joined bucket by bucket."""
    folder = new_job_dir(spark, "daily_tables")
    tables = store_daily_tables(spark, data_dir, folder, folder.rsplit("/", 1)[-1], buckets)
    return daily.join_daily(*tables).select("station", "date", "value_air", "intensity")


def daily_air_traffic_by_pollutant(spark: SparkSession, data_dir: str, catalog_path: str | None = None) -> DataFrame:
    """Each pollutant's daily value next to the day's valid traffic total."""
    return (_daily_join(spark, data_dir, None, by_pollutant=True, catalog_path=catalog_path)
            .select("station", "measurement", "product", "date", "value_air", "intensity"))


def daily_pollution_traffic(spark: SparkSession, data_dir: str,
                            stations: Sequence[str] = DEFAULT_STATIONS, catalog_path: str | None = None) -> DataFrame:
    """For the chosen stations: daily pollution and valid traffic where both exist."""
    return (_daily_join(spark, data_dir, stations, catalog_path=catalog_path)
            .select("station", "date", F.year("date").alias("year"), F.month("date").alias("month"),
                    F.dayofmonth("date").alias("day"), "value_air", "intensity"))


def training_features(spark: SparkSession, data_dir: str, catalog_path: str | None = None) -> DataFrame:
    """Model examples for every station-day: label, weekday and traffic class."""
    return model.training_features(daily_air_traffic(spark, data_dir, catalog_path))


def pollution_by_traffic_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and traffic class: days, mean, lowest and highest daily pollution.

    A first look, before any fit, at how pollution moves with the day's traffic.
    """
    return (training_features(spark, data_dir).groupBy("station", "intensity_class")
            .agg(F.count(F.lit(1)).alias("days"), F.avg("label").alias("mean_value_air"),
                 F.min("label").alias("min_value_air"), F.max("label").alias("max_value_air")))


def traffic_pollution_lags(spark: SparkSession, data_dir: str, max_lag: int = 7, catalog_path: str | None = None) -> DataFrame:
    """Per station and pollutant, how a day's traffic correlates with the pollution 0 to ``max_lag`` days later.

    ``r`` is null with fewer than three pairs of days, or if one side never changes.
    """
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    traffic_days = (daily.daily_traffic(prepared_readings(spark, data_dir, catalog_path)).select("station", "date", "intensity", lags)
                    .withColumn("date", F.date_add("date", F.col("lag"))))
    pairs = daily.join_daily(daily.daily_air(load_prepared_air(spark, data_dir), by_pollutant=True), traffic_days)
    x, y = F.col("intensity").cast("double"), F.col("value_air").cast("double")
    varied = (F.count(F.lit(1)) >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return pairs.groupBy("station", "measurement", "lag").agg(
        F.max("product").alias("product"), F.count(F.lit(1)).alias("pairs"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr(x, y)))).alias("r")).select(
        "station", "measurement", "product", "lag", "pairs", "r")


def _examples(spark: SparkSession, data_dir: str, stations: Sequence[str] | None) -> DataFrame:
    return model.training_features(daily_pollution_traffic(spark, data_dir, stations)
                                   if stations is not None else daily_air_traffic(spark, data_dir))


def fit_pollution_model(spark: SparkSession, data_dir: str,
                        stations: Sequence[str] = DEFAULT_STATIONS) -> tuple[LinearModel, float, int]:
    """Least squares of daily pollution on weekday and class: (model, mse, n)."""
    return model.fit_ols(store_table(_examples(spark, data_dir, stations), "examples"))


def train_pollution_model(spark: SparkSession, data_dir: str,
                          stations: Sequence[str] = DEFAULT_STATIONS,
                          output_dir: str | None = None) -> DataFrame:
    """Fit the model, store the daily table and coefficients, report the fit.

    Under ``output_dir`` (a fresh job folder by default) it writes the daily
    table as one document per row (``daily/``) and the coefficient table
    (``model/``), then reloads the coefficients as scoring does.
    """
    folder = output_dir or new_job_dir(spark, "pollution_model")
    days = store_table(daily_pollution_traffic(spark, data_dir, stations), "daily_pollution")
    sinks.write_collection(days.withColumn("value_air", F.col("value_air").cast("double")),
                           f"{folder}/daily")
    fitted, mse, n = model.fit_ols(model.training_features(days))
    model.save_model(spark, fitted, f"{folder}/model")
    saved = model.load_model(spark, f"{folder}/model")
    return spark.createDataFrame(
        [(saved.intercept, saved.w_weekday, saved.w_class, mse, n)],
        "intercept double, w_weekday double, w_class double, mse double, n bigint")


def score_all_training_days(spark: SparkSession, data_dir: str,
                            stations: Sequence[str] = DEFAULT_STATIONS) -> DataFrame:
    """The training days scored by their own model: label, prediction, residual."""
    examples = store_table(_examples(spark, data_dir, stations), "examples")
    fitted, _, _ = model.fit_ols(examples)
    return model.score_examples(examples, fitted).select("station", "date", "label", "prediction",
                                                         "residual")


def fit_pollution_gd(spark: SparkSession, data_dir: str,
                     stations: Sequence[str] = DEFAULT_STATIONS, iterations: int = 10,
                     step: float = 1e-7, tolerance: float = 0.001) -> DataFrame:
    """The fixed-step gradient descent without intercept used for earlier models."""
    examples = store_table(_examples(spark, data_dir, stations), "examples")
    (w1, w2), steps, mse = model.fit_gradient_descent(examples, iterations, step, tolerance)
    return spark.createDataFrame([(w1, w2, steps, mse)],
                                 "w_weekday double, w_class double, steps int, mse double")


def stored_days(spark: SparkSession, air_path: str, traffic_path: str, stations: Sequence[str] | None) -> DataFrame:
    """Daily pollution and valid traffic from stored month files, of this or the earlier line format.

    Air days that don't exist, such as 30 February, have no date and match nothing.
    """
    air = (daily.for_stations(read_air_files(spark, air_path), stations)
           .withColumn("date", try_date(F.col("year"), F.col("month"), F.col("day"))))
    traffic_days = daily.daily_traffic(daily.for_stations(read_traffic_files(spark, traffic_path), stations))
    return daily.join_daily(daily.daily_air(air), traffic_days).select(
        "station", "date", F.year("date").alias("year"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"), "value_air", "intensity")


def write_daily_documents(days: DataFrame, target: str) -> None:
    """The daily table as one document per row, its pollution total as a double."""
    sinks.write_collection(days.withColumn("value_air", F.col("value_air").cast("double")).drop("date"), target)


def train_from_files(spark: SparkSession, air_path: str, traffic_path: str, output_dir: str,
                     stations: Sequence[str] = DEFAULT_STATIONS) -> DataFrame:
    """The gradient-descent fit on stored fact files: weights, steps, mse and example count.

    Writes the daily table as documents (``daily/``) and the coefficients (``model/``) into ``output_dir``.
    """
    days = store_table(stored_days(spark, air_path, traffic_path, stations), "daily_pollution")
    write_daily_documents(days, f"{output_dir}/daily")
    examples = model.training_features(days)
    (w1, w2), steps, mse = model.fit_gradient_descent(examples)
    model.save_model(spark, LinearModel(0.0, w1, w2), f"{output_dir}/model")
    return spark.createDataFrame([(w1, w2, steps, mse, examples.count())],
                                 "w_weekday double, w_class double, steps int, mse double, n bigint")


def train_from_stored_files(spark: SparkSession, data_dir: str, stations: Sequence[str] = DEFAULT_STATIONS,
                            output_dir: str | None = None) -> DataFrame:
    """Store both fact tables in the earlier line format (two-digit years), then train from those files."""
    folder = output_dir or new_job_dir(spark, "stored_training")
    write_air_files_legacy(spark, data_dir, f"{folder}/air")
    write_traffic_files_legacy(spark, data_dir, f"{folder}/traffic")
    return train_from_files(spark, f"{folder}/air", f"{folder}/traffic", folder, stations)


def holdout_model_error(spark: SparkSession, data_dir: str, cut: str = "2024-07-01") -> DataFrame:
    """Per station, how well a model of the days before ``cut`` predicts later ones, next to guessing the mean."""
    return model.holdout_error(store_table(training_features(spark, data_dir), "examples"), cut)


def per_station_models(spark: SparkSession, data_dir: str, min_rows: int = 5, catalog_path: str | None = None) -> DataFrame:
    """One least-squares model per station with at least ``min_rows`` training days."""
    return model.fit_per_group(store_table(training_features(spark, data_dir, catalog_path), "examples"), ["station"], min_rows)


def daily_feed_traffic(messages: DataFrame, stations: Sequence[str] | None = None) -> DataFrame:
    """Valid traffic per station and day of 12-field messages."""
    readings = daily.for_stations(read_traffic_lines(messages), stations)
    return daily.daily_traffic(readings)


def default_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """The model trained on the folder's air and traffic tables for the default station."""
    return fit_pollution_model(spark, data_dir)[0]


def stored_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> LinearModel:
    """The coefficient table at ``model_path``, else the default model; only that one reads any history."""
    return default_model(spark, data_dir) if model_path is None else model.load_model(spark, model_path)


def score_traffic_saved_model(spark: SparkSession, data_dir: str,
                              stations: Sequence[str] | None = None) -> DataFrame:
    """The traffic topic's station-days scored with each model of the ``saved_models`` table."""
    days = daily_feed_traffic(read_table(spark, data_dir, "traffic_feed"), stations)
    return model.score_with_models(days, read_table(spark, data_dir, "saved_models"))


def score_traffic(spark: SparkSession, data_dir: str, stations: Sequence[str] | None = None,
                  fitted: LinearModel | None = None, model_path: str | None = None) -> DataFrame:
    """Predicted pollution for each station-day of the traffic topic.

    The model is ``fitted``, else the coefficient table at ``model_path``, else
    the one trained on the same folder's tables.
    """
    fitted = fitted or stored_model(spark, data_dir, model_path)
    days = daily_feed_traffic(read_table(spark, data_dir, "traffic_feed"), stations)
    return model.score_days(days, fitted)


def first_scored_day(spark: SparkSession, data_dir: str, n: int = 1,
                     stations: Sequence[str] | None = None,
                     fitted: LinearModel | None = None, model_path: str | None = None) -> DataFrame:
    """The first ``n`` scored station-days by date, then station."""
    return score_traffic(spark, data_dir, stations, fitted, model_path).orderBy("date", "station").limit(n)
