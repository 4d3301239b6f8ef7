"""Station models that are updated month by month from stored sums, without reading earlier days again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanair.operators import model
from urbanair.plans.training import training_features
from urbanair.session import new_job_dir, store_table
from urbanair.streaming.versions import complete_folders

RESULT_COLUMNS = ("station", "month", "train_days", "intercept", "w_weekday", "w_class", "days", "mse")


def _latest(spark: SparkSession, folder: str) -> str | None:
    runs = complete_folders(spark, f"{folder}/sums")
    return runs[-1] if runs else None


def read_models(spark: SparkSession, folder: str) -> DataFrame:
    """The newest model of each station: ``station, intercept, w_weekday, w_class, n, mean_label``."""
    return spark.read.parquet(f"{folder}/models/{_latest(spark, folder)}")


def update_models(spark: SparkSession, examples: DataFrame, folder: str) -> DataFrame:
    """Add new days to the models stored in ``folder``, and say how well each month was predicted before it counted.

    ``examples`` are the days since the last update, of one or more whole months. Each station's model rests
    on a row of sums, to which the new months are added in turn. Gives one row per station and new month with
    earlier days: the model of all days before it, their number, and the mean squared error on the month's own
    days. The new sums (``sums/``) and models (``models/``) are stored as the next version. A run that breaks off
    leaves the last version as it is. One job at a time updates a folder.
    """
    examples = store_table(examples.withColumn("month", F.trunc("date", "month")), "new_examples")
    latest = _latest(spark, folder)
    sums = model.example_sums(examples, ["station", "month"])
    if latest is not None:  # earlier days come before every month
        sums = sums.unionByName(spark.read.parquet(f"{folder}/sums/{latest}").withColumn("month", F.lit(None).cast("date")))
    sums = store_table(sums, "monthly_sums")
    total = sums.groupBy("station").agg(*[F.sum(name).alias(name) for name in model.SUMS])
    version = f"{1 + int(latest or 0):09d}"
    model.solve_sums(total, ["station"]).write.mode("overwrite").parquet(f"{folder}/models/{version}")
    total.write.mode("overwrite").parquet(f"{folder}/sums/{version}")

    before = Window.partitionBy("station").orderBy(F.asc_nulls_first("month")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = sums.select("station", "month", *[F.sum(name).over(before).alias(name) for name in model.SUMS])
    fitted = model.solve_sums(earlier.where("month IS NOT NULL AND n > 0"), ["station", "month"])
    predicted = F.col("intercept") + F.col("w_weekday") * F.col("weekday") + F.col("w_class") * F.col("intensity_class")
    months = examples.join(fitted, ["station", "month"]).groupBy("station", "month", "intercept", "w_weekday", "w_class", F.col("n").alias("train_days"))
    return months.agg(F.count(F.lit(1)).alias("days"), F.avg(F.pow(F.col("label") - predicted, 2)).alias("mse")).select(*RESULT_COLUMNS)


def update_station_models(spark: SparkSession, data_dir: str, folder: str | None = None, catalog_path: str | None = None) -> DataFrame:
    """Every month of the tables as an update of the models before it; ``folder`` keeps the newest models."""
    return update_models(spark, training_features(spark, data_dir, catalog_path), folder or new_job_dir(spark, "station_models"))
