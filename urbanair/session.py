"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew-join
# splitting, runtime broadcast), UTC wall clock, and ANSI casts.
SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "urbanair") -> SparkSession:
    """Return a session with the settings the jobs are written against."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, stream state and job outputs that must survive the loss of an
    executor live below it. A job never falls back to a machine-local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/urbanair/{name}/{uuid.uuid4().hex}"


def store_table(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to a fresh job folder and read it back.

    Later steps start from the files: they don't repeat earlier work, don't depend
    on executors that may be lost, and always reflect the inputs of their own run.
    """
    path = new_job_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
