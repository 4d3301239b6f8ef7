"""Tables that a job writes on the way, in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from urbanair.session import new_job_dir


def table_store(spark: SparkSession, name: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a table below a new folder of job ``name`` and reads it back.

    Later steps then start from the files: they neither repeat earlier work nor
    depend on executors that may be lost.
    """
    folder = new_job_dir(spark, name)

    def store(table: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    return store
