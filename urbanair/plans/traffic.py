"""Jobs over the raw monthly traffic files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from urbanair.functions import to_type
from urbanair.operators import daily, lookup, render
from urbanair.plans.geo import load_sensor_catalog
from urbanair.session import new_job_dir, store_table
from urbanair.sources import catalogs, sinks, traffic
from urbanair.sources.tables import read_table

PREPARED_COLUMNS = ("identif", "ts", "date", "year", "month", "day", "intensity", "occupation",
                    "load", "type", "velocity", "error", "integration", "station", "file")

REJECTS_SCHEMA = "identif string, ts string, file string, reason string"

# Readings that one task sums up.
READINGS_PER_TASK = 500_000


def sensor_catalog_of(spark: SparkSession, data_dir: str, catalog_path: str | None = None) -> DataFrame:
    """The stored catalog at ``catalog_path`` (from ``build_sensor_catalog``), else a fresh one."""
    if catalog_path is not None:
        return catalogs.read_sensor_catalog(spark, catalog_path)
    return load_sensor_catalog(spark, data_dir)


def read_raw_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line as a typed row, nothing dropped, with its source file."""
    return traffic.read_raw_traffic(read_table(spark, data_dir, "traffic_raw"))


def traffic_rejects(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Prepare the traffic files (see ``prepare_traffic_job``) and read back the lines that could not become readings."""
    folder = output_dir or new_job_dir(spark, "traffic")
    prepare_traffic_job(spark, data_dir, folder)
    return spark.read.schema(REJECTS_SCHEMA).parquet(f"{folder}/rejects")


def classified_traffic(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every raw line once: prepared columns, and for rejected lines the ``reason`` and the raw id and time."""
    rows = lookup.assign_station(traffic.classify_raw_traffic(raw), catalog)
    return rows.withColumns({"date": F.to_date("ts"), "year": F.year("ts"), "month": F.month("ts"), "day": F.dayofmonth("ts")}).select(
        *PREPARED_COLUMNS, "reason", *[F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in ("identif_raw", "ts_text")])


def prepared_traffic(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accepted raw rows with date parts and the station of their sensor."""
    accepted = traffic.accepted_traffic(raw)
    return lookup.assign_station(accepted, catalog).select(*PREPARED_COLUMNS)


def prepared_readings(spark: SparkSession, data_dir: str, catalog_path: str | None = None) -> DataFrame:
    """Typed readings with a date and their sensor's air station."""
    return prepared_traffic(read_table(spark, data_dir, "traffic_raw"),
                            sensor_catalog_of(spark, data_dir, catalog_path))


def assign_station(spark: SparkSession, data_dir: str, catalog_path: str | None = None) -> DataFrame:
    """Station and deciding pass for every distinct cleaned traffic identifier."""
    ids = (traffic.read_raw_traffic(read_table(spark, data_dir, "traffic_raw"))
           .where(F.col("identif") != "").select("identif").distinct())
    return (lookup.assign_station(ids, sensor_catalog_of(spark, data_dir, catalog_path), with_pass=True)
            .select("identif", "station", F.col("pass").cast("int").alias("pass")))


def unmatched_traffic_ids(spark: SparkSession, data_dir: str, catalog_path: str | None = None) -> DataFrame:
    """Identifiers of accepted readings that match no catalog sensor, with counts.

    Readings are counted per identifier before the lookup, so a busy sensor is one row in it.
    """
    counts = (traffic.accepted_traffic(read_table(spark, data_dir, "traffic_raw")).groupBy("identif")
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.count_if(F.col("error") == daily.VALID_ERROR).alias("valid")))
    return (lookup.assign_station(counts, sensor_catalog_of(spark, data_dir, catalog_path))
            .where(F.col("station").isNull()).select("identif", "readings", "valid"))


def traffic_quality_by_file(spark: SparkSession, data_dir: str, catalog_path: str | None = None) -> DataFrame:
    """Per source file: lines, rejected, accepted, faulty, unmatched and late counts."""
    raw = read_table(spark, data_dir, "traffic_raw")
    catalog = sensor_catalog_of(spark, data_dir, catalog_path)
    rows = lookup.assign_station(traffic.classify_raw_traffic(raw), catalog)
    ok = F.col("reason").isNull()
    file_month, file_year = _file_month()
    late = (F.month("ts") != file_month) | (F.year("ts") != file_year)
    return (rows.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(ok).alias("accepted"),
        F.count_if(ok & ~F.col("error").eqNullSafe(daily.VALID_ERROR)).alias("faulty"),
        F.count_if(ok & F.col("station").isNull()).alias("unmatched"),
        F.count_if(ok & F.coalesce(late, F.lit(False))).alias("late")))


def daily_traffic(spark: SparkSession, data_dir: str, catalog_path: str | None = None) -> DataFrame:
    """Valid traffic intensity and reading count per station and day."""
    return daily.daily_traffic(prepared_readings(spark, data_dir, catalog_path))


def summed_readings(spark: SparkSession, data_dir: str, keys: list[Column | str], *sums: Column) -> DataFrame:
    """``sums`` of the accepted readings without a fault by ``keys``, ``identif`` among them; no station yet.

    A busy sensor has many readings but few sums. So readings are dealt to the tasks by all keys and only
    their sums by ``identif``, as the station lookup needs them. The number of tasks follows the number of
    lines, which keeps each task's memory the same for tables of any size. It isn't below the session's
    own number of partitions, or the lookup would deal the sums once more.
    """
    raw = read_table(spark, data_dir, "traffic_raw")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), raw.count() // READINGS_PER_TASK)
    readings = traffic.accepted_traffic(raw).where(F.col("error") == daily.VALID_ERROR)
    rows = readings.select(*keys, "intensity")
    names = [c for c in rows.columns if c != "intensity"]
    return rows.repartition(tasks, *names).groupBy(*names).agg(*sums).repartition(tasks, "identif")


def daily_traffic_level(spark: SparkSession, data_dir: str, catalog_path: str | None = None) -> DataFrame:
    """Per station and day, the traffic of its readings relative to what is usual for the same sensors and hours.

    A level of 1 is a usual day, also if only some sensors reported. Identifiers are taken as they are
    written. Readings are first summed per hour, so the usual values and stations meet far fewer rows.
    """
    hours = summed_readings(spark, data_dir, ["identif", "date", F.hour("ts").alias("hour")],
                            F.count(F.lit(1)).alias("readings"), F.sum("intensity").alias("intensity"))
    same_hour = Window.partitionBy("identif", "hour")
    usual = F.sum("intensity").over(same_hour) / F.sum("readings").over(same_hour)
    placed = lookup.assign_station(hours.withColumn("usual", usual), sensor_catalog_of(spark, data_dir, catalog_path))
    return placed.where(F.col("station").isNotNull()).groupBy("station", "date").agg(
        F.sum("readings").alias("readings"),
        F.try_divide(F.sum("intensity"), F.sum(F.col("readings") * F.col("usual"))).alias("level"))


def traffic_lines(spark: SparkSession, data_dir: str, legacy: bool = False) -> DataFrame:
    """``file, line``: each prepared reading as a 12-field pipe line."""
    return prepared_readings(spark, data_dir).select("file", render.traffic_line(legacy).alias("line"))


def write_traffic_files(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        legacy: bool = False) -> DataFrame:
    """Write prepared readings as pipe files, one set per source month; read them back."""
    folder = output_dir or new_job_dir(spark, "traffic_files")
    sinks.write_lines(traffic_lines(spark, data_dir, legacy), folder)
    return sinks.read_lines(spark, folder)


def write_traffic_files_legacy(spark: SparkSession, data_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """The same files in the format of earlier stored files (two-digit year, ``None`` station)."""
    return write_traffic_files(spark, data_dir, output_dir, legacy=True)


def prepare_traffic_job(spark: SparkSession, data_dir: str, output_dir: str,
                        catalog_path: str | None = None) -> DataFrame:
    """The full preparation: typed readings, also as month files, and rejects beside them.

    Writes ``readings/`` (pipe lines per source month), ``rejects/`` and ``counts/`` (lines and rejected,
    both Parquet) under ``output_dir``. Every raw line is parsed once and is in exactly one of the first two;
    the counts are taken on the way.
    """
    counts = Observation("traffic lines")
    lines = classified_traffic(read_table(spark, data_dir, "traffic_raw"), sensor_catalog_of(spark, data_dir, catalog_path))
    lines = store_table(lines.observe(counts, F.count(F.lit(1)).alias("lines"), F.count("reason").alias("rejected")), "prepared_traffic")
    readings = lines.where(F.col("reason").isNull()).select(*PREPARED_COLUMNS)
    sinks.write_lines(readings.select("file", render.traffic_line().alias("line")), f"{output_dir}/readings")
    rejects = lines.where(F.col("reason").isNotNull())
    (rejects.select(F.col("identif_raw").alias("identif"), F.col("ts_text").alias("ts"), "file", "reason")
     .write.mode("errorifexists").parquet(f"{output_dir}/rejects"))
    spark.createDataFrame([(counts.get["lines"], counts.get["rejected"])], "lines long, rejected long").write.parquet(f"{output_dir}/counts")
    return readings


def prepare_traffic(spark: SparkSession, data_dir: str, catalog_path: str | None = None) -> DataFrame:
    """Typed readings with a date and their sensor's air station; files and rejects go to a fresh job folder."""
    return prepare_traffic_job(spark, data_dir, new_job_dir(spark, "traffic"), catalog_path)


def _file_month(file_col: str = "file"):
    """(month, year) named by a monthly file ``MM-YYYY.csv``; null when it names none."""
    pattern = r"^([0-9]{2})-([0-9]{4})"
    return (to_type(F.regexp_extract(file_col, pattern, 1), "int"),
            to_type(F.regexp_extract(file_col, pattern, 2), "int"))


def late_traffic_rows(spark: SparkSession, data_dir: str, catalog_path: str | None = None) -> DataFrame:
    """Prepared readings stored in a monthly file other than their reading month.

    Lists each such reading with its file's month and year, so it can be moved
    to the file of its own month; counted per file in ``traffic_quality_by_file``.
    """
    file_month, file_year = _file_month()
    return (prepared_readings(spark, data_dir, catalog_path)
            .select("file", file_year.alias("file_year"), file_month.alias("file_month"), "identif", "ts",
                    "date", "station")
            .where((F.month("date") != F.col("file_month")) | (F.year("date") != F.col("file_year"))))


def station_coverage_by_day(spark: SparkSession, data_dir: str,
                            catalog_path: str | None = None) -> DataFrame:
    """Per station and day with valid traffic: how many identifiers reported, of its catalog sensors.

    ``reporting`` counts distinct identifiers with a valid reading that day,
    ``sensors`` the distinct catalog sensor ids assigned to the station, and
    ``share`` their ratio; a low share flags a day total built from few sensors.
    """
    catalog = sensor_catalog_of(spark, data_dir, catalog_path)
    sensors = (catalog.where(F.col("station").isNotNull()).groupBy("station")
               .agg(F.count_distinct("id").alias("sensors")))
    days = summed_readings(spark, data_dir, ["identif", "date"], F.count(F.lit(1)).alias("readings"))
    reporting = (lookup.assign_station(days, catalog).where(F.col("station").isNotNull())
                 .groupBy("station", "date").agg(F.count("identif").alias("reporting")))
    return (reporting.join(sensors, "station", "left")
            .select("station", "date", "reporting",
                    F.coalesce("sensors", F.lit(0)).cast("bigint").alias("sensors"),
                    (F.col("reporting") / F.col("sensors")).alias("share")))
