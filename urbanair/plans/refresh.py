"""The daily pollution and traffic table, kept up to date from monthly files.

Each run looks for new, replaced and withdrawn files and prepares only those again. What it
knows lies in one folder:

    ledger/<run>              one row per file taken in: its parts as listed, its checksum, its run
    traffic/, air/            prepared rows by source file; rejected traffic lines keep their reason
    air_malformed/            air lines that can't be decoded, by source file
    traffic_days/, air_days/  sums of each file per station and date
    catalog/<version>         the sensor catalog
    daily/<run>               the daily table

A file whose parts have the same names, sizes and times as before isn't read. Others are read and
compared by a checksum of their lines, in which order doesn't count but repeats do. A changed file's
partition is overwritten, the others stay as they are. Stored rows carry the number of the run
that wrote them and count only while the ledger names that run. So a run that breaks off changes
nothing, and the next one repeats its files. One job at a time updates a folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanair.operators import daily
from urbanair.plans.air import prepared_air
from urbanair.plans.geo import sensor_catalog
from urbanair.plans.traffic import classified_traffic
from urbanair.sources import air as air_source
from urbanair.sources import traffic as traffic_source
from urbanair.streaming.versions import complete_folders

DAY_SCHEMAS = {"traffic_days": "station string, date date, intensity bigint, run long, file string",
               "air_days": "station string, date date, value_air decimal(19,4), run long, file string"}
LEDGER_SCHEMA = "source string, file string, listed string, checksum string, lookups string, run long"


@dataclass(frozen=True)
class MonthlyFiles:
    """A folder of monthly files, and how to read the raw lines of some of them, given their names."""

    folder: str
    read: Callable[[SparkSession, list[str]], DataFrame]


def traffic_files(folder: str) -> MonthlyFiles:
    """Raw traffic files in the format of ``read_raw_traffic_csv``."""
    return MonthlyFiles(folder, lambda spark, names: traffic_source.read_raw_traffic_csv(spark, [f"{folder}/{n}" for n in names]))


def air_files(folder: str) -> MonthlyFiles:
    """Fixed-width air files in the format of ``read_air_text``."""
    return MonthlyFiles(folder, lambda spark, names: air_source.read_air_text(spark, [f"{folder}/{n}" for n in names]))


def stored_files(folder: str) -> MonthlyFiles:
    """A Parquet table of raw lines that is partitioned by ``file``."""
    return MonthlyFiles(folder, lambda spark, names: spark.read.parquet(folder).where(F.col("file").isin(names)))


def list_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Names, sizes and times of the parts of each monthly file, as one text per file. Reads no content."""
    parts = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
             .select("path", "length", "modificationTime"))
    name = F.element_at(F.split("path", "/"), -1)
    month = F.regexp_extract("path", "/file=([^/]+)/", 1)
    listed = F.sha2(F.array_join(F.array_sort(F.collect_list(F.concat_ws(" ", name, "length", "modificationTime"))), "\n"), 256)
    return dict(parts.groupBy(F.when(month != "", month).otherwise(name).alias("file")).agg(listed).collect())


def _checksum(rows: DataFrame):
    """An aggregate that is equal for tables with the same rows, whatever their order."""
    columns = [c for c in sorted(rows.columns) if c != "file"]
    sums = [F.sum(F.xxhash64(*columns, F.lit(seed)).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    return F.concat_ws(" ", F.count(F.lit(1)), *sums)


def _lookups(*tables: DataFrame) -> str:
    return " ".join(table.agg(_checksum(table)).first()[0] for table in tables)


class _Ledger:
    """What was known before this run, and what the run finds."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        runs = complete_folders(spark, f"{folder}/ledger")
        self.run = 1 + (int(runs[-1]) if runs else 0)
        known = spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/ledger/{runs[-1]}").collect() if runs else []
        self.known = {(row["source"], row["file"]): row.asDict() for row in known}
        self.found: list[dict] = []

    def changed(self, source: str, files: MonthlyFiles, lookups: str) -> list[str]:
        """Names of the files whose lines, or the tables they are looked up in, differ from the last run's."""
        listed = list_files(self.spark, files.folder)
        before = {name: self.known.get((source, name), {}) for name in listed}
        touched = [name for name in listed if before[name].get("listed") != listed[name]]
        checksums = {}
        if touched:
            raw = files.read(self.spark, touched)
            checksums = dict(raw.groupBy("file").agg(_checksum(raw)).collect())
        changed = []
        for name in listed:
            row = {"source": source, "file": name, "listed": listed[name], "lookups": lookups,
                   "checksum": checksums.get(name) if name in touched else before[name]["checksum"]}
            same = before[name] and all(row[key] == before[name][key] for key in ("checksum", "lookups"))
            self.found.append(row | {"run": before[name]["run"] if same else self.run})
            if not same:
                changed.append(name)
        return changed

    def write(self, rows: DataFrame, table: str) -> None:
        """Replace the partitions of ``table`` that belong to the files in ``rows``."""
        (rows.withColumn("run", F.lit(self.run).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file").parquet(f"{self.folder}/{table}"))

    def commit(self) -> None:
        number = f"{self.run:09d}"
        rows = self.spark.createDataFrame([[row[c.split()[0]] for c in LEDGER_SCHEMA.split(", ")] for row in self.found], LEDGER_SCHEMA)
        rows.coalesce(1).write.parquet(f"{self.folder}/ledger/{number}")


def read_current(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Rows of one of the tables by source file that belong to the files as last taken in."""
    run = complete_folders(spark, f"{folder}/ledger")[-1]
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/ledger/{run}").where(F.col("source") == table.split("_")[0])
    reader = spark.read.schema(DAY_SCHEMAS[table]) if table in DAY_SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{table}").join(ledger.select("file", "run"), ["file", "run"], "left_semi").drop("run")


def _stored_catalog(spark: SparkSession, folder: str, version: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The sensor catalog of this version of its inputs, made once."""
    name = version.replace(" ", "_")
    if name not in complete_folders(spark, f"{folder}/catalog"):
        build().write.mode("overwrite").parquet(f"{folder}/catalog/{name}")
    return spark.read.parquet(f"{folder}/catalog/{name}")


def refresh_daily_table(spark: SparkSession, folder: str, traffic: MonthlyFiles, air: MonthlyFiles, sensor_points: DataFrame,
                        air_stations: DataFrame, gazetteer: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Take in new, changed and withdrawn files; give ``station, date, value_air, intensity`` of all files.

    A reading counts on its own date, whatever file it comes in. If a lookup table changed, the files that
    depend on it are prepared again.
    """
    ledger = _Ledger(spark, folder)
    places = _lookups(sensor_points, air_stations, gazetteer)
    if names := ledger.changed("traffic", traffic, places):
        catalog = _stored_catalog(spark, folder, places, lambda: sensor_catalog(sensor_points, air_stations, gazetteer))
        ledger.write(classified_traffic(traffic.read(spark, names), catalog), "traffic")
        rows = spark.read.parquet(f"{folder}/traffic").where(F.col("file").isin(names) & F.col("reason").isNull())
        ledger.write(daily.valid_traffic(rows).groupBy("file", "station", "date")
                     .agg(F.sum("intensity").cast("bigint").alias("intensity")), "traffic_days")
    if names := ledger.changed("air", air, _lookups(air_stations, pollutants)):
        raw = air.read(spark, names)
        ledger.write(prepared_air(raw, air_stations, pollutants), "air")
        ledger.write(air_source.malformed_air_lines(raw), "air_malformed")
        rows = spark.read.parquet(f"{folder}/air").where(F.col("file").isin(names) & (F.col("run") == ledger.run))
        ledger.write(rows.groupBy("file", "station", "date").agg(F.sum("value").alias("value_air")), "air_days")
    ledger.commit()
    sums = [read_current(spark, folder, table).groupBy("station", "date").agg(F.sum(column).cast(kind).alias(column))
            for table, column, kind in (("air_days", "value_air", "decimal(19,4)"), ("traffic_days", "intensity", "bigint"))]
    target = f"{folder}/daily/{ledger.run:09d}"
    daily.join_daily(*sums).select("station", "date", "value_air", "intensity").write.parquet(target)
    return spark.read.parquet(target)
