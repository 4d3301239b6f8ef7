"""Jobs over the fixed-width monthly air files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanair.operators import air, daily, render
from urbanair.session import new_job_dir, store_table
from urbanair.sources import catalogs, sinks
from urbanair.sources import air as air_source
from urbanair.sources.tables import read_table

PREPARED_COLUMNS = ("product", "road", "station", "measurement", "type", "time_format", "year",
                    "month", "day", "date", "value")
LEGACY_COLUMNS = ("product", "road", "station", "measurement", "type", "time_format", "year",
                  "month", "day", "value")


def read_raw_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed prefix of every monthly air line, repeated lines kept."""
    return air_source.read_raw_air(read_table(spark, data_dir, "air_raw"))


def malformed_air_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be decoded, raw, with the reason (``length`` or ``prefix``)."""
    return air_source.malformed_air_lines(read_table(spark, data_dir, "air_raw"))


def unpivot_air_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day cell of every well-formed line whose day exists, valid or not."""
    lines = air_source.well_formed_air(read_table(spark, data_dir, "air_raw"))
    return air.unpivot_air_days(lines).select("station", "measurement", "year", "month", "day",
                                             "date", "value", "flag", "file")


def air_validity_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of valid cells per station, pollutant and month, to spot failing analysers."""
    return (unpivot_air_days(spark, data_dir)
            .groupBy("station", "measurement", "year", "month")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count_if(F.col("flag") == air.VALID_FLAG).alias("valid"))
            .withColumn("share", F.col("valid") / F.col("days")))


def prepared_air(air_raw: DataFrame, air_stations: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Valid daily values of real days, named; keeps the source ``file``."""
    return air.valid_air_rows(air_source.well_formed_air(air_raw), air_stations, pollutants)


def load_prepared_air(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_air(read_table(spark, data_dir, "air_raw"),
                        read_table(spark, data_dir, "air_stations"),
                        read_table(spark, data_dir, "pollutants"))


def prepare_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid daily value, named by station road and pollutant; files go to a fresh job folder."""
    return prepare_air_job(spark, data_dir, new_job_dir(spark, "air"))


def load_legacy_air(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = air_source.well_formed_air(read_table(spark, data_dir, "air_raw"))
    return air.legacy_air_rows(lines, read_table(spark, data_dir, "air_stations"),
                               read_table(spark, data_dir, "pollutants"))


def prepare_air_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoding of earlier stored files: valid cells renumbered as days, values truncated."""
    return load_legacy_air(spark, data_dir).select(*LEGACY_COLUMNS)


def station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One road, city and note per station code."""
    return catalogs.station_names(read_table(spark, data_dir, "air_stations"))


def pollutant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name (and its unit) per pollutant code."""
    return catalogs.pollutant_names(read_table(spark, data_dir, "pollutants"))


# Station whose road is searched when no road is given.
DEFAULT_ROAD_STATION = "28079004"


def stations_on_road(spark: SparkSession, data_dir: str, road: str | None = None) -> DataFrame:
    """Distinct stations with prepared air rows whose road is exactly ``road``.

    Without ``road``, the road of station 28079004 is used.
    """
    rows = load_prepared_air(spark, data_dir)
    if road is not None:
        return rows.where(F.col("road") == road).select("station").distinct()
    wanted = (catalogs.station_names(read_table(spark, data_dir, "air_stations"))
              .where(F.col("station") == DEFAULT_ROAD_STATION).select("road"))
    return rows.join(wanted, "road", "left_semi").select("station").distinct()


def daily_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air value per station and day, all pollutants added, and the cell count."""
    return daily.daily_air(load_prepared_air(spark, data_dir))


def daily_air_by_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air value per station, pollutant and day."""
    return daily.daily_air(load_prepared_air(spark, data_dir), by_pollutant=True)


def fill_air_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """A value for every day between the first and last measured one of each station and pollutant.

    Days without a valid value lie on the straight line between the measured days around them; ``gap`` is
    the number of days missing in a row, 0 on measured days.
    """
    measured = (load_prepared_air(spark, data_dir).groupBy("station", "measurement", "date")
                .agg(F.avg(F.col("value").cast("double")).alias("value")))
    by_date = Window.partitionBy("station", "measurement").orderBy("date")
    spans = measured.withColumns({"next_value": F.lead("value").over(by_date),
                                  "days": F.coalesce(F.date_diff(F.lead("date").over(by_date), "date"), F.lit(1))})
    step = F.col("step")
    return (spans.withColumn("step", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
            .select("station", "measurement", F.date_add("date", step).alias("date"),
                    F.when(step == 0, F.col("value"))
                    .otherwise(F.col("value") + (F.col("next_value") - F.col("value")) * step / F.col("days")).alias("value"),
                    F.when(step == 0, 0).otherwise(F.col("days") - 1).alias("gap")))


def write_air_files(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                    legacy: bool = False) -> DataFrame:
    """Write air rows as 10-field pipe lines, one set per source month; read them back."""
    rows = load_legacy_air(spark, data_dir) if legacy else load_prepared_air(spark, data_dir)
    folder = output_dir or new_job_dir(spark, "air_files")
    sinks.write_lines(rows.select("file", render.air_line(legacy).alias("line")), folder)
    return sinks.read_lines(spark, folder)


def write_air_files_legacy(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """The same files in the format of earlier stored files."""
    return write_air_files(spark, data_dir, output_dir, legacy=True)


def prepare_air_job(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """The full preparation: valid daily values, also as month files in ``air/``, and ``malformed/`` lines."""
    rows = store_table(load_prepared_air(spark, data_dir), "prepared_air")
    sinks.write_lines(rows.select("file", render.air_line().alias("line")), f"{output_dir}/air")
    malformed = air_source.malformed_air_lines(read_table(spark, data_dir, "air_raw"))
    malformed.write.mode("errorifexists").parquet(f"{output_dir}/malformed")
    return rows.select(*PREPARED_COLUMNS)
