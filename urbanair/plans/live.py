"""Live jobs run over a stored topic until it is drained, then read back.

Each function replays ``<data_dir>/<topic>.parquet`` through the streaming job
with an ``availableNow`` trigger, so it processes everything present and
stops, and returns the sink's content. ``work_dir`` holds the checkpoint and
the sink; by default it is a fresh folder below ``spark.checkpoint.dir``.
Passing the same ``work_dir`` again resumes from the last committed batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from urbanair.operators import text
from urbanair.operators.model import LinearModel
from urbanair.plans.traffic import daily_traffic
from urbanair.plans.training import stored_model
from urbanair.session import new_job_dir
from urbanair.sources.tables import read_table
from urbanair.streaming import jobs
from urbanair.streaming.sources import MESSAGE_SCHEMA, read_stored_feed
from urbanair.streaming.upsert import read_upserted
from urbanair.streaming.versions import ServedTable

DRAIN = {"availableNow": True}
SCORE_COLUMNS = ("station", "date", "intensity", "weekday", "intensity_class", "value_air")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def archive_text_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Archive every text message, unchanged, in files partitioned by ingest date."""
    work = work_dir or new_job_dir(spark, "text_archive")
    _run(jobs.start_archive(read_stored_feed(spark, data_dir, "text_feed"), f"{work}/archive",
                           f"{work}/checkpoint", DRAIN))
    archived = StructType(MESSAGE_SCHEMA.fields + [StructField("ingest_date", DateType())])
    return (spark.read.schema(archived).parquet(f"{work}/archive")
            .select("offset", "partition", "ts", "key", "value", "ingest_date"))


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """The serving view of running word counts: ``word, count``."""
    return (read_upserted(spark, table, ["token"])
            .groupBy("word").agg(F.sum("count").alias("count")))


def running_word_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running folded word counts over the text topic, served from an upsert table."""
    work = work_dir or new_job_dir(spark, "word_counts")
    _run(jobs.start_running_word_counts(read_stored_feed(spark, data_dir, "text_feed"),
                                        f"{work}/table", f"{work}/checkpoint", DRAIN))
    return read_word_counts(spark, f"{work}/table")


def serve_word_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      cutoff: str = "2025-03-01") -> DataFrame:
    """Word counts recounted from the archive before ``cutoff``, plus live counts from that date on.

    Every message is archived first. The serving table stores one row per word with both
    parts and their sum; each ``cutoff`` has a table of its own, and all share the archive.
    """
    work = work_dir or new_job_dir(spark, "served_word_counts")
    first_live_day = F.to_date(F.lit(cutoff))
    archived = archive_text_stream(spark, data_dir, work).where(F.col("ingest_date") < first_live_day)
    table = ServedTable(f"{work}/served_from_{cutoff}/table", ["word"], ["batch_count", "live_count"], {"count": "batch_count + live_count"})
    table.merge(text.word_counts(archived).withColumnRenamed("count", "batch_count"))
    messages = read_stored_feed(spark, data_dir, "text_feed").where(F.to_date("ts") >= first_live_day)
    _run(jobs.start_live_word_counts(messages, table, f"{work}/served_from_{cutoff}/checkpoint", DRAIN))
    table.finish(spark)
    return table.read(spark).select("word", "batch_count", "live_count", "count")


def batch_word_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Word counts of each micro-batch of the text topic: ``batch_id, word, count``."""
    work = work_dir or new_job_dir(spark, "batch_word_counts")
    _run(jobs.start_batch_word_counts(read_stored_feed(spark, data_dir, "text_feed"),
                                      f"{work}/counts", f"{work}/checkpoint", DRAIN))
    return spark.read.parquet(f"{work}/counts").select("batch_id", "word", "count")


def stream_daily_traffic(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         stations: Sequence[str] | None = None) -> DataFrame:
    """Running valid traffic totals per station and reading day from the traffic topic."""
    work = work_dir or new_job_dir(spark, "daily_traffic_stream")
    _run(jobs.start_daily_traffic(read_stored_feed(spark, data_dir, "traffic_feed"),
                                  f"{work}/table", f"{work}/checkpoint", stations, None, DRAIN))
    return read_upserted(spark, f"{work}/table", ["station", "date"])


def refresh_daily_traffic(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The monthly files' daily traffic totals, brought up to date with the readings of the topic.

    The files are summed when the stored table is first made; later runs with the same
    ``work_dir`` only take in new messages, each on its own reading date however late it is.
    """
    work = work_dir or new_job_dir(spark, "refreshed_daily_traffic")
    values = ["file_intensity", "file_readings", "live_intensity", "live_readings"]
    table = ServedTable(f"{work}/table", ["station", "date"], values,
                        {"intensity": "file_intensity + live_intensity", "readings": "file_readings + live_readings"})
    if not table.exists(spark):
        table.merge(daily_traffic(spark, data_dir).withColumnsRenamed({"intensity": "file_intensity", "readings": "file_readings"}))
    _run(jobs.start_daily_refresh(read_stored_feed(spark, data_dir, "traffic_feed"), table, f"{work}/checkpoint", DRAIN))
    table.finish(spark)
    return table.read(spark).select("station", "date", "intensity", "readings")


def score_traffic_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         stations: Sequence[str] | None = None, fitted: LinearModel | None = None,
                         watermark_days: int | None = None, model_path: str | None = None) -> DataFrame:
    """Score the traffic topic live: daily totals and predicted pollution, upserted.

    Malformed messages go to ``rejects/`` beside the scores and never stop the
    stream. The model is ``fitted``, else the coefficient table at ``model_path``,
    else the one trained on the folder's tables.
    """
    fitted = fitted or stored_model(spark, data_dir, model_path)
    work = work_dir or new_job_dir(spark, "score_stream")
    messages = read_stored_feed(spark, data_dir, "traffic_feed")
    scores = jobs.start_scoring(messages, fitted, f"{work}/table", f"{work}/checkpoint",
                                stations, watermark_days, DRAIN)
    rejects = jobs.start_rejects(messages, f"{work}/rejects", f"{work}/rejects_checkpoint", DRAIN)
    _run(scores)
    _run(rejects)
    return read_upserted(spark, f"{work}/table", ["station", "date"]).select(*SCORE_COLUMNS)


def score_traffic_stream_watermarked(spark: SparkSession, data_dir: str,
                                     work_dir: str | None = None, watermark_days: int = 7,
                                     stations: Sequence[str] | None = None,
                                     fitted: LinearModel | None = None,
                                     model_path: str | None = None) -> DataFrame:
    """Live scoring that drops state (and later readings) older than ``watermark_days``."""
    return score_traffic_stream(spark, data_dir, work_dir, stations, fitted, watermark_days, model_path)


def score_traffic_stream_saved_model(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                     stations: Sequence[str] | None = None) -> DataFrame:
    """Score the traffic topic live with each model of the ``saved_models`` table; nothing is trained.

    Malformed messages go to ``rejects/`` beside the scores.
    """
    work = work_dir or new_job_dir(spark, "saved_model_stream")
    messages = read_stored_feed(spark, data_dir, "traffic_feed")
    scores = jobs.start_model_scoring(messages, read_table(spark, data_dir, "saved_models"), f"{work}/table",
                                      f"{work}/checkpoint", stations, DRAIN)
    rejects = jobs.start_rejects(messages, f"{work}/rejects", f"{work}/rejects_checkpoint", DRAIN)
    _run(scores)
    _run(rejects)
    return read_upserted(spark, f"{work}/table", ["model_id", "station", "date"]).select("model_id", *SCORE_COLUMNS)


def traffic_feed_rejects(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Score the traffic topic with the stored models, and read back the malformed messages put aside beside the scores."""
    work = work_dir or new_job_dir(spark, "saved_model_stream")
    score_traffic_stream_saved_model(spark, data_dir, work)
    return spark.read.schema("offset long, value string, reason string").parquet(f"{work}/rejects")


def preview_traffic_feed(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         n: int = 10) -> DataFrame:
    """Print the first ``n`` traffic messages of each batch; return what was shown."""
    work = work_dir or new_job_dir(spark, "preview")
    _run(jobs.start_preview(read_stored_feed(spark, data_dir, "traffic_feed"), n,
                            f"{work}/preview", f"{work}/checkpoint", DRAIN))
    return spark.read.parquet(f"{work}/preview").select("batch_id", "offset", "partition", "ts", "value")
