"""Live jobs that subscribe to a topic and run until they are stopped.

    python -m urbanair.streaming.service JOB WORK_DIR --option subscribe=traffic \\
        --option kafka.bootstrap.servers=broker:9092 [--models PATH] [--format kafka] [--path FOLDER]

``WORK_DIR`` is a shared folder that holds the checkpoint and the results. Started again with the same folder,
a job goes on where it ended.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from urbanair.streaming import jobs
from urbanair.streaming.archive import MergedArchive, start_merged_archive
from urbanair.streaming.final import start_final_predictions
from urbanair.streaming.sources import read_messages

# Jobs that need a table of stored models, and those that don't.
SCORING_JOBS = ("score_traffic", "final_predictions")
PLAIN_JOBS = ("archive", "merged_archive", "word_counts", "daily_traffic", "traffic_rejects")


def start_job(job: str, messages: DataFrame, work_dir: str, models: DataFrame | None = None,
              trigger: dict | None = None) -> list[StreamingQuery]:
    """Start a live job on a message stream; scoring jobs also put aside malformed messages in ``rejects/``.

    Results go to ``results/`` in ``work_dir``: files for archives, rejects and final predictions, else an upsert table.
    ``merged_archive`` also merges its files as it goes; read it with ``MergedArchive``.
    """
    results, checkpoint = f"{work_dir}/results", f"{work_dir}/checkpoint"
    if job in SCORING_JOBS:
        if models is None:
            raise ValueError(f"{job} needs a table of models")
        rejects = jobs.start_rejects(messages, f"{work_dir}/rejects", f"{work_dir}/rejects_checkpoint", trigger)
        start = jobs.start_model_scoring if job == "score_traffic" else start_final_predictions
        return [start(messages, models, results, checkpoint, trigger=trigger), rejects]
    if job not in PLAIN_JOBS:
        raise ValueError(f"unknown job {job!r}; there are {', '.join(SCORING_JOBS + PLAIN_JOBS)}")
    if job == "merged_archive":
        return [start_merged_archive(messages, MergedArchive(results), trigger=trigger)]
    start = {"archive": jobs.start_archive, "word_counts": jobs.start_running_word_counts, "daily_traffic": jobs.start_daily_traffic,
             "traffic_rejects": jobs.start_rejects}[job]
    return [start(messages, results, checkpoint, trigger=trigger)]


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m urbanair.streaming.service")
    parser.add_argument("job", choices=SCORING_JOBS + PLAIN_JOBS)
    parser.add_argument("work_dir")
    parser.add_argument("--format", default="kafka")
    parser.add_argument("--path", help="folder of stored messages, for file formats")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--models", help="Parquet table of models: model_id, intercept, w_weekday, w_class")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"urbanair-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    messages = read_messages(spark, args.format, dict(option.split("=", 1) for option in args.option), args.path)
    models = spark.read.parquet(args.models) if args.models else None
    start_job(args.job, messages, args.work_dir, models)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
