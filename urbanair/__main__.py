"""Run one job from the command line.

    python -m urbanair JOB DATA_DIR [--out PATH] [--show N]

JOB is a function of ``urbanair.plans`` taking (spark, data_dir), such as
``prepare_traffic`` or ``daily_pollution_traffic``. With ``--out`` the result
is written as Parquet to PATH (which must not exist); otherwise the first rows
are printed. Under ``spark-submit`` the cluster's session settings apply.
"""

from __future__ import annotations

import argparse

from urbanair.plans import air, export, feeds, geo, live, text, traffic, training

MODULES = (air, export, feeds, geo, live, text, traffic, training)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m urbanair")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.appName(f"urbanair-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
