"""Run one job from the command line.

    python -m encore JOB FOLDER [--show N] [--out PATH]

JOB is a job name from ``encore.plans`` (for example ``top_artists`` or
``weekly_refresh``); FOLDER holds the input tables as ``<name>.parquet``.
The result is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

PLAN_MODULES = [
    "encore.plans.cleaning", "encore.plans.listening", "encore.plans.ingest", "encore.plans.catalog",
    "encore.plans.dimensions", "encore.plans.maintenance", "encore.plans.marts", "encore.plans.refresh",
    "encore.plans.streams",
]


def find_job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    for module_name in PLAN_MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module_name and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m encore", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"encore-{args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
