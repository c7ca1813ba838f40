"""Run one job from the command line.

    python -m rosterspark list
    python -m rosterspark hired_by_quarter /data/tables --show 20
    python -m rosterspark full_refresh_run /data/tables --output /data/out/quarterly

With ``--output`` the rows are written as Parquet; otherwise the first rows
are shown.  ``--master`` sets the Spark master for a local run; on a cluster
submit this module with spark-submit and leave it out.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rosterspark.plans import all_feeds, audits, checks, exports, histories, loads, merges, pipeline, replay, reports
from rosterspark.streaming import deliveries, rejects

MODULES = [loads, merges, reports, exports, checks, audits, replay, pipeline, histories, all_feeds, deliveries, rejects]


def jobs() -> dict:
    """Public functions of the job modules runnable as (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_default = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_default:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rosterspark", description="Run a hiring-data job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the rows to this new folder as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[*]")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in available.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; try 'list' ({len(available)} jobs)")
    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"rosterspark-{args.job}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
