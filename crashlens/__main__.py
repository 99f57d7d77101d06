"""Run one job from the command line.

    python -m crashlens <job> <data_dir> [--output PATH] [--show N]

Without --output the first rows are printed; with it the result is written
as Parquet (replacing what is there); --explain prints the physical plan.
``python -m crashlens --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from crashlens import jobs
from crashlens.operators import quality


def job_names() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m crashlens", description="Run a crashlens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--explain", action="store_true", help="print the physical plan instead of running")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = SparkSession.builder.appName(f"crashlens {args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    result = job(spark, args.data_dir)
    if args.explain:
        result.explain("formatted")
    elif args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    if "raise_on_error" in inspect.signature(job).parameters and not args.explain:
        quality.raise_for_failures(result)  # after the report is out, so that the exit code tells
    return 0


if __name__ == "__main__":
    sys.exit(main())
