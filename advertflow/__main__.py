"""Command line: run one job over a folder of input tables.

    python -m advertflow clean_listings /data/adverts --out /data/out/clean-2024-07
    python -m advertflow audit_counts /data/adverts --show 20
    python -m advertflow --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from advertflow import jobs


def available() -> dict:
    """Every job of ``advertflow.jobs`` by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    """Runs one job, or lists them."""
    parser = argparse.ArgumentParser(prog="advertflow", description="Run an advert job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. clean_listings")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new path (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs_by_name = available()
    if args.list or not args.job:
        for name, fn in sorted(jobs_by_name.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in jobs_by_name or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = SparkSession.builder.appName(f"advertflow-{args.job}").getOrCreate()
    result = jobs_by_name[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
