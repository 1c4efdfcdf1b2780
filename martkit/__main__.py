"""Command line: run one job over a folder of landed tables.

    python -m martkit warehouse_build /data/landed
    python -m martkit export_diabetes_cohort /data/landed --show 20
    python -m martkit refresh_warehouse /data/landed --location /data/warehouse --show 20
    python -m martkit admission_mix /data/landed --output /data/reports/admission_mix --format parquet

Jobs are the functions of :mod:`martkit.hospital.jobs`; ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from martkit.hospital import jobs
from martkit.plans.tables import export_file
from martkit.session import local_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the landed tables as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--location", help="folder of the stored tables, for jobs that store or refresh them")
    parser.add_argument("--output", help="write the result to this folder")
    parser.add_argument("--format", default="csv", choices=["csv", "parquet"])
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        width = max(len(n) for n in found)
        for name in sorted(found):
            summary = (found[name].__doc__ or "").strip().splitlines()[0] if found[name].__doc__ else ""
            print(f"{name.ljust(width)}  {summary}")
        return 0
    if args.job not in found or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    place = inspect.signature(found[args.job]).parameters.get("location")
    if args.location and place is None:
        parser.error(f"{args.job} stores no tables")
    if place is not None and place.default is inspect.Parameter.empty and not args.location:
        parser.error(f"{args.job} needs --location")
    stored = {"location": args.location} if args.location else {}
    if args.master:
        spark = local_session(args.master.removeprefix("local[").removesuffix("]"))
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"martkit-{args.job}").getOrCreate()
    result = found[args.job](spark, args.folder, **stored)
    if args.output:
        export_file(result, args.output, args.format)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
