"""Run one job from the command line and print its result.

    python -m martcraft JOB LANDING_FOLDER [--master local[8]] [--rows 50] [--out PATH] [--explain]

JOB is any function in ``martcraft.plans.jobs`` or ``martcraft.streaming.jobs``;
``--list`` prints them.  With ``--out`` the result is written as Parquet instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from martcraft.plans import jobs as batch_jobs
from martcraft.session import build_session, size_shuffle_partitions
from martcraft.sources.raw import RAW_TABLES, table_path
from martcraft.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (batch_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m martcraft", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("landing", nargs="?", help="folder holding <table>.parquet per raw table")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; unset on a cluster")
    parser.add_argument(
        "--shuffle-partitions", type=int, default=None,
        help="fixed count; by default sized from the landing tables' bytes",
    )
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--out", default=None, help="write the result as Parquet to this new folder instead")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument(
        "--explain", action="store_true",
        help="print the job's formatted physical plan instead of running it",
    )
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.landing:
        parser.error("give a known JOB and a LANDING_FOLDER (see --list)")
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.shuffle_partitions is None:
        size_shuffle_partitions(spark, [table_path(args.landing, t) for t in RAW_TABLES])
    result = jobs[args.job](spark, args.landing)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
