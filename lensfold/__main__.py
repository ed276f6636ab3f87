"""Run one job from the command line.

    python -m lensfold <job> <table-folder> [--out <folder>] [--show N] [--master local[8]]

``<job>`` is a function name in ``lensfold.plans.jobs`` without the ``_job``
suffix (``python -m lensfold --list`` prints them).  With ``--out`` the
result is written as Parquet to a new folder; otherwise the first rows are
printed.
"""

from __future__ import annotations

import argparse
import sys


def job_names() -> list[str]:
    from lensfold.plans import jobs
    return sorted(n[:-4] for n in dir(jobs) if n.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m lensfold", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("tables", nargs="?")
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master", default=None)
    p.add_argument("--list", action="store_true")
    args = p.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables:
        p.error(f"unknown job {args.job!r} or missing table folder")
    from pyspark.sql import SparkSession

    from lensfold.plans import jobs
    builder = SparkSession.builder.appName(f"lensfold-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    df = getattr(jobs, f"{args.job}_job")(spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
