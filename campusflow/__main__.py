"""Run one job from the command line.

    python -m campusflow list
    python -m campusflow <job> <location> [--out FOLDER] [--show N]

The job reads the tables under <location>.  With --out the result is
written there as Parquet (the folder must not exist); with --show the first
N rows are printed.  Jobs that write tables put them under the folder named
by spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from campusflow.jobs import catalogue


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="campusflow")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("location", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.location:
        parser.error(f"unknown job {args.job!r} or missing location; try 'list'")
    spark = SparkSession.builder.appName(f"campusflow-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = jobs[args.job](spark, args.location)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
