"""Run one job from the command line and write its result.

    spark-submit --py-files custpulse.zip custpulse/__main__.py JOB TABLES_DIR OUTPUT [--format parquet]
    python -m custpulse --list

JOB is a function of ``custpulse.jobs`` taking (spark, tables_dir).  The result
replaces OUTPUT (Parquet by default; ``csv`` and ``json`` are also accepted).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from custpulse import jobs
from custpulse.config import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="custpulse", description="Run a custpulse job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet datasets")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list:
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = build_session(app_name=f"custpulse-{args.job}")
    result = known[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
