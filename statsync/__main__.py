"""Run one job from the command line.

    python -m statsync JOB TABLES_DIR [--out PATH] [--show N]
    python -m statsync --list

JOB is any function of (spark, root) in the plans and streaming modules that
returns a DataFrame.  With --out the result is written as Parquet to a new
path; otherwise the first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from statsync.plans import deltas, indicator, listing, mirror, observations, population, refresh, releases, reports
from statsync.streaming import arrivals, completion, ingest
from statsync.streaming import observations as stream_observations

MODULES = [observations, reports, population, indicator, listing, mirror, releases, deltas, refresh, stream_observations,
           ingest, arrivals, completion]


def jobs() -> dict[str, object]:
    """Every public (spark, root) -> DataFrame function of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and sig.return_annotation in (DataFrame, "DataFrame"):
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m statsync", description="Run one statsync job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            print(name)
        return 0
    if not args.job or not args.tables_dir:
        parser.error("JOB and TABLES_DIR are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"statsync-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
