"""Run one job by name: ``python -m tillroll <job> <data_dir> [--out PATH] [--show N]``.

With ``--out`` the result is written as Parquet (replacing earlier output); otherwise
its first rows are printed. ``python -m tillroll --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll import jobs, updates


def available() -> dict:
    return {
        name: fn
        for module in (jobs, updates)
        for name, fn in vars(module).items()
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--sql", help="SQL text for the job run_sql")
    parser.add_argument("--batch", help="Parquet file or folder of new payments, for the jobs that take them in")
    parser.add_argument("--as-of", help="date (YYYY-MM-DD) to report for instead of today, where a job takes one")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        width = max(len(n) for n in registry)
        for name in sorted(registry):
            summary = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:<{width}}  {summary}".rstrip())
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    takes_batch = "batch" in inspect.signature(registry[args.job]).parameters
    if takes_batch != (args.batch is not None):
        parser.error(f"{args.job} {'needs' if takes_batch else 'takes no'} --batch")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    given = {name: value for name, value in (("sql", args.sql), ("as_of", args.as_of), ("batch", args.batch)) if value is not None}
    result = registry[args.job](spark, args.data_dir, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
