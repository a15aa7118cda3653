"""Command-line runner: ``python -m scorewell JOB TABLES_DIR [--state DIR] [--output PATH] [--show N]``.

Runs one job from ``scorewell.plans.jobs`` on the session that ``spark-submit`` (or a local
``SparkSession.builder``) provides. With ``--output`` the result is written as Parquet to a path
that must not exist yet; otherwise the first rows are printed. Jobs that take a ``state_dir``
continue where the last run with the same ``--state`` folder stopped.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from scorewell.plans import jobs
from scorewell.storage import unsuitable_settings


def available_jobs() -> dict:
    """Job name -> function, for every public job in ``scorewell.plans.jobs``."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="scorewell", description=__doc__)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--state", help="folder that keeps a job's state between runs")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    if args.state and "state_dir" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} keeps no state")

    spark = SparkSession.builder.appName(f"scorewell-{args.job}").getOrCreate()
    unsuitable_settings(spark)
    options = {"state_dir": args.state} if args.state else {}
    result = registry[args.job](spark, args.tables_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
