"""Run one job from the command line.

    python -m retentio JOB DATA_DIR [--output PATH] [--show N]

DATA_DIR holds the input tables as `<name>.parquet`. With --output the
result is written there as Parquet (replacing an earlier result); otherwise
the first N rows are printed. `python -m retentio --list` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from retentio.plans import jobs

_HELPERS = {"order_lines", "warehouse", "answer_business_questions"}


def job_names() -> list[str]:
    """Public job functions of `retentio.plans.jobs` taking (spark, data_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if (fn.__module__ == jobs.__name__ and not name.startswith("_")
                and name not in _HELPERS and params[:2] == ["spark", "data_dir"]):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m retentio", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"choose a job from --list and give DATA_DIR (got {args.job!r})")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"retentio {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
