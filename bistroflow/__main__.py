"""Run one job from the command line.

    python -m bistroflow JOB DATA_DIR [--show N] [--out PATH] [--master URL]

Prints the first rows of the job's result, or writes the whole result as
Parquet to ``--out``.  ``python -m bistroflow --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from bistroflow import jobs
from bistroflow.session import build_session, prepare


def job_names() -> dict[str, str]:
    """Job names and the functions behind them, whose names may end in ``_job``."""
    names = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "data_dir"]:
            names[name.removesuffix("_job")] = name
    return dict(sorted(names.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bistroflow", description="Run a bistroflow job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, as listed by --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the full result as Parquet here instead of printing")
    parser.add_argument("--master", default="local[*]", help="Spark master for a local run")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    already_running = SparkSession.getActiveSession() is not None
    spark = prepare(build_session(master=args.master))
    result = getattr(jobs, job_names()[args.job])(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    if not already_running:
        spark.stop()


if __name__ == "__main__":
    main()
