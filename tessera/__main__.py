"""Run a job from the command line.

    python -m tessera list
    python -m tessera run <job> <data_dir> [--output PATH] [--show N] [--master local[8]]

``run`` executes the job on the tables in ``data_dir`` and either writes the result as Parquet
to ``--output`` or prints its first rows. Under ``spark-submit`` the session from the launcher
is used (``--master`` is then ignored).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tessera import streaming
from tessera.plans import houses, market, orders, patients, score_comparison, scores

_MODULES = (houses, market, patients, scores, score_comparison, orders, streaming)


def _jobs() -> dict:
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or not fn.__module__.startswith("tessera."):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result as Parquet to this new path (must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    run.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name}: {summary}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m tessera list`", file=sys.stderr)
        return 2
    builder = SparkSession.builder.appName(f"tessera-{args.job}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
