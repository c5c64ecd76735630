"""Run one named job over a folder of tables and write (or show) its result.

    python -m larkspur --list
    python -m larkspur weekly_payment_totals /data/warehouse --output /data/out/weekly
    python -m larkspur region_seat_pairs /data/warehouse --show 20

Jobs are the public functions of ``larkspur.plans`` that take only a session
and the table folder.  The session comes from ``spark-submit`` (or a local one
when run directly); written tables go to ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from larkspur import plans
from larkspur.session import build_session


def available_jobs() -> dict:
    """Job name to function, for every plan function of (spark, root)."""
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "root"] and len(required) == 2:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m larkspur", description="Run a larkspur job over a table folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job or missing folder: {args.job}")
    spark = build_session()
    result = jobs[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
