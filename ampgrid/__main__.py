"""Run one job from the command line.

    python -m ampgrid daily_summary --tables /data/market --out /data/reports/daily
    python -m ampgrid full_refresh --tables /data/market --lake /data/lake --show 20
    python -m ampgrid --list

The job's result is written as Parquet to ``--out`` and/or shown; jobs that
store tables put them under ``--lake`` (else the session's default lake).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ampgrid.plans import analytics, bronze, ingest, learning, market, refresh
from ampgrid.session import LAKE_ROOT_CONF, get_spark
from ampgrid.streaming import file_ingest, hourly_market, landing_monitor, price_windows

MODULES = (market, analytics, bronze, ingest, refresh, learning, file_ingest, hourly_market, landing_monitor, price_windows)


def jobs() -> dict:
    """Every ``run_<name>`` function of the plan and streaming modules, by name."""
    found = {}
    for module in MODULES:
        for attr, fn in vars(module).items():
            if attr.startswith("run_") and callable(fn) and fn.__module__ == module.__name__:
                found[attr[len("run_"):]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ampgrid", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--lake", help="folder for stored tables (sets ampgrid.lake.root)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in available or not args.tables:
        parser.error("give a job from --list and --tables")
    spark = get_spark()
    if args.lake:
        spark.conf.set(LAKE_ROOT_CONF, args.lake)
    job = available[args.job]
    extra = {}
    if args.lake and "lake_root" in inspect.signature(job).parameters:
        extra["lake_root"] = args.lake  # stored tables at stable paths under the lake
    result = job(spark, args.tables, **extra)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
