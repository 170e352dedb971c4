"""Run one query or job from the command line.

    python -m solarfleet fleet_stats --root /data/fleet --show 20
    python -m solarfleet weekly_report --root /data/fleet --out /data/reports/2025-03
    python -m solarfleet --list

Queries are the functions of ``solarfleet.plans`` (``views``, ``jobs``, ``retention``) and
``solarfleet.streaming.jobs``; each reads the tables in ``--root``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from solarfleet.plans import jobs, retention, views
from solarfleet.session import create_session
from solarfleet.streaming import jobs as streams

MODULES = (views, jobs, retention, streams)


def available() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m solarfleet", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("--root", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the queries")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.root:
        parser.error("a known query and --root are required")
    spark = create_session(args.master)
    result = queries[args.query](spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
