"""Command line: run one job over a folder of shop tables.

    python -m shoplane list
    python -m shoplane run order_history --tables /data/shop --out /data/out/history --format json

The result is written to ``--out`` (Parquet by default, or JSON lines with
NULL fields kept); ``--show N`` prints rows instead.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from shoplane.session import build_session
from shoplane.sources.sinks import write_documents, write_table

PLAN_MODULES = ["orders", "catalog", "accounts", "changes", "checkout", "gallery", "confirmations", "streams"]


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"shoplane.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                found[attr] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="shoplane")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    run.add_argument("--format", choices=["parquet", "json"], default="parquet")
    run.add_argument("--show", type=int, default=0)
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args()
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return
    spark = build_session(args.master)
    df = registry[args.job](spark, args.tables)
    if args.show:
        df.show(args.show, truncate=80)
    elif args.out:
        (write_documents if args.format == "json" else write_table)(df, args.out)
    else:
        raise SystemExit("give --out or --show")


if __name__ == "__main__":
    main()
