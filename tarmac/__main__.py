"""Command-line runner for the jobs in ``tarmac.plans``.

    python -m tarmac list
    python -m tarmac run flights.delay_share_by_route /data/ontime --show 20
    spark-submit tarmac/__main__.py run scoring.model_metrics /data/ontime --out /data/out/metrics

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and checkpoint settings are whatever the launcher provides.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = ["flights", "ingest", "legacy", "modelling", "scoring", "versions"]


def jobs() -> dict:
    """Every public ``f(spark, data_dir)`` job of the plan modules, by 'module.name'."""
    found = {}
    for mod_name in MODULES:
        mod = importlib.import_module(f"tarmac.plans.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[f"{mod_name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tarmac", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", help="module.function, e.g. flights.delay_share_by_route")
    run.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in sorted(table.items()):
            summary = ((inspect.getdoc(fn) or "").splitlines() or [""])[0]
            print(f"{name:55s} {summary}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'python -m tarmac list'")

    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"tarmac {args.job}").getOrCreate()
    df = table[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
