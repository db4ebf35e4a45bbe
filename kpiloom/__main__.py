"""Command line: list the jobs, or run one and write its result.

    python -m kpiloom list
    python -m kpiloom run incident_kpis --data /data/tables --out /data/out/incident_kpis
    python -m kpiloom run report_scorecards --data /data/tables --out /tmp/x --format json

Spark settings come from the usual places (``spark-submit`` flags,
``spark-defaults.conf``); jobs that keep state use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

PLAN_MODULES = [
    "kpiloom.plans.incident",
    "kpiloom.plans.retail",
    "kpiloom.plans.reports",
    "kpiloom.plans.questions",
    "kpiloom.plans.quality",
    "kpiloom.plans.analytics",
    "kpiloom.plans.streams",
]


def jobs() -> dict[str, Callable]:
    """Every public function of the plan modules that takes ``(spark, base_dir)``."""
    found: dict[str, Callable] = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[attr] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kpiloom")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the input tables")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job '{args.job}'; see 'python -m kpiloom list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"kpiloom-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
