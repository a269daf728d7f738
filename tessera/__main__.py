"""Run one job from the command line.

    python -m tessera list
    python -m tessera costliest_procedures /data/hospital
    python -m tessera run_factor_impact /data/runs --out /data/reports/impact --format parquet

A job name is any ``<name>_job`` in ``tessera.plans``; it reads the tables it needs
from ``<root>/<table>.parquet``. Without ``--out`` the result is shown.
"""

from __future__ import annotations

import argparse
import sys

from tessera.plans import census, claims, hospital, knn, label_checks, returns, runs

MODULES = (census, claims, hospital, knn, label_checks, returns, runs)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera", description="Run a tessera job over a folder of tables.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default=None, help="Spark master for a local run, for example local[8]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; try 'list'")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tessera-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.root)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
