"""Command line: ``python -m harvestry harvest IN OUT [--wide]`` runs a batch
harvest of the input folder into OUT; ``python -m harvestry query NAME IN OUT``
writes one query's result to OUT as Parquet. ``--master`` picks the Spark
master when no session is configured by ``spark-submit``."""

from __future__ import annotations

import argparse
import sys


def _session(master: str | None):
    from pyspark.sql import SparkSession

    from harvestry.session import local_session

    if master is None or not master.startswith("local"):
        builder = SparkSession.builder.appName("harvestry")
        if master:
            builder = builder.master(master)
        return builder.getOrCreate()
    cores = master[len("local["):-1] if master.startswith("local[") else "*"
    return local_session(cores)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="harvestry")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("harvest", help="harvest an input folder")
    run.add_argument("input")
    run.add_argument("output")
    run.add_argument("--wide", action="store_true", help="also write the 131-column sheet")
    one = sub.add_parser("query", help="write one query's result as Parquet")
    one.add_argument("name")
    one.add_argument("input")
    one.add_argument("output")
    args = parser.parse_args(argv)

    from harvestry.plans import queries

    if args.command == "query" and (args.name.startswith("_") or not callable(getattr(queries, args.name, None))):
        print(f"unknown query: {args.name}", file=sys.stderr)
        return 2
    spark = _session(args.master)
    if args.command == "harvest":
        from harvestry.plans.jobs import run_harvest

        out = run_harvest(spark, args.input, args.output, wide=args.wide)
        print(f"appended {out['catalog'].count()} catalog rows to {args.output}/catalog")
        return 0
    getattr(queries, args.name)(spark, args.input).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
