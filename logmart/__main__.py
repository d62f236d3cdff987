"""Command line: run the whole chain, or one report, over an input folder.

    python -m logmart refresh --source DIR --folder DIR [--jdbc-url URL]
    python -m logmart report NAME --source DIR [--limit N]
    python -m logmart load-files --logs GLOB --batch-id N --out DIR

The Spark session comes from the environment (spark-submit settings); set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from logmart.plans import estimates, graphs, jobs, lookups, models, pageviews, publish, quality, visits
from logmart.plans.layers import Warehouse
from logmart.session import configure
from logmart.sources.landing import land_log_files
from logmart.sources.tables import Serving

REPORT_MODULES = [jobs, lookups, pageviews, visits, quality, estimates, graphs, models, publish]


def find_report(name: str):
    for module in REPORT_MODULES:
        function = getattr(module, name, None)
        if callable(function):
            return function
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logmart")
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="rebuild every layer and serving table")
    refresh.add_argument("--source", required=True)
    refresh.add_argument("--folder", required=True)
    refresh.add_argument("--jdbc-url")
    report = commands.add_parser("report", help="print one report")
    report.add_argument("name")
    report.add_argument("--source", required=True)
    report.add_argument("--limit", type=int, default=50)
    land = commands.add_parser("load-files", help="land raw log files as a batch of the access_log table")
    land.add_argument("--logs", required=True)
    land.add_argument("--batch-id", type=int, required=True)
    land.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"logmart-{args.command}").getOrCreate())
    if args.command == "refresh":
        serving = Serving.jdbc(args.jdbc_url) if args.jdbc_url else Serving.folder(f"{args.folder}/serving")
        publish.refresh(Warehouse(spark, args.source, args.folder), serving).show(100, truncate=False)
    elif args.command == "report":
        find_report(args.name)(spark, args.source).show(args.limit, truncate=False)
    else:
        land_log_files(spark, args.logs, args.out, args.batch_id)


if __name__ == "__main__":
    main()
