"""Command line: run the end-to-end refresh, load one month or print one report.

    spark-submit --py-files hackney.zip -m hackney refresh --source /data/delivery --warehouse /lake/taxi
    python -m hackney load --feeds /data/monthly --warehouse /lake/taxi --service green --year 2021 --month 2
    python -m hackney report top_pickup_zones --source /data/delivery

``refresh`` loads the delivery into the warehouse, rebuilds gold, prints the
gold assertions and the monthly trip counts.  ``load`` brings one monthly file,
``{service}_tripdata_{year}-{month}.parquet``, into the raw table and gold and
prints the load log; ``--zones`` refreshes the zone lookup first, which the
first load needs.  ``report`` prints one query of ``hackney.runs`` over a
delivery folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from hackney import runs
from hackney.jobs import mart as mart_jobs
from hackney.jobs.ingest import load_zone_lookup
from hackney.sources.feeds import read_zone_file, scan_monthly_feed
from hackney.sources.tables import table_exists


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hackney")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load, clean and model a delivery")
    refresh.add_argument("--source", required=True, help="delivery folder")
    refresh.add_argument("--warehouse", required=True, help="warehouse root folder")
    load = sub.add_parser("load", help="load one month of one service and update gold")
    load.add_argument("--feeds", required=True, help="folder of monthly files")
    load.add_argument("--warehouse", required=True, help="warehouse root folder")
    load.add_argument("--service", default="yellow", help="yellow or green")
    load.add_argument("--year", type=int, default=2021)
    load.add_argument("--month", type=int, default=1)
    load.add_argument("--zones", help="zone lookup to load first, as Parquet or CSV")
    report = sub.add_parser("report", help="print one report over a delivery")
    report.add_argument("name", help="query name, such as top_pickup_zones")
    report.add_argument("--source", required=True, help="delivery folder")
    report.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"hackney-{args.command}").getOrCreate()
    if args.command == "refresh":
        wh = mart_jobs.Warehouse(args.warehouse.rstrip("/"))
        monthly = mart_jobs.refresh_trip_mart(spark, args.source, wh, dt.datetime.now(dt.timezone.utc))
        spark.read.parquet(f"{wh.root}/quality/gold_assertions").orderBy("table_name", "column_name").show(50, False)
        monthly.show(1000, False)
        return 0
    if args.command == "load":
        wh = mart_jobs.Warehouse(args.warehouse.rstrip("/"))
        if args.zones:
            load_zone_lookup(spark, read_zone_file(spark, args.zones, "csv" if args.zones.endswith(".csv") else "parquet"), wh.raw_zones)
        elif not table_exists(spark, wh.raw_zones):
            parser.error("the warehouse has no zone lookup yet: give --zones")
        service = args.service.strip().lower()
        feed = scan_monthly_feed(spark, args.feeds, service, args.year, args.month)
        mart_jobs.load_month(spark, feed, wh, service, args.year, args.month).show(1000, False)
        return 0
    query = getattr(runs, args.name, None)
    if query is None or args.name.startswith("_"):
        parser.error(f"unknown query {args.name!r}")
    query(spark, args.source).show(args.rows, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
