"""Command line: run a layer job or write a query's result.

    python -m orderlake full-refresh --input <landing folder> --warehouse <root>
    python -m orderlake csv-load --input <folder of CSV files> --warehouse <root>
    python -m orderlake query monthly_revenue --input <landing folder> --output <parquet folder>
"""

from __future__ import annotations

import argparse
import sys

from orderlake import drift, incremental, jobs
from orderlake.csv_load import load_csv_folder
from orderlake.plans import (
    analytics,
    bronze,
    buyers,
    changes,
    checks,
    forecast,
    gold,
    history,
    identity,
    items,
    landing,
    models,
    restatements,
    sales,
    silver,
)
from orderlake.session import build_session
from orderlake.sources.tables import RawTables
from orderlake.warehouse import Warehouse

QUERY_MODULES = (
    bronze, silver, gold, items, history, changes, restatements, analytics, buyers, sales, forecast, checks, landing, identity, models
)


def find_query(name: str):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith(("build_", "_")):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake")
    sub = parser.add_subparsers(dest="command", required=True)
    for cmd in ("full-refresh", "csv-load", "holiday-load", "bronze-ingest", "holiday-ingest", "silver-refresh", "gold-refresh", "incremental-ingest", "feed-drift"):
        p = sub.add_parser(cmd)
        # For holiday-load, the API's address with {year} in place of the year.
        p.add_argument("--input", required=cmd not in ("silver-refresh", "gold-refresh"))
        p.add_argument("--warehouse", required=True)
        p.add_argument("--sample-limit", type=int, default=None)
        p.add_argument("--single-line-fields", action="store_true", help="no CSV field holds a line break, so large files can be split")
        p.add_argument("--start-year", type=int, default=2016)
        p.add_argument("--end-year", type=int, default=2018)
        p.add_argument("--one-holiday-per-date", action="store_true")
        p.add_argument("--no-gate", action="store_true", help="report quality rules without failing")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--input", required=True)
    q.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "query":
        find_query(args.name)(spark, args.input).write.mode("errorifexists").parquet(args.output)
        return 0
    wh = Warehouse(spark, args.warehouse)
    gate = not args.no_gate
    if args.command == "full-refresh":
        counts, _ = jobs.run_full_refresh(
            wh, RawTables(spark, args.input), args.start_year, args.end_year,
            fail_on_violation=gate, one_holiday_per_date=args.one_holiday_per_date,
        )
        counts.show(truncate=False)
    elif args.command == "csv-load":
        load_csv_folder(
            wh, args.input, multi_line=not args.single_line_fields, sample_limit=args.sample_limit
        ).show(truncate=False)
    elif args.command == "holiday-load":
        jobs.run_holiday_api_load(wh, args.input, args.start_year, args.end_year).select("year", "url", "holidays").show(truncate=False)
    elif args.command == "bronze-ingest":
        jobs.run_bronze_file_ingest(wh, RawTables(spark, args.input), args.sample_limit).show()
    elif args.command == "holiday-ingest":
        jobs.run_holiday_ingest(wh, RawTables(spark, args.input).holiday_payloads(), args.start_year, args.end_year)
    elif args.command == "silver-refresh":
        jobs.run_silver_refresh(wh, gate).show(truncate=False)
    elif args.command == "gold-refresh":
        jobs.run_gold_refresh(wh, args.one_holiday_per_date, gate).show(truncate=False)
    elif args.command == "incremental-ingest":
        job = incremental.IncrementalIngest(spark, args.warehouse, RawTables(spark, args.input))
        job.run_all()
        job.summary().show()
    elif args.command == "feed-drift":
        drift.feed_drift_alerts(spark, args.input, wh.location("monitoring", "file_profiles")).show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
