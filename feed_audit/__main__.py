"""Command line: the daily quality run, the flag-only check and the stand-alone report.

    python -m feed_audit run --report sellout --source-dir S --warehouse W --output O [--run-ts T]
    python -m feed_audit flag --report inventory --source-dir S [--run-ts T]
    python -m feed_audit report --warehouse W --output O

``--run-ts`` is ``yyyy-MM-dd HH:mm`` on the wall clock of the business zone; it
defaults to now there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from feed_audit.operators import reconcile as R
from feed_audit.operators.warehouse import Warehouse
from feed_audit.plans import pipeline as P
from feed_audit.reports import REPORTS
from feed_audit.session import run_clock, scratch_root
from feed_audit.sources import csv_io


def print_all(rows: DataFrame) -> None:
    """Every row, tab-separated under a header, then their number; one partition at a time is held."""
    print(*rows.columns, sep="\t")
    n = 0
    for n, row in enumerate(rows.toLocalIterator(), 1):
        print(*row, sep="\t")
    print(f"{n} rows")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feed_audit")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="extract, flag, load, reconcile and report one report type")
    run.add_argument("--report", choices=[r.lower() for r in REPORTS], required=True)
    run.add_argument("--source-dir", required=True)
    run.add_argument("--warehouse", required=True)
    run.add_argument("--output", required=True)
    run.add_argument("--run-ts")
    run.add_argument("--lookback-days", type=int, default=P.LOOKBACK_DAYS)
    flag = sub.add_parser("flag", help="print the days to scrape again, without a warehouse")
    flag.add_argument("--report", choices=[r.lower() for r in REPORTS], required=True)
    flag.add_argument("--source-dir", required=True)
    flag.add_argument("--run-ts")
    rep = sub.add_parser("report", help="write the latest execution's report as CSV")
    rep.add_argument("--warehouse", required=True)
    rep.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"feed-audit-{args.command}").getOrCreate()
    scratch_root(spark)
    if args.command == "run":
        result = P.run_report(spark, args.source_dir, args.warehouse, args.output, REPORTS[args.report.upper()],
                              run_clock(args.run_ts), lookback_days=args.lookback_days)
        for row in result.checks:
            print(f"check {row['check']}: computed {row['computed']}, loaded {row['loaded']}, passed {row['passed']}")
        print(f"results: {result.results_csv}")
        print_all(result.report)
    elif args.command == "flag":
        days = P.days_to_rescrape(P.Sources(spark, args.source_dir), REPORTS[args.report.upper()], run_clock(args.run_ts))
        print_all(days.orderBy("client", "provider", "daily"))
    else:
        report = R.results_report(Warehouse(spark, args.warehouse))
        print("results:", csv_io.publish(spark, args.output, lambda path: csv_io.export_results_csv(report, path)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
