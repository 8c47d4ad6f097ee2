"""Command line for scheduled runs: ``spark-submit motorpool/cli.py <job> [options]``.

Any scheduler (cron, a workflow engine) can call these; each run re-reads its
inputs and writes under the given store, so reruns and catch-up runs are safe.

Jobs:
  refresh-revenue       publish a new version of the monthly growth report
  refresh-utilization   publish a new version of the daily utilization report
  backfill-utilization  write report days in [--from, --to), replacing only those days
  pages-utilization     build the utilization report from stored pages into --store
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from motorpool.plans import incremental, pages, revenue, utilization
from motorpool.session import use_utc
from motorpool.sources.files import write_parquet


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="motorpool")
    parser.add_argument("job", choices=["refresh-revenue", "refresh-utilization",
                                        "backfill-utilization", "pages-utilization"])
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--store", required=True, help="folder the job writes to")
    parser.add_argument("--from", dest="from_date", help="first report day (backfill)")
    parser.add_argument("--to", dest="to_date", help="day after the last report day (backfill)")
    return parser


def run(spark: SparkSession, argv: list[str]) -> int:
    """Run one job; returns the number of result rows."""
    args = _parser().parse_args(argv)
    use_utc(spark)
    if args.job == "refresh-revenue":
        result = revenue.refresh_revenue_report(spark, args.tables, args.store)
    elif args.job == "refresh-utilization":
        result = utilization.refresh_utilization_report(spark, args.tables, args.store)
    elif args.job == "backfill-utilization":
        result = incremental.backfill_days(spark, args.tables, args.store, args.from_date,
                                           args.to_date)
    else:
        report = pages.utilization_from_pages(spark, args.tables)
        write_parquet(report, args.store)
        result = report
    return result.count()


def main(argv: list[str] | None = None) -> None:
    """Entry point for spark-submit."""
    spark = SparkSession.builder.appName("motorpool").getOrCreate()
    rows = run(spark, sys.argv[1:] if argv is None else argv)
    print(f"{rows} rows")


if __name__ == "__main__":
    main()
