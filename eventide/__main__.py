"""Run one report over a tables folder and write its rows as Parquet.

    python -m eventide windowed_totals_job /data/tables /data/out/totals
    python -m eventide --list

The Spark session comes from the environment (``spark-defaults.conf``,
``PYSPARK_SUBMIT_ARGS``), so the same command runs locally or on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from eventide.reports import REPORTS
from eventide.session import apply_recommended_conf
from eventide.sources.files import write_once


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output_dir", nargs="?", help="folder to write the report to (written once)")
    parser.add_argument("--list", action="store_true", help="list the report names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(REPORTS)))
        return 0
    if not (args.report and args.tables_dir and args.output_dir):
        parser.error("report, tables_dir and output_dir are required")
    if args.report not in REPORTS:
        parser.error(f"unknown report {args.report!r}")
    spark = SparkSession.builder.appName(f"eventide-{args.report}").getOrCreate()
    apply_recommended_conf(spark)
    rows = REPORTS[args.report](spark, args.tables_dir)
    wrote = write_once(rows, args.output_dir, lambda w: w.parquet(args.output_dir))
    print(f"{args.report}: {'written to' if wrote else 'already committed at'} {args.output_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
