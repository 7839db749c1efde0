"""Command-line interface for publishing the core reports from invoice CSV files."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.plans.reports.publishing import REPORTS, check_report_names, run_reports
from tillroll.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    reports_help = "\n".join(
        f"  {name:<22}{report.purpose}" for name, report in REPORTS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tillroll",
        description="Publish reports on invoice CSV files as ordered key<TAB>value text.",
        epilog=f"reports:\n{reports_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "reports", nargs="*", metavar="REPORT", help="one or more reports to run"
    )
    parser.add_argument(
        "--input", help="a CSV file, a folder of them, or a glob pattern"
    )
    parser.add_argument(
        "--output", help="where each report gets a new folder with its name"
    )
    parser.add_argument(
        "--files", type=int, default=1, help="ordered files per report (default 1)"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Publish reports. Return 0 if all succeed or 1 if any fail; exit with 2 on a usage error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        check_report_names(args.reports)
    except ValueError as error:
        parser.error(str(error))
    if not (args.input and args.output):
        parser.error("--input and --output are required")
    if args.files < 1:
        parser.error("--files must be at least 1")

    spark = spark or build_session()
    runs = run_reports(spark, args.reports, args.input, args.output, args.files)
    for run in runs:
        if run.succeeded:
            print(f"{run.name}: published in {run.folder}")
        else:
            print(f"{run.name}: failed: {run.error}", file=sys.stderr)
    return 0 if all(run.succeeded for run in runs) else 1
