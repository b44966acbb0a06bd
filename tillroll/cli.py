"""Write the top-stores and top-items reports from a dataset of sales, calendar and prices."""

import argparse
from collections.abc import Sequence

from tillroll.plans.reports.job import ReportFolders, run_report_job
from tillroll.plans.reports.rankings import REPORT_DAYS, REPORT_ITEMS, REPORT_STORES
from tillroll.session import command_session
from tillroll.sources.datasets import TABLE_FILES, CsvDataset, ParquetDataset


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="tillroll",
        description=__doc__,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    parser.add_argument(
        "dataset", help=f"folder with {', '.join(TABLE_FILES.values())}"
    )
    parser.add_argument(
        "output", help="folder in which the two report folders are replaced"
    )
    parser.add_argument(
        "--days", type=int, default=REPORT_DAYS, help="days covered, from d_1 on"
    )
    parser.add_argument(
        "--stores", type=int, default=REPORT_STORES, help="stores to list"
    )
    parser.add_argument(
        "--items", type=int, default=REPORT_ITEMS, help="items to list per store"
    )
    format_group = parser.add_mutually_exclusive_group()
    format_group.add_argument(
        "--parquet", action="store_true", help="read Parquet tables instead of CSV"
    )
    format_group.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields; each file is then read by a single task",
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report job in a dedicated Spark session, stopping it even if the job fails."""
    args = parse_arguments(argv)
    with command_session("sales reports") as spark:
        if args.parquet:
            dataset = ParquetDataset(spark, args.dataset)
        else:
            multiline_files = TABLE_FILES.values() if args.multiline else ()
            dataset = CsvDataset(spark, args.dataset, multiline_files)
        output = ReportFolders(spark, args.output)
        run_report_job(dataset, output, args.days, args.stores, args.items)
