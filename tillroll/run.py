"""Run one job on Parquet tables or a CSV dataset, and write its result to a new folder."""

import argparse
import inspect
from collections.abc import Sequence

from tillroll.catalog import jobs
from tillroll.plans.loading.dataset_import import stage_tables
from tillroll.session import command_session
from tillroll.sources.datasets import TABLE_FILES, CsvDataset


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in jobs().items()
    }
    parser = argparse.ArgumentParser(
        prog="tillroll-run",
        description=__doc__,
        epilog="jobs:\n"
        + "\n".join(f"  {name:28}{summary}" for name, summary in summaries.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=summaries, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "tables", help="folder with daily_units.parquet and the other tables"
    )
    parser.add_argument(
        "output", help="folder for the result as Parquet; it must not exist yet"
    )
    parser.add_argument(
        "--csv",
        action="store_true",
        help=f"the folder holds {', '.join(TABLE_FILES.values())}",
    )
    parser.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted CSV fields",
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    with command_session(args.job) as spark:
        data_dir = args.tables
        if args.csv:
            multiline_files = TABLE_FILES.values() if args.multiline else ()
            data_dir = stage_tables(CsvDataset(spark, data_dir, multiline_files))
        jobs()[args.job](spark, data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
