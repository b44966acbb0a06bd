"""Batch job that reads a dataset and writes one CSV file for each of the two standard reports.

Each run overwrites both report folders, including output from earlier or interrupted runs, and
leaves the rest of the output path unchanged. To recover from a failure, rerun the job.
"""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators.reshape import first_days
from tillroll.plans.reports.rankings import (
    ITEM_TOTAL,
    REPORT_DAYS,
    REPORT_ITEMS,
    REPORT_STORES,
    top_items,
    top_stores,
)
from tillroll.session import persisted
from tillroll.sources.csv_files import read_csv, write_single_csv
from tillroll.sources.datasets import CsvDataset, ParquetDataset, export_dataset
from tillroll.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# The names of the two report folders under the output path.
STORES_FOLDER = "top_n_stores_by_revenue"
ITEMS_FOLDER = "top_n_items_sold_by_store"


@dataclass(frozen=True)
class ReportFolders:
    """Reader and writer for the two reports under an output path."""

    spark: SparkSession
    path: str

    def write_stores(self, report: DataFrame) -> None:
        # Cast to decimal because doubles of ten million or more are written in scientific notation.
        formatted = report.withColumn(
            "store_revenue", col("store_revenue").cast("decimal(38, 2)")
        )
        write_single_csv(
            formatted, f"{self.path}/{STORES_FOLDER}", ["store_rank", "store_id"]
        )

    def write_items(self, report: DataFrame) -> None:
        sort_cols = ["store_id", "item_rank", "item_id"]
        write_single_csv(report, f"{self.path}/{ITEMS_FOLDER}", sort_cols)

    def read_stores(self) -> DataFrame:
        schema = "store_id string, store_revenue double, store_rank int"
        return read_csv(
            self.spark, f"{self.path}/{STORES_FOLDER}", schema, multiline=True
        )

    def read_items(self) -> DataFrame:
        schema = f"store_id string, item_id string, {ITEM_TOTAL} int, item_rank int"
        return read_csv(
            self.spark, f"{self.path}/{ITEMS_FOLDER}", schema, multiline=True
        )

    def read_both(self) -> DataFrame:
        """``report, store_id, item_id, amount, place`` for every line of the two reports."""
        stores = self.read_stores().selectExpr(
            "'stores'", "store_id", "string(null)", "store_revenue", "store_rank"
        )
        items = self.read_items().selectExpr(
            "'items'", "store_id", "item_id", f"double({ITEM_TOTAL})", "item_rank"
        )
        return stores.union(items).toDF(
            "report", "store_id", "item_id", "amount", "place"
        )


def run_report_job(
    dataset: CsvDataset | ParquetDataset,
    output: ReportFolders,
    n_days: int = REPORT_DAYS,
    n_stores: int = REPORT_STORES,
    n_items: int = REPORT_ITEMS,
) -> None:
    """Materialize both reports and then write them, so bad input leaves existing output intact."""
    start_time = time.monotonic()
    log.info(
        "Reading the dataset in %s; writing the reports to %s",
        dataset.path,
        output.path,
    )
    calendar = dataset.calendar()
    prices = dataset.prices()
    # Parsing the wide file dominates the runtime, so persist it to share one scan between reports.
    with (
        persisted(dataset.units(first_days(n_days))) as units,
        persisted(top_stores(units, calendar, prices, n_days, n_stores)) as stores,
        persisted(top_items(units, n_days, n_items)) as items,
    ):
        n_store_rows = stores.count()
        n_item_rows = items.count()
        log.info("The reports list %d stores and %d items", n_store_rows, n_item_rows)
        output.write_stores(stores)
        output.write_items(items)
    log.info("Wrote both reports in %.1f s", time.monotonic() - start_time)


def top_stores_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables as CSV, publish the top-stores report from them, and read it back."""
    dataset, output = _prepare_workspace(spark, data_dir)
    units = dataset.units(first_days(REPORT_DAYS))
    output.write_stores(top_stores(units, dataset.calendar(), dataset.prices()))
    return output.read_stores()


def top_items_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales as CSV, publish the top-items report from them, and read it back."""
    dataset, output = _prepare_workspace(spark, data_dir, sales_only=True)
    output.write_items(top_items(dataset.units(first_days(REPORT_DAYS))))
    return output.read_items()


def sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables as CSV, run the full job on them, and read both reports back."""
    dataset, output = _prepare_workspace(spark, data_dir)
    run_report_job(dataset, output)
    return output.read_both()


def sales_report_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted standard run and overwrite its partial output with yearly reports."""
    dataset, output = _prepare_workspace(spark, data_dir)
    units = dataset.units(first_days(REPORT_DAYS))
    output.write_stores(top_stores(units, dataset.calendar(), dataset.prices()))
    run_report_job(dataset, output, n_days=365, n_stores=10, n_items=3)
    return output.read_both()


def _prepare_workspace(
    spark: SparkSession, data_dir: str, *, sales_only: bool = False
) -> tuple[CsvDataset, ReportFolders]:
    scratch_dir = new_scratch_path(spark, "reports")
    dataset = export_dataset(
        spark, data_dir, f"{scratch_dir}/dataset", sales_only=sales_only
    )
    return dataset, ReportFolders(spark, f"{scratch_dir}/output")
