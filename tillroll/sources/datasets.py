"""Report job input: a directory of sales, calendar and price tables in CSV or Parquet format."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.reshape import DAY_COLUMN, day_label, select_days
from tillroll.session import run_concurrently
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.csv_files import (
    read_csv_header,
    has_line_breaks,
    read_csv,
    write_csv,
)
from tillroll.sources.tables import RetailTables

# Names of the three inputs in a dataset directory. Each can be a file or a directory of files.
SALES_FILE = "sales_train_validation.csv"
CALENDAR_FILE = "calendar.csv"
PRICES_FILE = "sell_prices.csv"
TABLE_FILES = {
    "daily_units": SALES_FILE,
    "sales_calendar": CALENDAR_FILE,
    "sell_prices": PRICES_FILE,
}

# Standard column order per table (excluding day columns), and the types of non-string columns.
TABLE_COLUMNS = {
    "daily_units": ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id"),
    "sales_calendar": ("d", "wm_yr_wk", "cal_date", "event_name", "event_type"),
    "sell_prices": ("store_id", "item_id", "wm_yr_wk", "sell_price"),
}
COLUMN_TYPES = {"wm_yr_wk": "int", "cal_date": "date", "sell_price": "double"}
REQUIRED_COLUMNS = {"store_id", "item_id", "d", "wm_yr_wk", "sell_price"}


@dataclass(frozen=True)
class CsvDataset:
    """Reads the CSV inputs with explicit schemas, matching columns by header name.

    Files listed in ``multiline`` may contain line breaks inside quoted fields.
    """

    spark: SparkSession
    path: str
    multiline: Collection[str] = ()

    def units(self, days: range) -> DataFrame:
        day_fields = ", ".join(f"{day_label(day_no)} int" for day_no in days)
        return self._read(SALES_FILE, f"store_id string, item_id string, {day_fields}")

    def calendar(self) -> SalesCalendar:
        return SalesCalendar(self._read(CALENDAR_FILE, "d string, wm_yr_wk int"))

    def prices(self) -> DataFrame:
        schema = "store_id string, item_id string, wm_yr_wk int, sell_price double"
        return self._read(PRICES_FILE, schema).withColumnRenamed("wm_yr_wk", "week")

    def table(self, name: str) -> DataFrame:
        """Read a table in ``TABLE_FILES``: standard columns, extras as strings, then day columns."""
        header = set(read_csv_header(self.spark, f"{self.path}/{TABLE_FILES[name]}"))
        standard_cols = [
            column
            for column in TABLE_COLUMNS[name]
            if column in header | REQUIRED_COLUMNS
        ]
        day_cols = sorted(
            filter(DAY_COLUMN.fullmatch, header), key=lambda day: (len(day), day)
        )
        extra_cols = sorted(header.difference(standard_cols, day_cols))
        types = {
            column: COLUMN_TYPES.get(column, "string")
            for column in standard_cols + extra_cols
        }
        fields = [
            f"`{column}` {data_type}"
            for column, data_type in (types | dict.fromkeys(day_cols, "int")).items()
        ]
        return self._read(TABLE_FILES[name], ", ".join(fields))

    def _read(self, file_name: str, schema: str) -> DataFrame:
        return read_csv(
            self.spark,
            f"{self.path}/{file_name}",
            schema,
            multiline=file_name in self.multiline,
        )


@dataclass(frozen=True)
class ParquetDataset:
    """Reads the Parquet inputs via ``RetailTables``, scanning only the requested day columns."""

    spark: SparkSession
    path: str

    def units(self, days: range) -> DataFrame:
        return select_days(RetailTables(self.spark, self.path).units, days)

    def calendar(self) -> SalesCalendar:
        return RetailTables(self.spark, self.path).calendar

    def prices(self) -> DataFrame:
        return RetailTables(self.spark, self.path).prices


def export_dataset(
    spark: SparkSession, data_dir: str, path: str, *, sales_only: bool = False
) -> CsvDataset:
    """Export the Parquet tables in ``data_dir``, unchanged, as a CSV dataset at ``path``."""
    tables = RetailTables(spark, data_dir)
    table_names = ["daily_units"] if sales_only else TABLE_FILES
    dfs_by_file = {TABLE_FILES[name]: tables.read(name) for name in table_names}
    multiline_checks = [partial(has_line_breaks, df) for df in dfs_by_file.values()]
    writes = [
        partial(write_csv, df, f"{path}/{name}") for name, df in dfs_by_file.items()
    ]
    return CsvDataset(
        spark,
        path,
        list(compress(dfs_by_file, run_concurrently(spark, multiline_checks + writes))),
    )
