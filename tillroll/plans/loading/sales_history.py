"""Backfill a long-format daily sales table from the wide table, one year at a time."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.literals import array_literal, isin_integers
from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.periods import group_days
from tillroll.operators.reshape import (
    all_days,
    day_label,
    filter_positive_sales,
    pack_days,
)
from tillroll.session import run_concurrently
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.files import Folder
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import RetailTables

DAY_FIELDS = "day string, week int, cal_date date"
HISTORY_SCHEMA = (
    f"store_id string, item_id string, {DAY_FIELDS}, unit_sales int, sales_year int"
)
# Spark's _SUCCESS marker is unreliable here because clusters often disable it.
COMPLETION_MARKER = "_FINISHED"


class SalesHistory:
    """A Parquet table with one row per sale, partitioned by ``sales_year``.

    Each year is written separately, reading only that year's day columns and avoiding a shuffle. A
    completion marker, written last, distinguishes complete partitions from interrupted writes.
    """

    def __init__(self, units: DataFrame, calendar: SalesCalendar, path: str):
        self._units = units
        self._calendar = calendar
        self._folder = Folder(units.sparkSession, path)
        days = all_days(units)
        self._days_by_year = {
            year: [days[position] for position in positions]
            for (year,), positions in group_days(calendar, days, ["sales_year"]).items()
        }

    def unfinished_years(self) -> list[int]:
        return [
            year
            for year in self._days_by_year
            if not self._folder.exists(f"sales_year={year}/{COMPLETION_MARKER}")
        ]

    def write_years(self, years: Iterable[int]) -> None:
        """Overwrite the partitions for ``years``, leaving other partitions unchanged."""
        run_concurrently(
            self._units.sparkSession,
            [partial(self._write_year, year) for year in years],
        )

    def backfill(self, max_years: int | None = None) -> list[int]:
        """Write the incomplete years, or only the first ``max_years``, and return those years."""
        years = self.unfinished_years()[:max_years]
        self.write_years(years)
        return years

    def read(self) -> DataFrame:
        """Read the complete partitions, excluding partial output from interrupted writes."""
        history = self._units.sparkSession.read.schema(HISTORY_SCHEMA).parquet(
            self._folder.path
        )
        return history.filter(~isin_integers("sales_year", self.unfinished_years()))

    def _write_year(self, year: int) -> None:
        days = self._days_by_year[year]
        calendar_days = [
            (day_label(day_no), self._calendar.day(day_no)) for day_no in days
        ]
        labels = [
            {"day": day, "week": d.week, "cal_date": d.cal_date}
            for day, d in calendar_days
        ]
        unpivoted = pack_days(self._units, days).selectExpr(
            *STORE_ITEM_KEY, "posexplode_outer(cells) as (position, unit_sales)"
        )
        sales = (
            filter_positive_sales(unpivoted)
            .withColumn(
                "label", array_literal(labels, f"struct<{DAY_FIELDS}>")[col("position")]
            )
            .select(*STORE_ITEM_KEY, "label.*", "unit_sales")
        )
        sales.write.mode("overwrite").parquet(f"{self._folder.path}/sales_year={year}")
        self._folder.publish_text(f"sales_year={year}/{COMPLETION_MARKER}", "")


def sales_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two years of history, resume the backfill in a second run, and return the table."""
    tables = RetailTables(spark, data_dir)
    path = new_scratch_path(spark, "sales-history")
    SalesHistory(tables.units, tables.calendar, path).backfill(max_years=2)
    resumed = SalesHistory(tables.units, tables.calendar, path)
    resumed.backfill()
    return resumed.read().drop("sales_year")
