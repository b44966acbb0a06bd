"""Readers for the retail chain's Parquet tables in a dataset directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.calendar import SalesCalendar

UNIT_REPORTS_SCHEMA = """report_id bigint, store_id string, item_id string, d string,
    unit_sales int, reported_at timestamp, received_at timestamp"""
PRICE_CHANGES_SCHEMA = """change_id bigint, store_id string, item_id string, wm_yr_wk int,
    sell_price double, change_kind string, changed_at timestamp, remark string"""


class RetailTables:
    """Lazily loads the tables in a dataset directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = data_dir

    def read(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return self._spark.read.parquet(f"{self._folder}/{name}.parquet")

    @cached_property
    def units(self) -> DataFrame:
        """Sales in wide format: id columns followed by daily net units in ``d_1 ... d_N``."""
        return self.read("daily_units")

    @cached_property
    def restated_units(self) -> DataFrame:
        """An audited re-export of the earliest days in ``units``."""
        return self.read("restated_units")

    @cached_property
    def prices(self) -> DataFrame:
        """``store_id, item_id, week, sell_price``."""
        return self.read("sell_prices").selectExpr(
            "store_id", "item_id", "wm_yr_wk as week", "sell_price"
        )

    @cached_property
    def calendar(self) -> SalesCalendar:
        return SalesCalendar(self.read("sales_calendar"))

    @cached_property
    def unit_reports(self) -> DataFrame:
        """The log of daily sales totals reported by stores."""
        return self.read("unit_reports")

    @cached_property
    def price_changes(self) -> DataFrame:
        """The log of edits to ``prices`` that haven't been applied yet."""
        return self.read("price_changes")
