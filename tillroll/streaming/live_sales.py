"""Daily units, top stores and top items, updated as sales reports and corrections arrive.

Corrections can decrease values as well as increase them, so results are not updated with deltas.
The store-item-days or store-weeks affected by a batch are recomputed from their stored reports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.keys import STORE_ITEM_KEY, PRICE_KEY
from tillroll.operators import blocks
from tillroll.operators.ranking import top_n
from tillroll.operators.revenue import compute_revenue, total_revenue
from tillroll.operators.unit_reports import valid_reports, latest_reports
from tillroll.plans.reports.rankings import REPORT_ITEMS, REPORT_STORES
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.sliced_table import GroupSelection, SlicedTable, filter_by_slices
from tillroll.sources.tables import RetailTables
from tillroll.streaming.feeds import UNIT_REPORTS, replay


class ReportHistory:
    """All valid reports, deduplicated and grouped by the ``by`` keys and a day or week ``period``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        calendar: SalesCalendar,
        by: Sequence[str],
        period: str,
    ):
        schema = """report_id bigint, store_id string, item_id string, day_no int, week int,
            unit_sales int, reported_at timestamp"""
        self._calendar = calendar
        self._group = [*by, period]
        self._reports = SlicedTable(spark, f"{path}/reports", schema, slice_by=period)

    def add(self, reports: DataFrame) -> tuple[DataFrame, GroupSelection]:
        """Store a batch and return the affected groups' latest reports, along with those groups."""
        valid_df = valid_reports(reports, self._calendar)
        affected_groups = GroupSelection(
            self._reports.add_new(valid_df, "report_id"), valid_df.select(self._group)
        )
        return (
            latest_reports(self._reports.read_groups(affected_groups)),
            affected_groups,
        )


class LatestUnits:
    """Maintains the latest report and the report count for each store, item and day."""

    feeds = (UNIT_REPORTS,)

    def __init__(self, spark: SparkSession, path: str, calendar: SalesCalendar):
        schema = """store_id string, item_id string, day_no int, unit_sales int,
            report_id bigint, n_reports bigint"""
        self._record = ReportHistory(
            spark, path, calendar, by=STORE_ITEM_KEY, period="day_no"
        )
        self._latest = SlicedTable(spark, f"{path}/latest", schema, slice_by="day_no")

    def apply(self, reports: DataFrame) -> None:
        latest_df, store_item_days = self._record.add(reports)
        self._latest.replace_groups(latest_df.drop("week"), store_item_days)

    def read(self) -> DataFrame:
        return self._latest.read().selectExpr(
            *STORE_ITEM_KEY,
            "concat('d_', day_no) as day",
            "unit_sales",
            "report_id",
            "n_reports",
        )


class LiveTopStores:
    """Maintains the top stores by revenue across all reported days, refreshed after each batch."""

    feeds = (UNIT_REPORTS,)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        calendar: SalesCalendar,
        prices: DataFrame,
        n_stores: int = REPORT_STORES,
    ):
        weekly_schema = "store_id string, week int, cents double"
        ranking_schema = "store_id string, store_revenue double, store_rank int"
        self._prices = prices
        self._n_stores = n_stores
        self._record = ReportHistory(
            spark, path, calendar, by=["store_id"], period="week"
        )
        self._weekly = SlicedTable(
            spark, f"{path}/weekly", weekly_schema, slice_by="week"
        )
        self._ranking = SlicedTable(spark, f"{path}/ranking", ranking_schema)

    def apply(self, reports: DataFrame) -> None:
        latest_df, store_weeks = self._record.add(reports)
        sales_blocks = blocks.pack_blocks(
            latest_df.filter("unit_sales > 0"),
            STORE_ITEM_KEY,
            "week",
            units="sum(unit_sales)",
        )
        item_revenue = compute_revenue(
            sales_blocks, filter_by_slices(self._prices, "week", store_weeks.slices)
        )
        weekly_revenue = item_revenue.groupBy("store_id", "week").agg(
            F.sum("cents").alias("cents")
        )
        self._weekly.replace_groups(weekly_revenue, store_weeks)
        all_weeks = self._weekly.read()
        store_revenue = all_weeks.groupBy("store_id").agg(
            total_revenue().alias("store_revenue")
        )
        self._ranking.replace(
            top_n(store_revenue, "store_revenue", self._n_stores, "store_rank")
        )

    def read(self) -> DataFrame:
        return self._ranking.read()


class LiveTopItems:
    """Maintains the top items by net units for each store and reported week."""

    feeds = (UNIT_REPORTS,)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        calendar: SalesCalendar,
        n_items: int = REPORT_ITEMS,
    ):
        schema = (
            "store_id string, week int, item_id string, units bigint, item_rank int"
        )
        self._n_items = n_items
        self._record = ReportHistory(
            spark, path, calendar, by=["store_id"], period="week"
        )
        self._rankings = SlicedTable(spark, f"{path}/rankings", schema, slice_by="week")

    def apply(self, reports: DataFrame) -> None:
        latest_df, store_weeks = self._record.add(reports)
        weekly_units = latest_df.groupBy(*PRICE_KEY).agg(
            F.sum("unit_sales").alias("units")
        )
        top_items = top_n(
            weekly_units, "units", self._n_items, "item_rank", by=["store_id", "week"]
        )
        self._rankings.replace_groups(top_items, store_weeks)

    def read(self) -> DataFrame:
        return self._rankings.read()


def stream_latest_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the report feed and return the latest daily units."""
    tables = RetailTables(spark, data_dir)
    job = LatestUnits(spark, new_scratch_path(spark, "latest-units"), tables.calendar)
    return replay(spark, job, tables)


def stream_top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the report feed and return the final ranking of top stores by revenue."""
    tables = RetailTables(spark, data_dir)
    job = LiveTopStores(
        spark, new_scratch_path(spark, "top-stores"), tables.calendar, tables.prices
    )
    return replay(spark, job, tables)


def stream_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the report feed and return the best-selling items per store and week."""
    tables = RetailTables(spark, data_dir)
    job = LiveTopItems(spark, new_scratch_path(spark, "top-items"), tables.calendar)
    return replay(spark, job, tables)
