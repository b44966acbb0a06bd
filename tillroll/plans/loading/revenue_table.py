"""Materialized weekly store revenue, refreshed incrementally as prices change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.literals import isin_integers
from tillroll.operators.joins import null_safe_join
from tillroll.operators.price_edits import apply_price_edits, valid_changes
from tillroll.operators.reshape import all_days
from tillroll.operators.revenue import total_revenue, compute_weekly_revenue
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.sliced_table import SlicedTable, collect_distinct_slices
from tillroll.sources.tables import RetailTables

REVENUE_SCHEMA = "store_id string, week int, revenue double"


class WeeklyRevenueTable:
    """A table of ``store_id, week, revenue`` for every store and week with sales."""

    def __init__(self, units: DataFrame, calendar: SalesCalendar, path: str):
        self._units = units
        self._calendar = calendar
        self._stored = SlicedTable(
            units.sparkSession, path, REVENUE_SCHEMA, slice_by="week"
        )

    def rebuild(self, prices: DataFrame) -> None:
        self._stored.replace(self._revenue(prices, all_days(self._units)))

    def refresh(self, prices: DataFrame, changes: DataFrame) -> list[int]:
        """Recompute the weeks affected by valid ``changes`` and return those weeks.

        ``prices`` must already include these and all earlier changes. Only the day columns and
        prices of the affected weeks are read. The weeks are replaced atomically, so an interrupted
        refresh is safe to retry.
        """
        week_by_day = {
            day_no: self._calendar.day(day_no).week for day_no in all_days(self._units)
        }
        relevant_changes = valid_changes(changes).filter(
            isin_integers("week", set(week_by_day.values()))
        )
        affected_weeks = collect_distinct_slices(relevant_changes, "week")
        if affected_weeks:
            days = [
                day_no for day_no, week in week_by_day.items() if week in affected_weeks
            ]
            self._stored.replace(self._revenue(prices, days), affected_weeks)
        return affected_weeks

    def read(self) -> DataFrame:
        return self._stored.read()

    def _revenue(self, prices: DataFrame, days: Sequence[int]) -> DataFrame:
        weekly_revenue = compute_weekly_revenue(
            self._units, self._calendar, prices, days
        )
        return weekly_revenue.groupBy("store_id", "week").agg(
            total_revenue().alias("revenue")
        )


def weekly_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly revenue, refresh it with all price changes, and return old and new values."""
    tables = RetailTables(spark, data_dir)
    table = WeeklyRevenueTable(
        tables.units, tables.calendar, new_scratch_path(spark, "weekly-revenue")
    )
    table.rebuild(tables.prices)
    before = table.read().withColumnRenamed("revenue", "old_revenue")
    current_prices = apply_price_edits(
        tables.prices, valid_changes(tables.price_changes)
    )
    table.refresh(current_prices, tables.price_changes)
    after = table.read().withColumnRenamed("revenue", "new_revenue")
    return null_safe_join(before, after, ["store_id", "week"])
