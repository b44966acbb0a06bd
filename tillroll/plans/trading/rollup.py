"""Yearly totals at every level of the store and product hierarchies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.hierarchy import NODE, PARENT_IDS, explode_hierarchy_levels
from tillroll.operators.reshape import all_days
from tillroll.operators.revenue import total_revenue, compute_weekly_revenue
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.tables import RetailTables


def yearly_rollup(
    units: DataFrame, calendar: SalesCalendar, prices: DataFrame
) -> DataFrame:
    """Aggregate units and revenue by year at all twelve hierarchy levels.

    Every level sums to the same totals. Weekly rows are pre-aggregated by year before being
    exploded across the levels.
    """
    yearly_totals = (
        compute_weekly_revenue(
            units, calendar, prices, all_days(units), ["sales_year"], PARENT_IDS
        )
        .groupBy("sales_year", *STORE_ITEM_KEY, *PARENT_IDS)
        .agg(F.sum("units").alias("units"), F.sum("cents").alias("cents"))
    )
    return (
        explode_hierarchy_levels(yearly_totals)
        .groupBy("sales_year", *NODE)
        .agg(F.sum("units").alias("units"), total_revenue().alias("revenue"))
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly units and revenue from store-item level to the whole chain."""
    tables = RetailTables(spark, data_dir)
    return yearly_rollup(tables.units, tables.calendar, tables.prices)
