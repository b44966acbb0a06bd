"""Line-level breakdown of the revenue report, from the wide table to the value of each sale.

The report itself aggregates by week and never builds these rows. Use them to drill into a figure.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.keys import PRICE_KEY
from tillroll.operators.reshape import (
    first_days,
    filter_positive_sales,
    select_days,
    to_long,
)
from tillroll.operators.revenue import (
    attach_prices,
    attach_week,
    filter_through_week,
    with_total_price,
)
from tillroll.plans.reports.rankings import REPORT_DAYS
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.tables import RetailTables

LINE_IDS = ("item_id", "store_id")


def sale_lines(units: DataFrame, n_days: int = REPORT_DAYS) -> DataFrame:
    """Return ``item_id, store_id, day, unit_sales`` for positive sales in the first ``n_days``."""
    return filter_positive_sales(to_long(units, first_days(n_days), LINE_IDS))


def priced_sale_lines(
    units: DataFrame,
    calendar: SalesCalendar,
    prices: DataFrame,
    n_days: int = REPORT_DAYS,
) -> DataFrame:
    """Add the week to ``sale_lines`` and left join prices.

    Each line appears once per matching price, or once with a null price if there is no match.
    """
    filtered_prices = filter_through_week(prices, calendar.day(n_days).week)
    priced_sales = attach_prices(
        attach_week(sale_lines(units, n_days), calendar), filtered_prices
    )
    return priced_sales.select(*PRICE_KEY, "day", "unit_sales", "sell_price")


def first_n_day_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select item, store and the first 100 day columns from the wide table."""
    return select_days(
        RetailTables(spark, data_dir).units, first_days(REPORT_DAYS), LINE_IDS
    )


def unpivot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the first 100 day columns without filtering any values."""
    return to_long(
        RetailTables(spark, data_dir).units, first_days(REPORT_DAYS), LINE_IDS
    )


def positive_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale in the first 100 days."""
    return sale_lines(RetailTables(spark, data_dir).units)


def sales_with_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale in the first 100 days with its calendar week."""
    tables = RetailTables(spark, data_dir)
    return attach_week(sale_lines(tables.units), tables.calendar)


def prices_until_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices through the week containing day 100."""
    tables = RetailTables(spark, data_dir)
    return filter_through_week(tables.prices, tables.calendar.day(REPORT_DAYS).week)


def sales_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale in the first 100 days with its week and price."""
    tables = RetailTables(spark, data_dir)
    return priced_sale_lines(tables.units, tables.calendar, tables.prices)


def sales_with_total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale in the first 100 days with its week, unit price and total price."""
    return with_total_price(sales_with_prices(spark, data_dir))
