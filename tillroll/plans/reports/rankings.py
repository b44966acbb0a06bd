"""Standard reports: top stores by revenue and top-selling items per store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    raise_error,
    size,
    when,
)

from tillroll.functions import arrays
from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.ranking import rank_all, top_n
from tillroll.operators.reshape import (
    ROW_ID_COLUMNS,
    all_days,
    first_days,
    pack_days,
    day_chunks_with_row_id,
)
from tillroll.operators.revenue import total_revenue, compute_weekly_revenue
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.tables import RetailTables

# The standard reports cover the first 100 days and list the top 5 stores and top 2 items per store.
REPORT_DAYS = 100
REPORT_STORES = 5
REPORT_ITEMS = 2

ITEM_TOTAL = "sum_n_days_item_sales"


def revenue_by_store(
    units: DataFrame, calendar: SalesCalendar, prices: DataFrame, days: Sequence[int]
) -> DataFrame:
    """Aggregate ``n_sales``, ``units`` and ``store_revenue`` for each store with sales in ``days``.

    Raises if the calendar does not cover the last day, which would otherwise silently drop revenue.
    """
    calendar.day(days[-1])
    return (
        compute_weekly_revenue(units, calendar, prices, days)
        .groupBy("store_id")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.sum("units").alias("units"),
            total_revenue().alias("store_revenue"),
        )
    )


def top_stores(
    units: DataFrame,
    calendar: SalesCalendar,
    prices: DataFrame,
    n_days: int = REPORT_DAYS,
    n_stores: int = REPORT_STORES,
) -> DataFrame:
    """Return the top stores by revenue over the first ``n_days`` days.

    Output columns: ``store_id, store_revenue, store_rank``.
    """
    revenue = revenue_by_store(units, calendar, prices, first_days(n_days))
    ranked = top_n(revenue, "store_revenue", n_stores, "store_rank")
    return ranked.select("store_id", "store_revenue", "store_rank")


def row_totals(
    units: DataFrame, n_days: int = REPORT_DAYS, total_type: str = "int"
) -> DataFrame:
    """Sum net units over the first ``n_days`` days. The sum is row-wise, so it needs no shuffle.

    Product returns reduce the total, and any null value makes it null. A total that overflows
    ``total_type`` raises an error.
    """
    totals = pack_days(units, first_days(n_days)).withColumn(
        "total", arrays.total("cells")
    )
    return totals.select(
        *STORE_ITEM_KEY, _checked_cast("total", total_type).alias(ITEM_TOTAL)
    )


def top_items(
    units: DataFrame, n_days: int = REPORT_DAYS, n_items: int = REPORT_ITEMS
) -> DataFrame:
    """Return the top rows per store by ``row_totals``, with their ``item_rank``."""
    return top_n(
        row_totals(units, n_days), ITEM_TOTAL, n_items, "item_rank", by=["store_id"]
    )


def early_and_overall_totals(units: DataFrame, n_days: int = REPORT_DAYS) -> DataFrame:
    """Return ``row_totals`` along with the total over all days and the count of null days.

    Any null day makes the overall total null. Only three values per row and year are shuffled.
    """
    early_total = arrays.sum_slice("cells", 1, greatest(n_days - col("offset"), lit(0)))
    null_count = size("cells") - size(array_compact("cells"))
    return (
        day_chunks_with_row_id(units, all_days(units))
        .withColumns({"early": early_total, "overall": arrays.total("cells")})
        .withColumn("null_days", when(isnull("overall"), null_count).otherwise(0))
        .groupBy(*ROW_ID_COLUMNS, *STORE_ITEM_KEY)
        .agg(
            expr("if(count(early) = count(*), sum(early), null) as early"),
            expr("if(count(overall) = count(*), sum(overall), null) as sum_all_days"),
            expr("int(sum(null_days)) as null_days"),
        )
        .select(
            *STORE_ITEM_KEY,
            _checked_cast("early", "int").alias(ITEM_TOTAL),
            "sum_all_days",
            "null_days",
        )
    )


def _checked_cast(total_col: str, total_type: str) -> Column:
    """Cast a total to ``total_type``, raising an error with the row's key on overflow.

    Totals are accumulated in 64 bits, so only the final result has to fit.
    """
    row_key = concat_ws("/", *STORE_ITEM_KEY)
    overflow_error = raise_error(
        format_string(f"The units of %s overflow {total_type}", row_key)
    )
    return when(
        isnotnull(total_col),
        coalesce(col(total_col).try_cast(total_type), overflow_error),
    )


def store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per store for the first 100 days."""
    tables = RetailTables(spark, data_dir)
    days = first_days(REPORT_DAYS)
    revenue = revenue_by_store(tables.units, tables.calendar, tables.prices, days)
    return revenue.select("store_id", "store_revenue")


def store_revenue_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, revenue and rank per store over the full history."""
    tables = RetailTables(spark, data_dir)
    revenue = revenue_by_store(
        tables.units, tables.calendar, tables.prices, all_days(tables.units)
    )
    return rank_all(revenue, "store_revenue", "store_rank")


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each row's units over the first 100 days and over all days."""
    return early_and_overall_totals(RetailTables(spark, data_dir).units)
