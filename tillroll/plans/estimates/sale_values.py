"""Percentiles of daily revenue per store-item pair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, rint, when

from tillroll.functions.money import to_amount, to_cents
from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators import blocks
from tillroll.operators.ranking import with_preceding_total
from tillroll.operators.reshape import all_days, explode_days, filter_positive_sales
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.scratch import checkpoint
from tillroll.sources.tables import RetailTables


def value_histogram(
    units: DataFrame, calendar: SalesCalendar, prices: DataFrame
) -> DataFrame:
    """Count joined sale-price pairs by store and revenue, as ``store_id, cents, n_values``.

    Duplicate sales and prices are pre-aggregated into counts, which are multiplied after the join.
    """
    days = all_days(units)
    week = element_at(calendar.labels("week", days), col("day_no"))
    sales = filter_positive_sales(explode_days(units, days)).withColumn("week", week)
    sales_blocks = blocks.pack_blocks(
        sales, [*STORE_ITEM_KEY, "unit_sales"], "week", n_sales="count(*)"
    )
    valid_prices = prices.filter("sell_price is not null")
    price_blocks = blocks.pack_blocks(
        valid_prices, [*STORE_ITEM_KEY, "sell_price"], "week", n_prices="count(*)"
    )
    return (
        blocks.unpack_blocks(blocks.join(sales_blocks, price_blocks, "inner"), "week")
        .filter("n_sales > 0 and n_prices > 0")
        .groupBy(
            "store_id", rint(col("unit_sales") * to_cents("sell_price")).alias("cents")
        )
        .agg(expr("sum(n_sales * n_prices)").alias("n_values"))
    )


def value_percentiles(
    histogram: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each store's ``n_values`` and its nearest-rank percentiles as ``p<n>`` columns.

    Sale amounts have low cardinality, so a histogram in cents is about as small as a quantile
    sketch. Unlike Spark's sketches, it supports counts as weights and gives exact results.
    """

    def percentile(percent: int) -> Column:
        reaches_rank = expr(
            f"100 * (group_total - total_above) >= {percent} * group_total"
        )
        return to_amount(F.min(when(reaches_rank, col("cents")))).alias(f"p{percent}")

    return (
        with_preceding_total(
            checkpoint(histogram), "cents", "n_values", by=["store_id"]
        )
        .groupBy("store_id")
        .agg(F.sum("n_values").alias("n_values"), *map(percentile, percents))
    )


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, 90th and 99th percentile of sale value for each store."""
    tables = RetailTables(spark, data_dir)
    return value_percentiles(
        value_histogram(tables.units, tables.calendar, tables.prices)
    )
