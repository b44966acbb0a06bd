"""Sales that the revenue reports double-count or omit because of duplicate or missing prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillroll.functions.money import to_amount, to_cents
from tillroll.keys import STORE_ITEM_KEY, PRICE_KEY
from tillroll.operators import blocks
from tillroll.operators.joins import hint_sort_merge
from tillroll.operators.periods import weekly_sales
from tillroll.operators.reshape import all_days
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.tables import RetailTables

UNPRICED_REASON_SQL = """case
    when store_id is null or item_id is null then 'null_key'
    when pair_listed is null then 'pair_unknown'
    when has_price is null then 'week_missing'
    else 'price_null'
end"""


def find_duplicate_prices(
    units: DataFrame, calendar: SalesCalendar, prices: DataFrame
) -> DataFrame:
    """Return each store, item and week with multiple price rows, along with its units sold.

    ``excess_revenue`` is the reported revenue minus the revenue from counting each sale once at
    the highest price.
    """
    non_null_prices = prices.dropna(subset=[*PRICE_KEY, "sell_price"])
    key_counts = blocks.pack_blocks(
        non_null_prices, STORE_ITEM_KEY, "week", n_rows="count(*)"
    )
    sales_blocks = weekly_sales(units, calendar, all_days(units)).drop("n_sales")
    duplicates = blocks.join(key_counts.filter("array_max(n_rows) > 1"), sales_blocks)
    price_counts = blocks.pack_blocks(
        non_null_prices, [*STORE_ITEM_KEY, "sell_price"], "week", n_copies="count(*)"
    )
    cents = to_cents("sell_price")
    units_sold = expr("coalesce(max(units), 0)")
    excess_cents = units_sold * (F.sum(col("n_copies") * cents) - F.max(cents))
    return (
        blocks.unpack_blocks(blocks.join(price_counts, duplicates, "inner"), "week")
        .filter("n_rows > 1 and n_copies > 0")
        .groupBy(*PRICE_KEY, "n_rows")
        .agg(
            count("*").alias("n_prices"),
            F.min("sell_price").alias("min_price"),
            F.max("sell_price").alias("max_price"),
            units_sold.alias("units"),
            to_amount(excess_cents).alias("excess_revenue"),
        )
    )


def find_unpriced_sales(
    units: DataFrame, calendar: SalesCalendar, prices: DataFrame
) -> DataFrame:
    """Aggregate sales with no price, and therefore no revenue, by store, item and ``reason``."""
    sales_blocks = weekly_sales(units, calendar, all_days(units))
    price_blocks = blocks.pack_blocks(
        prices, STORE_ITEM_KEY, "week", has_price="bool_or(sell_price is not null)"
    )
    listed_pairs = (
        prices.select(*STORE_ITEM_KEY).distinct().withColumn("pair_listed", lit(True))
    )
    return (
        blocks.unpack_blocks(blocks.join(sales_blocks, price_blocks), "week")
        .filter("units > 0 and has_price is not true")
        .groupBy(*STORE_ITEM_KEY, "has_price")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.sum("units").alias("units"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
        )
        .join(hint_sort_merge(listed_pairs), list(STORE_ITEM_KEY), "left")
        .withColumn("reason", expr(UNPRICED_REASON_SQL))
        .select(
            *STORE_ITEM_KEY, "reason", "n_sales", "units", "first_week", "last_week"
        )
    )


def price_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate price keys and the excess revenue caused by their join fan-out."""
    tables = RetailTables(spark, data_dir)
    return find_duplicate_prices(tables.units, tables.calendar, tables.prices)


def unpriced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales without a price and the reason it is missing."""
    tables = RetailTables(spark, data_dir)
    return find_unpriced_sales(tables.units, tables.calendar, tables.prices)
