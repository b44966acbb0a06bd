"""Estimate store revenue by pricing only a random sample of sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, when, xxhash64

from tillroll.functions.literals import isin_integers
from tillroll.functions.money import to_amount, to_cents
from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators import blocks
from tillroll.operators.reshape import all_days, day_chunks_with_row_id
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.tables import RetailTables

DRAW_RANGE = 2**32


def estimated_revenue(
    units: DataFrame,
    calendar: SalesCalendar,
    prices: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Return each store's exact sales count, sample size and sampled revenue divided by ``fraction``.

    Each sale is sampled independently during the scan, using a hash of the seed, file name, row
    index within the file and day. A stored table therefore yields the same sample regardless of
    directory, partitioning or retries, and duplicate rows are sampled independently. Only sampled
    sales are shuffled at item level.
    """
    days = all_days(units)
    sample_hash = pmod(xxhash64(lit(seed), "name_hash", "row_index", "day"), DRAW_RANGE)
    is_sampled = sample_hash < fraction * DRAW_RANGE
    week = calendar.labels("week", days)[col("day")]
    # Null out the item and week of unsampled sales so that they aggregate to one row per store.
    sample = (
        day_chunks_with_row_id(units, days)
        .selectExpr("*", "posexplode_outer(cells) as (position, unit_sales)")
        .filter("unit_sales > 0")
        .withColumn("day", expr("offset + position"))
        .withColumns(
            {
                "item_id": when(is_sampled, col("item_id")),
                "week": when(is_sampled, week),
            }
        )
        .groupBy(*STORE_ITEM_KEY, "week")
        .agg(F.sum("unit_sales").alias("units"), count("*").alias("n_sales"))
    )
    prices_in_range = prices.filter(
        isin_integers("week", {calendar.day(day_no).week for day_no in days})
    )
    prices_in_cents = prices_in_range.withColumn("cents", to_cents("sell_price"))
    price_blocks = blocks.pack_blocks(
        prices_in_cents, STORE_ITEM_KEY, "week", cents="sum(cents)"
    )
    revenue_cents = expr("coalesce(sum(units * cents[slot]), 0)")
    return (
        blocks.join(blocks.with_slot(sample, "week"), price_blocks)
        .groupBy("store_id")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            expr("sum(if(week is null, 0, n_sales))").alias("n_sampled"),
            to_amount(revenue_cents / fraction).alias("estimated_revenue"),
        )
    )


def sampled_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's revenue from a 10% sample of its sales."""
    tables = RetailTables(spark, data_dir)
    return estimated_revenue(tables.units, tables.calendar, tables.prices)
