"""Cleaned prices for price analysis jobs, deduplicated to one per store, item and week.

The cleaned price is the highest positive price for a non-null store-item key in a calendar week.
Weeks are indexed by ``week_no``, which is continuous across year boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillroll.keys import STORE_ITEM_NOT_NULL, STORE_ITEM_KEY
from tillroll.operators import blocks
from tillroll.sources.calendar import SalesCalendar


def weekly_price_blocks(prices: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Pack each store-item pair's cleaned ``prices`` into blocks indexed by week number."""
    valid_prices = prices.filter(f"{STORE_ITEM_NOT_NULL} and sell_price > 0").join(
        calendar.week_numbers(), "week"
    )
    return blocks.pack_blocks(
        valid_prices, STORE_ITEM_KEY, "week_no", prices="max(sell_price)"
    )


def price_histories(prices: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """``store_id, item_id, prices``: an array with each week's clean price, or null without one."""
    return blocks.concat_blocks(
        weekly_price_blocks(prices, calendar), STORE_ITEM_KEY, len(calendar.weeks)
    )


def explode_priced_weeks(histories: DataFrame) -> DataFrame:
    """Explode each price history into one row per ``week_no`` with a non-null ``sell_price``.

    The arrays stay in the row, so earlier weeks can be looked up without a window or a sort.
    """
    weeks = histories.selectExpr(
        "*", "posexplode_outer(prices) as (week_no, sell_price)"
    )
    return weeks.filter("sell_price is not null")


def price_runs(histories: DataFrame) -> DataFrame:
    """Run-length encode each price history from its first to its last priced week.

    Each run has its starting ``week_no``, its length ``n_weeks``, its ``sell_price`` (null for a
    gap) and the ``previous_price`` from the preceding week.
    """
    change_points_sql = "filter(sequence(0, size(prices)), i -> not get(prices, i) <=> get(prices, i - 1))"
    return (
        histories.withColumn("changes", expr(change_points_sql))
        .selectExpr("*", "posexplode_outer(changes) as (number, week_no)")
        .selectExpr(
            *STORE_ITEM_KEY,
            "week_no",
            "get(changes, number + 1) - week_no as n_weeks",
            "get(prices, week_no) as sell_price",
            "get(prices, week_no - 1) as previous_price",
        )
        .filter("n_weeks is not null")
    )
