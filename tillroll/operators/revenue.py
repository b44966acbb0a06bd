"""Revenue calculation from sales and weekly prices.

A sale is a positive value in a day column. Its revenue is units times ``sell_price``, summed over
all price rows with the same store, item and week. Duplicate rows all count, ids must match exactly,
and null join keys never match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.functions.literals import create_lookup_df, isin_integers
from tillroll.functions.money import to_amount, to_cents
from tillroll.keys import STORE_ITEM_KEY, PRICE_KEY
from tillroll.operators import blocks
from tillroll.operators.joins import hint_sort_merge
from tillroll.operators.periods import (
    group_days,
    label_schema,
    pack_sales,
    partial_period_sales,
)
from tillroll.sources.calendar import SalesCalendar


def filter_through_week(df: DataFrame, last_week: int) -> DataFrame:
    """Keep rows whose ``week`` code is at most ``last_week``. The filter is pushed down to the scan."""
    return df.filter(col("week") <= last_week)


def attach_week(sales: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Add the ``week`` of each row's ``day``, or null if the day is not in the calendar."""
    return sales.join(calendar.day_weeks(), "day", "left")


def attach_prices(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join sales to prices, returning one row per match. Unmatched sales get a null price."""
    return sales.join(hint_sort_merge(prices), list(PRICE_KEY), "left")


def with_total_price(priced_sales: DataFrame) -> DataFrame:
    """Add ``total_price``, the unrounded value of each sale line."""
    return priced_sales.withColumn("total_price", col("unit_sales") * col("sell_price"))


def compute_revenue(
    sales_blocks: DataFrame, prices: DataFrame, position_col: str = "week"
) -> DataFrame:
    """Join blocks of ``units`` to prices and unpack them, adding ``n_prices`` and revenue in ``cents``.

    The sum over all matches is sum(units) * sum(prices), so both sides are aggregated before the
    join. This avoids fan-out and skew from duplicate keys. ``cents`` is null if there is no price.
    """
    prices_in_cents = prices.filter("sell_price is not null").withColumn(
        "cents", to_cents("sell_price")
    )
    price_blocks = blocks.pack_blocks(
        prices_in_cents,
        STORE_ITEM_KEY,
        position_col,
        unit_cents="sum(cents)",
        n_prices="count(*)",
    )
    return (
        blocks.unpack_blocks(blocks.join(sales_blocks, price_blocks), position_col)
        .filter("units is not null")
        .selectExpr("* except (unit_cents)", "units * unit_cents as cents")
    )


def compute_weekly_revenue(
    units: DataFrame,
    calendar: SalesCalendar,
    prices: DataFrame,
    days: Sequence[int],
    periods: Sequence[str] = (),
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Compute revenue for each store, item and week with at least one sale in ``days``.

    Rows are also grouped by the calendar labels ``periods`` and the id columns ``attributes``.
    ``units`` and ``n_sales`` count each sale once, regardless of how many prices it matches.
    See ``compute_revenue`` for the revenue columns.
    """
    id_cols = [*STORE_ITEM_KEY, *attributes]
    label_cols = ["week", *periods]
    partial_sales = partial_period_sales(units, calendar, days, label_cols, id_cols)
    week_parts = [
        {"part_no": part_no, **dict(zip(label_cols, values))}
        for part_no, values in enumerate(group_days(calendar, days, label_cols))
    ]
    prices_in_range = prices.filter(
        isin_integers("week", {part["week"] for part in week_parts} - {None})
    )
    if not periods:
        return compute_revenue(
            pack_sales(partial_sales, id_cols, "week"), prices_in_range
        )

    # A week that spans two periods is split into two parts, and its prices apply to both.
    part_lookup = create_lookup_df(
        units.sparkSession, week_parts, f"part_no int, {label_schema(label_cols)}"
    )
    sales_blocks = pack_sales(
        partial_sales.join(part_lookup, label_cols), id_cols, "part_no"
    )
    revenue = compute_revenue(
        sales_blocks, prices_in_range.join(part_lookup, "week"), "part_no"
    )
    return revenue.join(part_lookup, "part_no").drop("part_no")


def total_revenue() -> Column:
    """Sum ``compute_revenue`` output into an amount rounded to cents, or null if no sale has a price."""
    return to_amount(F.sum("cents"))
