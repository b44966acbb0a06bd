"""Price outliers that suggest data entry errors, and the revenue report on repaired inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, coalesce, col, expr, lit, sort_array

from tillroll.functions.literals import isin_integers
from tillroll.functions.money import to_amount, to_cents
from tillroll.keys import STORE_ITEM_KEY, PRICE_KEY
from tillroll.operators import blocks
from tillroll.operators.joins import null_safe_join
from tillroll.operators.periods import weekly_sales
from tillroll.operators.ranking import rank_all
from tillroll.operators.reshape import all_days, first_days, select_days
from tillroll.operators.revenue import (
    total_revenue,
    filter_through_week,
    compute_weekly_revenue,
)
from tillroll.operators.weekly_prices import (
    price_runs,
    explode_priced_weeks,
    weekly_price_blocks,
)
from tillroll.plans.audit.id_spellings import normal_form
from tillroll.plans.reports.rankings import REPORT_DAYS
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.tables import RetailTables


def find_price_outliers(
    units: DataFrame, calendar: SalesCalendar, prices: DataFrame, factor: int = 5
) -> DataFrame:
    """Find weekly prices at least ``factor`` times higher or lower than ``usual_price``.

    ``usual_price`` is the lower median of the store-item pair's weekly prices.
    ``misstated_revenue`` is the week's revenue minus its revenue at that median price.
    """
    sales_blocks = weekly_sales(units, calendar, all_days(units), "week_no").drop(
        "n_sales"
    )
    prices_with_sales = blocks.join(weekly_price_blocks(prices, calendar), sales_blocks)
    histories = (
        blocks.concat_blocks(prices_with_sales, STORE_ITEM_KEY, len(calendar.weeks))
        .withColumn("rising", sort_array(array_compact("prices")))
        .selectExpr(
            "* except (rising)", "rising[int((size(rising) - 1) div 2)] as usual_price"
        )
    )
    cents = to_cents("sell_price")
    median_cents = to_cents("usual_price")
    return (
        explode_priced_weeks(histories)
        .filter((cents >= factor * median_cents) | (factor * cents <= median_cents))
        .withColumn("week", calendar.week_code("week_no"))
        .selectExpr(
            *PRICE_KEY,
            "sell_price",
            "usual_price",
            "coalesce(units[week_no], 0) as units",
        )
        .withColumn(
            "misstated_revenue", to_amount(col("units") * (cents - median_cents))
        )
    )


def repair_units(units: DataFrame, days: range) -> DataFrame:
    """Select the store, item and ``days`` columns, normalise the ids and deduplicate the rows."""
    return _normalise_ids(select_days(units, days)).distinct()


def repair_prices(
    prices: DataFrame, calendar: SalesCalendar, last_week: int
) -> DataFrame:
    """Return one cleaned price per normalised store-item key and week, through ``last_week``.

    Missing prices are forward-filled only if a later week has a price. Prices after ``last_week``
    are therefore reduced to one sentinel row per store and item, marking that a later price exists.
    """
    later_weeks = [week for week in calendar.weeks if week > last_week]
    later_priced_pairs = prices.filter(
        isin_integers("week", later_weeks) & (col("sell_price") > 0)
    ).select(*STORE_ITEM_KEY)
    sentinel_cols = {
        "week": lit(min(later_weeks, default=None)),
        "sell_price": lit(1.0),
    }
    prices_with_sentinels = filter_through_week(prices, last_week).unionByName(
        later_priced_pairs.distinct().withColumns(sentinel_cols)
    )
    price_blocks = weekly_price_blocks(_normalise_ids(prices_with_sentinels), calendar)
    n_weeks = len(calendar.weeks) - len(later_weeks) + 1
    runs = price_runs(blocks.concat_blocks(price_blocks, STORE_ITEM_KEY, n_weeks))
    filled_prices = runs.withColumn(
        "weeks_on", expr("explode(sequence(0, n_weeks - 1))")
    ).select(
        *STORE_ITEM_KEY,
        calendar.week_code("week_no + weeks_on").alias("week"),
        coalesce("sell_price", "previous_price").alias("sell_price"),
    )
    return filter_through_week(filled_prices, last_week)


def revenue_after_repairs(
    units: DataFrame,
    calendar: SalesCalendar,
    prices: DataFrame,
    n_days: int = REPORT_DAYS,
) -> DataFrame:
    """Return each store's revenue and rank from repaired inputs, alongside its reported revenue.

    Reported revenue is summed over all spellings of the store id.
    """
    days = first_days(n_days)
    reported_revenue = (
        compute_weekly_revenue(units, calendar, prices, days)
        .groupBy(normal_form("store_id").alias("store_id"))
        .agg(total_revenue().alias("reported_revenue"))
    )
    clean_prices = repair_prices(prices, calendar, calendar.day(n_days).week)
    repaired_revenue = (
        compute_weekly_revenue(repair_units(units, days), calendar, clean_prices, days)
        .groupBy("store_id")
        .agg(total_revenue().alias("repaired_revenue"))
    )
    comparison = null_safe_join(reported_revenue, repaired_revenue, ["store_id"])
    return rank_all(comparison, "repaired_revenue", "repaired_rank")


def _normalise_ids(df: DataFrame) -> DataFrame:
    return df.withColumns({name: normal_form(name) for name in STORE_ITEM_KEY})


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly prices at least 5x higher or lower than the median, with the misstated revenue."""
    tables = RetailTables(spark, data_dir)
    return find_price_outliers(tables.units, tables.calendar, tables.prices)


def repaired_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by 100-day revenue after normalising ids, deduplicating and filling price gaps."""
    tables = RetailTables(spark, data_dir)
    return revenue_after_repairs(tables.units, tables.calendar, tables.prices)
