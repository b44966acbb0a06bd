"""Item-level demand response to price: markdown lift and price elasticity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    covar_pop,
    get,
    greatest,
    least,
    lit,
    log,
    try_divide,
    var_pop,
    when,
)

from tillroll.functions.literals import isin_integers
from tillroll.functions.money import to_cents
from tillroll.keys import STORE_ITEM_KEY, PRICE_KEY
from tillroll.operators import blocks
from tillroll.operators.periods import weekly_sales
from tillroll.operators.reshape import all_days
from tillroll.operators.weekly_prices import explode_priced_weeks, weekly_price_blocks
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.tables import RetailTables

PRIOR_WEEKS = 4
MIN_CUT_PERCENT = 10
SLOPE_TOLERANCE = 1e-9


def prices_and_units(
    units: DataFrame, calendar: SalesCalendar, prices: DataFrame
) -> DataFrame:
    """Join blocks of cleaned ``prices`` to weekly ``units`` for weeks with complete sales data."""
    days = calendar.whole_week_days(all_days(units))
    full_week_prices = prices.filter(
        isin_integers("week", {calendar.day(day_no).week for day_no in days})
    )
    weekly_units = weekly_sales(units, calendar, days, "week_no").drop("n_sales")
    return blocks.join(weekly_price_blocks(full_week_prices, calendar), weekly_units)


def with_prior_week_stats(histories: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Explode arrays of weekly ``prices`` and ``units`` into rows with four-week lookback stats.

    Only priced weeks whose previous four weeks are also priced are kept. Each row has
    ``sell_price``, ``units``, ``prior_price`` (lookback minimum), ``prior_units`` (lookback mean),
    ``is_cut`` (at least 10% below ``prior_price``) and ``is_steady`` (same price all five weeks).
    """
    week_nos = [col("week_no") - lag for lag in range(PRIOR_WEEKS + 1)]
    price, *prior_prices = (get("prices", week_no) for week_no in week_nos)
    units, *prior_units = (
        coalesce(get("units", week_no), lit(0)) for week_no in week_nos
    )
    cut_threshold = to_cents("prior_price") * (100 - MIN_CUT_PERCENT)
    return (
        explode_priced_weeks(histories)
        .filter(sum(prior_prices).isNotNull())
        .withColumns(
            {
                "units": units,
                "prior_price": least(*prior_prices),
                "prior_units": sum(prior_units) / PRIOR_WEEKS,
                "is_steady": least(price, *prior_prices)
                == greatest(price, *prior_prices),
            }
        )
        .withColumn("is_cut", to_cents("sell_price") * 100 <= cut_threshold)
        .withColumn("week", calendar.week_code("week_no"))
    )


def detect_price_cuts(priced_sales: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Return the weeks in ``prices_and_units`` where a price cut began, with the sales ``lift``."""
    return (
        with_prior_week_stats(
            blocks.concat_blocks(priced_sales, STORE_ITEM_KEY, len(calendar.weeks)),
            calendar,
        )
        .filter("is_cut")
        .select(*PRICE_KEY, "sell_price", "prior_price", "units", "prior_units")
        .withColumn("lift", try_divide("units", "prior_units"))
    )


def estimate_elasticities(
    priced_sales: DataFrame, min_observations: int = 30
) -> DataFrame:
    """Regress log units on log price per item, using the ``prices_and_units`` weeks with sales.

    The model has store fixed effects, so only within-store price variation counts. The OLS slope
    is the ratio of the stores' pooled co-moments, computed exactly with two aggregations.
    """
    n_weeks = count("*")
    slope = try_divide(F.sum("co_moment"), F.sum("price_moment"))
    return (
        blocks.unpack_blocks(priced_sales, "week_no")
        .selectExpr(*STORE_ITEM_KEY, "prices as sell_price", "units")
        .filter("sell_price is not null and units > 0")
        .groupBy(*STORE_ITEM_KEY)
        .agg(
            n_weeks.alias("n_weeks"),
            (n_weeks * covar_pop(log("sell_price"), log("units"))).alias("co_moment"),
            (n_weeks * var_pop(log("sell_price"))).alias("price_moment"),
            (F.min("sell_price") < F.max("sell_price")).alias("price_varies"),
        )
        .groupBy("item_id")
        .agg(
            F.sum("n_weeks").alias("n_observations"),
            count("*").alias("n_stores"),
            when(F.abs(slope) > SLOPE_TOLERANCE, slope)
            .otherwise(0.0)
            .alias("elasticity"),
            bool_or("price_varies").alias("price_varies"),
        )
        .filter(col("price_varies") & (col("n_observations") >= min_observations))
        .drop("price_varies")
    )


def markdown_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price cut of at least 10% with its lift in unit sales."""
    tables = RetailTables(spark, data_dir)
    priced_sales = prices_and_units(tables.units, tables.calendar, tables.prices)
    return detect_price_cuts(priced_sales, tables.calendar)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of every item with at least 30 weekly observations."""
    tables = RetailTables(spark, data_dir)
    return estimate_elasticities(
        prices_and_units(tables.units, tables.calendar, tables.prices)
    )
