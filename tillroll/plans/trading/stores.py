"""Store reports: weekly revenue, monthly rankings, year-over-year growth and revenue bridge.

Each window partition holds one store's weeks or months, so its size is bounded by the calendar.
"""

from calendar import monthrange

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, rint, when

from tillroll.functions.money import to_amount
from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.periods import group_days
from tillroll.operators.ranking import rank_all
from tillroll.operators.reshape import all_days, chunks, last_days
from tillroll.operators.revenue import total_revenue, compute_weekly_revenue
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.tables import RetailTables

MONTH_NO = "year(month_start) * 12 + month(month_start)"
AMOUNT_TOLERANCE = 1e-6


def weekly_trading(
    units: DataFrame, calendar: SalesCalendar, prices: DataFrame
) -> DataFrame:
    """Compute weekly units and revenue per store, with prior-week revenue and a running total."""
    store_window = Window.partitionBy("store_id").orderBy("week_no")
    return (
        compute_weekly_revenue(units, calendar, prices, all_days(units))
        .groupBy("store_id", "week")
        .agg(F.sum("units").alias("units"), rint(F.sum("cents")).alias("cents"))
        .join(calendar.week_numbers(), "week")
        .select(
            "store_id",
            "week",
            "units",
            to_amount("cents").alias("revenue"),
            to_amount(F.max("cents").over(store_window.rangeBetween(-1, -1))).alias(
                "previous_revenue"
            ),
            to_amount(F.sum("cents").over(store_window)).alias("running_revenue"),
        )
    )


def monthly_top_stores(
    units: DataFrame, calendar: SalesCalendar, prices: DataFrame, n_stores: int = 5
) -> DataFrame:
    """Return each month's top stores by revenue, with their prior-month rank among all stores."""
    revenue = (
        compute_weekly_revenue(
            units, calendar, prices, all_days(units), periods=["month_start"]
        )
        .groupBy("month_start", "store_id")
        .agg(total_revenue().alias("revenue"))
    )
    prior_month_window = (
        Window.partitionBy("store_id").orderBy(expr(MONTH_NO)).rangeBetween(-1, -1)
    )
    return (
        rank_all(revenue, "revenue", "store_rank", by=["month_start"])
        .withColumn("previous_rank", F.max("store_rank").over(prior_month_window))
        .filter(col("store_rank") <= n_stores)
    )


def comparable_growth(
    units: DataFrame, calendar: SalesCalendar, prices: DataFrame
) -> DataFrame:
    """Compute year-over-year same-store revenue growth by state and complete month.

    A store is included only if it has positive revenue for that month in both years.
    """
    days = _get_complete_month_days(calendar, all_days(units))
    store_window = Window.partitionBy("state_id", "store_id").orderBy(expr(MONTH_NO))
    return (
        compute_weekly_revenue(
            units, calendar, prices, days, ["month_start"], attributes=["state_id"]
        )
        .groupBy("state_id", "store_id", "month_start")
        .agg(rint(F.sum("cents")).alias("cents"))
        .filter("cents > 0")
        .withColumn(
            "prior_cents", F.max("cents").over(store_window.rangeBetween(-12, -12))
        )
        .filter("prior_cents is not null")
        .groupBy("state_id", "month_start")
        .agg(
            count("*").alias("n_stores"),
            total_revenue().alias("revenue"),
            to_amount(F.sum("prior_cents")).alias("prior_revenue"),
            (F.sum("cents") / F.sum("prior_cents")).alias("growth_ratio"),
        )
    )


def _get_complete_month_days(calendar: SalesCalendar, days: range) -> list[int]:
    return [
        days[position]
        for (month,), positions in group_days(calendar, days, ["month_start"]).items()
        if len(positions) == monthrange(month.year, month.month)[1]
        for position in positions
    ]


def revenue_bridge(
    units: DataFrame, calendar: SalesCalendar, prices: DataFrame, period_days: int = 364
) -> DataFrame:
    """Decompose each store's revenue change between the last two periods into four components.

    Current revenue equals base revenue, minus dropped-item revenue, plus new-item revenue, plus the
    volume and price effects of items sold in both periods. The volume effect is the change in units
    valued at the base period's average price; the price effect is the remainder.
    """
    periods = chunks(last_days(units, 2 * period_days), period_days)
    base_sales, current_sales = (
        compute_weekly_revenue(units, calendar, prices, days)
        .filter("cents is not null")
        .selectExpr(
            *STORE_ITEM_KEY, f"cents as r{period}", f"units * n_prices as u{period}"
        )
        for period, days in enumerate(periods)
    )
    return (
        base_sales.unionByName(current_sales, allowMissingColumns=True)
        .groupBy(*STORE_ITEM_KEY)
        .agg(*[F.sum(name).alias(name) for name in ("r0", "u0", "r1", "u1")])
        .groupBy("store_id")
        .agg(
            _sum_amount("r0").alias("base_revenue"),
            _sum_amount("r1").alias("current_revenue"),
            _sum_amount("if(u1 is null, r0, 0)").alias("dropped_revenue"),
            _sum_amount("if(u0 is null, r1, 0)").alias("new_revenue"),
            _sum_amount("(u1 - u0) * r0 / u0").alias("volume_effect"),
            _sum_amount("r1 - u1 * r0 / u0").alias("price_effect"),
        )
    )


def _sum_amount(cents_expr: str) -> Column:
    amount = expr(f"sum({cents_expr}) / 100")
    return when(F.abs(amount) > AMOUNT_TOLERANCE, amount).otherwise(0.0)


def weekly_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly trading report for each store."""
    tables = RetailTables(spark, data_dir)
    return weekly_trading(tables.units, tables.calendar, tables.prices)


def top_stores_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stores by revenue for each month."""
    tables = RetailTables(spark, data_dir)
    return monthly_top_stores(tables.units, tables.calendar, tables.prices)


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-store revenue growth by state and month."""
    tables = RetailTables(spark, data_dir)
    return comparable_growth(tables.units, tables.calendar, tables.prices)


def price_volume_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's revenue bridge between the last two 52-week periods."""
    tables = RetailTables(spark, data_dir)
    return revenue_bridge(tables.units, tables.calendar, tables.prices)
