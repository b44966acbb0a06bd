"""Item reports: revenue and department rankings, ABC classification and best-seller tenure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint, try_divide, when

from tillroll.functions.arrays import to_exact_decimal
from tillroll.functions.money import to_amount
from tillroll.keys import STORE_ITEM_NOT_NULL, STORE_ITEM_KEY
from tillroll.operators import blocks
from tillroll.operators.periods import partial_period_sales, weekly_sales
from tillroll.operators.ranking import top_n, with_preceding_total
from tillroll.operators.reshape import all_days
from tillroll.operators.revenue import compute_weekly_revenue
from tillroll.operators.runs import consecutive_runs
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.scratch import checkpoint
from tillroll.sources.tables import RetailTables


def top_earners(
    units: DataFrame, calendar: SalesCalendar, prices: DataFrame, n_items: int = 2
) -> DataFrame:
    """Return each store's top items by revenue, with their share of the store's total revenue."""
    item_revenue = _aggregate_revenue_cents(units, calendar, prices, STORE_ITEM_KEY)
    store_revenue = item_revenue.groupBy("store_id").agg(
        F.sum("cents").alias("store_cents")
    )
    return (
        top_n(item_revenue, "cents", n_items, "item_rank", by=["store_id"])
        .join(store_revenue, "store_id")
        .select(
            *STORE_ITEM_KEY,
            to_amount("cents").alias("revenue"),
            "item_rank",
            try_divide("cents", "store_cents").alias("revenue_share"),
        )
    )


def classify_abc(
    units: DataFrame,
    calendar: SalesCalendar,
    prices: DataFrame,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Classify items with positive revenue as A, B or C by cumulative revenue share.

    An item is in class A if higher-revenue items account for less than ``a_percent`` of the total.
    """
    item_revenue = _aggregate_revenue_cents(
        units, calendar, prices, ["item_id"]
    ).filter("cents > 0")
    revenue_levels = item_revenue.groupBy("cents").agg(
        F.sum("cents").alias("level_cents")
    )
    scaled_total_above = 100 * to_exact_decimal(col("total_above"))
    total = to_exact_decimal(col("group_total"))
    abc_class = (
        when(scaled_total_above < a_percent * total, "A")
        .when(scaled_total_above < b_percent * total, "B")
        .otherwise("C")
    )
    classes = with_preceding_total(revenue_levels, "cents", "level_cents").select(
        "cents",
        expr("(total_above + level_cents) / group_total").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
    return item_revenue.join(classes, "cents").select(
        "item_id", to_amount("cents").alias("revenue"), "cumulative_share", "abc_class"
    )


def _aggregate_revenue_cents(
    units: DataFrame,
    calendar: SalesCalendar,
    prices: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    priced_sales = compute_weekly_revenue(
        units, calendar, prices, all_days(units)
    ).filter("cents is not null")
    return checkpoint(
        priced_sales.groupBy(*group_cols).agg(rint(F.sum("cents")).alias("cents"))
    )


def rank_items_by_department(
    units: DataFrame, calendar: SalesCalendar, n_items: int = 2
) -> DataFrame:
    """Return the top items by net units per state, department and year, summed across stores."""
    partition_cols = ["state_id", "dept_id", "sales_year"]
    id_cols = ("state_id", "dept_id", *STORE_ITEM_KEY)
    totals = (
        partial_period_sales(
            units, calendar, all_days(units), ["sales_year"], id_cols, net=True
        )
        .groupBy(*partition_cols, "item_id")
        .agg(
            F.sum("units").alias("units"),
            expr("count(distinct if(n_sales > 0, store_id, null))").alias("n_stores"),
        )
        .filter("units > 0")
    )
    top_items = top_n(totals, "units", n_items, "item_rank", by=partition_cols)
    return top_items.select(
        *partition_cols, "item_id", "units", "item_rank", "n_stores"
    )


def summarize_best_seller_weeks(
    units: DataFrame, calendar: SalesCalendar, n_items: int = 2
) -> DataFrame:
    """Summarize the weeks in which each item ranked among its store's best sellers.

    Reports the number of weeks, the first and last week, and the longest consecutive streak.
    """
    sales_blocks = weekly_sales(
        units.filter(STORE_ITEM_NOT_NULL), calendar, all_days(units), "week_no"
    )
    weekly_units = blocks.unpack_blocks(sales_blocks, "week_no").filter("units > 0")
    top_items = top_n(
        weekly_units, "units", n_items, "item_rank", by=["week_no", "store_id"]
    )
    return (
        consecutive_runs(top_items, STORE_ITEM_KEY, "week_no")
        .groupBy(*STORE_ITEM_KEY)
        .agg(
            F.sum("run_length").cast("int").alias("n_weeks"),
            F.min(calendar.week_code("run_start")).alias("first_week"),
            F.max(calendar.week_code("run_end")).alias("last_week"),
            F.max("run_length").alias("longest_streak"),
        )
    )


def top_items_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two items by revenue for each store."""
    tables = RetailTables(spark, data_dir)
    return top_earners(tables.units, tables.calendar, tables.prices)


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to items, with thresholds at 80% and 95% of total revenue."""
    tables = RetailTables(spark, data_dir)
    return classify_abc(tables.units, tables.calendar, tables.prices)


def top_items_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two best sellers per department, state and year."""
    tables = RetailTables(spark, data_dir)
    return rank_items_by_department(tables.units, tables.calendar)


def best_seller_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the weeks each item ranked among its store's two best sellers."""
    tables = RetailTables(spark, data_dir)
    return summarize_best_seller_weeks(tables.units, tables.calendar)
