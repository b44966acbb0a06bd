"""Price history: validity intervals, forward fill, price indices and point-in-time lookups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, expr, lead

from tillroll.keys import STORE_ITEM_NOT_NULL, STORE_ITEM_KEY, PRICE_KEY
from tillroll.operators import blocks
from tillroll.operators.as_of import with_previous
from tillroll.operators.price_edits import valid_changes
from tillroll.operators.revenue import with_total_price
from tillroll.operators.unit_reports import with_report_status
from tillroll.operators.weekly_prices import (
    price_histories,
    price_runs,
    explode_priced_weeks,
)
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.sliced_table import collect_distinct_slices, filter_by_slices
from tillroll.sources.tables import RetailTables


def price_validity_periods(prices: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Return one row per run of consecutive weeks with the same price for a store and item."""
    runs = price_runs(price_histories(prices, calendar))
    return runs.filter("sell_price is not null").select(
        *STORE_ITEM_KEY,
        calendar.week_code("week_no").alias("first_week"),
        calendar.week_code("week_no + n_weeks - 1").alias("last_week"),
        "n_weeks",
        "sell_price",
    )


def forward_fill_prices(prices: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Return the missing weeks between priced weeks, with the last known price and its age."""
    gaps = price_runs(price_histories(prices, calendar)).filter("sell_price is null")
    return gaps.withColumn("weeks_stale", expr("explode(sequence(1, n_weeks))")).select(
        *STORE_ITEM_KEY,
        calendar.week_code("week_no - 1 + weeks_stale").alias("week"),
        calendar.week_code("week_no - 1").alias("source_week"),
        col("previous_price").alias("sell_price"),
        "weeks_stale",
    )


def store_price_index(prices: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Compute each store's chained Jevons index, from its first priced week (base 100) to its last.

    A week's ``link_ratio`` is the geometric mean of the price ratios of items priced in both that
    week and the previous one, so adding or removing items does not move the index.
    """
    store_window = Window.partitionBy("store_id").orderBy("week_no")
    links = (
        explode_priced_weeks(price_histories(prices, calendar))
        .withColumn("log_ratio", expr("ln(sell_price / get(prices, week_no - 1))"))
        .groupBy("store_id", "week_no")
        .agg(count("log_ratio").alias("n_items"), avg("log_ratio").alias("log_link"))
        .fillna({"log_link": 0.0})
    )
    return (
        links.withColumn("price_index", 100 * exp(F.sum("log_link").over(store_window)))
        .withColumn(
            "holds_until", coalesce(lead("week_no").over(store_window) - 1, "week_no")
        )
        .withColumn("shown_week_no", expr("explode(sequence(week_no, holds_until))"))
        .withColumn("week", calendar.week_code("shown_week_no"))
        .selectExpr(
            "store_id",
            "week",
            "if(shown_week_no = week_no, n_items, 0) as n_items",
            "if(shown_week_no = week_no, exp(log_link), 1D) as link_ratio",
            "price_index",
        )
    )


def value_reports_as_of_sent(
    reports: DataFrame, changes: DataFrame, calendar: SalesCalendar, prices: DataFrame
) -> DataFrame:
    """Deduplicate reports and value each at its week's price as of ``reported_at``.

    Use the latest valid change at or before that timestamp, falling back to the highest list price.
    """
    enriched_reports = with_report_status(reports, calendar)
    report_events = enriched_reports.selectExpr(
        *PRICE_KEY, "report_id", "unit_sales", "reported_at as at"
    ).distinct()
    has_join_key = expr(f"{STORE_ITEM_NOT_NULL} and week is not null")
    list_prices = _listed_prices(
        prices, enriched_reports.filter(has_join_key).select(*PRICE_KEY)
    )
    price_events = (
        valid_changes(changes)
        .distinct()
        .unionByName(list_prices, allowMissingColumns=True)
        .selectExpr(
            *PRICE_KEY,
            "changed_at as at",
            "(changed_at, change_id, sell_price) as event",
        )
    )
    # Nulls sort first. A list price has no timestamp, so it precedes all changes. A change has no
    # report_id, so it precedes reports with the same timestamp.
    timeline = report_events.filter(has_join_key).unionByName(
        price_events, allowMissingColumns=True
    )
    priced_reports = (
        with_previous(timeline, PRICE_KEY, ["at", "report_id", "event"], "event")
        .filter("report_id is not null")
        .select("report_id", "previous.change_id", "previous.sell_price", "unit_sales")
    )
    valued_reports = with_total_price(priced_reports).drop("unit_sales")
    return valued_reports.unionByName(
        report_events.filter(~has_join_key).select("report_id"),
        allowMissingColumns=True,
    )


def _listed_prices(prices: DataFrame, keys: DataFrame) -> DataFrame:
    """Look up the highest ``sell_price`` for each key, reading only the weeks in ``keys``."""
    pruned_prices = filter_by_slices(
        prices, "week", collect_distinct_slices(keys, "week")
    )
    price_blocks = blocks.pack_blocks(
        pruned_prices, STORE_ITEM_KEY, "week", highest="max(sell_price)"
    )
    matched = blocks.join(
        blocks.with_slot(keys.distinct(), "week"), price_blocks, "inner"
    )
    return matched.selectExpr(*PRICE_KEY, "highest[slot] as sell_price")


def price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact weekly prices into constant-price intervals."""
    tables = RetailTables(spark, data_dir)
    return price_validity_periods(tables.prices, tables.calendar)


def price_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled prices for the gaps in each store-item price history."""
    tables = RetailTables(spark, data_dir)
    return forward_fill_prices(tables.prices, tables.calendar)


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly price index for each store."""
    tables = RetailTables(spark, data_dir)
    return store_price_index(tables.prices, tables.calendar)


def price_known_at_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each sales report at the price in effect when it was sent."""
    tables = RetailTables(spark, data_dir)
    return value_reports_as_of_sent(
        tables.unit_reports, tables.price_changes, tables.calendar, tables.prices
    )
