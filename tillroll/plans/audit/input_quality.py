"""Data quality checks to run on the sales and price tables before relying on a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, lit

from tillroll.functions.literals import isin_integers
from tillroll.keys import STORE_ITEM_NOT_NULL, STORE_ITEM_KEY
from tillroll.operators import blocks
from tillroll.operators.reshape import (
    ROW_ID_COLUMNS,
    all_days,
    explode_days,
    day_chunks_with_row_id,
)
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.tables import RetailTables

# SQL expressions for the number of failing rows per store-item pair, using the counts computed below.
CHECKS = {
    "daily_units": {
        "null_key": "if(known_pair, 0, daily_units)",
        "repeated_key": "if(known_pair and daily_units > 1, daily_units, 0)",
        "null_cell": "null_cell",
        "negative_cell": "negative_cell",
        "no_prices": "if(known_pair and sell_prices is null, daily_units, 0)",
    },
    "sell_prices": {
        "null_key": "if(known_pair, null_week, sell_prices)",
        "repeated_key": "if(known_pair, repeated_week, 0)",
        "null_price": "null_price",
        "non_positive_price": "non_positive_price",
        "unknown_week": "unknown_week",
        "unknown_pair": "if(known_pair and daily_units is null, sell_prices, 0)",
    },
}


def run_quality_checks(
    units: DataFrame, calendar: SalesCalendar, prices: DataFrame
) -> DataFrame:
    """Return ``bad_rows`` and ``total_rows`` for each check in ``CHECKS``, scanning each table once."""
    counts = _unit_row_counts(units).unionByName(
        _price_row_counts(prices, calendar), allowMissingColumns=True
    )
    pair_counts = (
        counts.groupBy(*STORE_ITEM_KEY)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in counts.columns
                if name not in STORE_ITEM_KEY
            ]
        )
        .withColumn("known_pair", expr(STORE_ITEM_NOT_NULL))
    )
    result_exprs = [
        f"""struct('{table}' as table_name, '{check}' as check_name,
            coalesce(sum({bad_rows_sql}), 0) as bad_rows, coalesce(sum({table}), 0) as total_rows)"""
        for table, checks in CHECKS.items()
        for check, bad_rows_sql in checks.items()
    ]
    return pair_counts.selectExpr(
        f"array({', '.join(result_exprs)}) as results"
    ).select(inline("results"))


def _unit_row_counts(units: DataFrame) -> DataFrame:
    return (
        day_chunks_with_row_id(units, all_days(units))
        .groupBy(*ROW_ID_COLUMNS, *STORE_ITEM_KEY)
        .agg(
            lit(1).alias("daily_units"),
            expr("int(bool_or(exists(cells, cell -> cell is null))) as null_cell"),
            expr("int(min(array_min(cells)) < 0) as negative_cell"),
        )
        .drop(*ROW_ID_COLUMNS)
    )


def _price_row_counts(prices: DataFrame, calendar: SalesCalendar) -> DataFrame:
    count_blocks = blocks.pack_blocks(
        prices,
        STORE_ITEM_KEY,
        "week",
        sell_prices="count(*)",
        n_priced="count(sell_price)",
        non_positive_price="sum(int(sell_price <= 0))",
    )
    return (
        blocks.unpack_blocks(count_blocks, "week")
        .withColumn("known_week", isin_integers("week", calendar.weeks))
        .selectExpr(
            *STORE_ITEM_KEY,
            "sell_prices",
            "sell_prices - n_priced as null_price",
            "non_positive_price",
            "if(week is null, sell_prices, 0) as null_week",
            "if(week is not null and sell_prices > 1, sell_prices, 0) as repeated_week",
            "if(not known_week, sell_prices, 0) as unknown_week",
        )
    )


def profile_days(units: DataFrame) -> DataFrame:
    """Profile each day column to help detect outages and data entry errors.

    Returns counts of null, negative, zero and positive values, and the min, max and net total.
    """
    days = all_days(units)
    predicates = {
        "n_null": "is null",
        "n_negative": "< 0",
        "n_zero": "= 0",
        "n_positive": "> 0",
    }
    profile = (
        explode_days(units, days, keep=())
        .groupBy("day_no")
        .agg(
            *[
                expr(f"count_if(unit_sales {predicate})").alias(name)
                for name, predicate in predicates.items()
            ],
            F.min("unit_sales").alias("min_units"),
            F.max("unit_sales").alias("max_units"),
            F.sum("unit_sales").alias("net_units"),
        )
    )
    day_spine = units.sparkSession.range(days.start, days.stop, numPartitions=1).toDF(
        "day_no"
    )
    return (
        day_spine.join(profile, "day_no", "left")
        .fillna(0, list(predicates))
        .selectExpr("concat('d_', day_no) as day", "* except (day_no)")
    )


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales and price rows that violate each assumption of the report job."""
    tables = RetailTables(spark, data_dir)
    return run_quality_checks(tables.units, tables.calendar, tables.prices)


def day_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every day column of the sales table."""
    return profile_days(RetailTables(spark, data_dir).units)
