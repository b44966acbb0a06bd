"""Differences in rows, cells and store ranks between the original and audited sales exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillroll.keys import STORE_ITEM_NOT_NULL, STORE_ITEM_KEY
from tillroll.operators.compare import diff_rows
from tillroll.operators.ranking import rank_all
from tillroll.operators.reshape import first_days, select_days
from tillroll.operators.revenue import total_revenue, compute_weekly_revenue
from tillroll.operators.series import sum_by_day
from tillroll.plans.reports.rankings import REPORT_DAYS
from tillroll.plans.reports.sale_lines import sale_lines
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.tables import RetailTables


def changed_cells(
    old_df: DataFrame, new_df: DataFrame, n_days: int = REPORT_DAYS
) -> DataFrame:
    """Return each store, item and day whose net units differ between two exports.

    Null is treated as different from 0. Store-item series are compared as whole arrays, so only
    those that changed are exploded into days.
    """
    old_series, new_series = (
        sum_by_day(
            export.filter(STORE_ITEM_NOT_NULL),
            first_days(n_days),
            STORE_ITEM_KEY,
            net=True,
        ).toDF(*STORE_ITEM_KEY, name)
        for name, export in (("old", old_df), ("new", new_df))
    )
    return (
        old_series.join(new_series, list(STORE_ITEM_KEY), "full")
        .filter("not old <=> new")
        .withColumn("day_no", expr(f"explode(sequence(1, {n_days}))"))
        .selectExpr(
            *STORE_ITEM_KEY,
            "concat('d_', day_no) as day",
            "old[day_no - 1] as old_units",
            "new[day_no - 1] as new_units",
            "if(old is null, 'added', if(new is null, 'removed', 'changed')) as change_kind",
        )
        .filter("not old_units <=> new_units")
    )


def rank_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    calendar: SalesCalendar,
    prices: DataFrame,
    n_days: int = REPORT_DAYS,
) -> DataFrame:
    """Return each store's revenue and rank in both exports, or nulls where it has no sales."""
    days = first_days(n_days)
    old_units, new_units = (
        select_days(export, days).withColumn("export", lit(name))
        for name, export in (("old", old_df), ("new", new_df))
    )
    revenue = (
        compute_weekly_revenue(
            old_units.union(new_units), calendar, prices, days, attributes=["export"]
        )
        .groupBy("export", "store_id")
        .agg(total_revenue().alias("revenue"))
    )
    return (
        rank_all(revenue, "revenue", "rank", by=["export"])
        .groupBy("store_id")
        .pivot("export", ["old", "new"])
        .agg(F.max("revenue").alias("revenue"), F.max("rank").alias("rank"))
    )


def dataframe_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales in the first 100 days found in only one of the original and audited exports."""
    tables = RetailTables(spark, data_dir)
    return diff_rows(sale_lines(tables.units), sale_lines(tables.restated_units))


def restated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cells in the first 100 days that the audit changed."""
    tables = RetailTables(spark, data_dir)
    return changed_cells(tables.units, tables.restated_units)


def restatement_rank_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's 100-day revenue and rank before and after the audit."""
    tables = RetailTables(spark, data_dir)
    return rank_changes(
        tables.units, tables.restated_units, tables.calendar, tables.prices
    )
