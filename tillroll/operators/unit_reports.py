"""Validation and deduplication rules for the sales report feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.revenue import attach_week
from tillroll.sources.calendar import SalesCalendar

STATUS_SQL = """case
    when store_id is null or item_id is null or day is null or unit_sales is null then 'null_field'
    when week is null then 'unknown_day'
    else 'ok'
end"""


def with_report_status(reports: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Rename ``d`` to ``day`` and add each report's ``week`` and validation ``status``."""
    reports_with_week = attach_week(reports.withColumnRenamed("d", "day"), calendar)
    return reports_with_week.withColumn("status", expr(STATUS_SQL))


def valid_reports(reports: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Return complete reports for days in the calendar, with ``day``, ``day_no`` and ``week``."""
    return (
        with_report_status(reports, calendar)
        .filter("status = 'ok'")
        .withColumn("day_no", expr("try_cast(substring(day, 3) as int)"))
        .drop("status")
    )


def latest_reports(valid_df: DataFrame) -> DataFrame:
    """Return the latest report per store, item and day, with the key's row count as ``n_reports``.

    Reports are ordered by ``reported_at``, not arrival time. Ties go to the highest ``report_id``.
    """
    key_cols = (*STORE_ITEM_KEY, "day_no", "week")
    return (
        valid_df.groupBy(*key_cols)
        .agg(
            expr("max(struct(reported_at, report_id, unit_sales))").alias("last"),
            count("*").alias("n_reports"),
        )
        .select(*key_cols, "last.unit_sales", "last.report_id", "n_reports")
    )
