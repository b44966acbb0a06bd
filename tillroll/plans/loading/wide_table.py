"""Upsert the sales report feed into the wide sales table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    flatten,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from tillroll.functions import arrays
from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.joins import hint_sort_merge
from tillroll.operators.reshape import (
    ROW_ID_COLUMNS,
    all_days,
    day_label,
    first_days,
    id_columns,
    day_chunks_with_row_id,
)
from tillroll.operators.unit_reports import (
    with_report_status,
    valid_reports,
    latest_reports,
)
from tillroll.session import run_concurrently
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.scratch import checkpoint, new_scratch_path
from tillroll.sources.tables import RetailTables


def with_reported_days(
    units: DataFrame, reports: DataFrame, calendar: SalesCalendar
) -> DataFrame:
    """Zero-pad the wide table to the end of the calendar and upsert the latest valid reports.

    A report overwrites its day's value, existing or padded, in every row for its store and item. A
    row is inserted for each new store-item key. Reapplying the same reports is idempotent.
    """
    id_cols = id_columns(units)
    existing_days = all_days(units)
    days = first_days(max(calendar.n_days, len(existing_days)))
    patches = checkpoint(
        latest_reports(valid_reports(reports, calendar))
        .groupBy(*STORE_ITEM_KEY)
        .agg(
            expr("sort_array(collect_list(struct(day_no, unit_sales)))").alias(
                "patches"
            )
        )
    )
    zero_padding = array_repeat(lit(0), len(days) - len(existing_days))
    existing_rows = (
        day_chunks_with_row_id(units, existing_days, id_cols)
        .groupBy(*ROW_ID_COLUMNS, *id_cols)
        .agg(concat(_concat_day_chunks(), zero_padding).alias("cells"))
    )
    new_rows = (
        patches.select(*STORE_ITEM_KEY)
        .join(
            units.select(*STORE_ITEM_KEY).distinct(), list(STORE_ITEM_KEY), "left_anti"
        )
        .withColumn("id", concat_ws("_", "item_id", "store_id"))
        .withColumn("cells", array_repeat(lit(0), len(days)))
    )
    return (
        existing_rows.unionByName(new_rows, allowMissingColumns=True)
        .join(hint_sort_merge(patches), list(STORE_ITEM_KEY), "left")
        .withColumn("cells", coalesce(_patched_cells(), "cells"))
        .selectExpr(
            *id_cols,
            *[f"get(cells, {day_no - 1}) as {day_label(day_no)}" for day_no in days],
        )
    )


def _concat_day_chunks() -> Column:
    """Return an aggregate that concatenates the ``cells`` of a row's chunks in offset order."""
    return flatten(sort_array(collect_list(struct("offset", "cells"))).cells)


def _patched_cells() -> Column:
    """Merge ``patches``, sorted by day, into ``cells`` by copying the slices between them."""

    def slice_through_patch(patch: Column, i: Column) -> Column:
        start = coalesce(get("patches", i - 1).day_no, lit(0)) + 1
        return concat(
            F.slice("cells", start, patch.day_no - start), array(patch.unit_sales)
        )

    tail = F.slice("cells", element_at("patches", -1).day_no + 1, size("cells"))
    return concat(flatten(transform("patches", slice_through_patch)), tail)


def publish_reported_days(
    units: DataFrame, reports: DataFrame, calendar: SalesCalendar, path: str
) -> DataFrame:
    """Write the updated table and quarantined reports to a new ``path`` and read the table back."""
    spark = units.sparkSession
    updated = with_reported_days(units, reports, calendar)
    rejected = with_report_status(reports, calendar).filter("status != 'ok'")
    run_concurrently(
        spark,
        [
            lambda: updated.write.parquet(f"{path}/daily_units.parquet"),
            lambda: rejected.write.parquet(f"{path}/quarantine"),
        ],
    )
    return RetailTables(spark, path).units


def append_reported_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the updated wide table and return each row's historical total and new daily units."""
    tables = RetailTables(spark, data_dir)
    path = new_scratch_path(spark, "wide-table")
    published = publish_reported_days(
        tables.units, tables.unit_reports, tables.calendar, path
    )
    n_history_days = greatest(len(all_days(tables.units)) - col("offset"), lit(0))
    history_values = array_compact(
        arrays.nonzero_units(F.slice("cells", 1, n_history_days))
    )
    return (
        day_chunks_with_row_id(published, all_days(published))
        .withColumn("old_units", arrays.total(history_values))
        .withColumn("cells", F.slice("cells", n_history_days + 1, size("cells")))
        .groupBy(*ROW_ID_COLUMNS, *STORE_ITEM_KEY)
        .agg(
            F.sum("old_units").alias("history_units"),
            _concat_day_chunks().alias("new_days"),
        )
        .drop(*ROW_ID_COLUMNS)
    )
