"""Estimate yearly chain-wide best sellers using bounded-size Misra-Gries summaries."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, inline

from tillroll.functions import arrays
from tillroll.functions.literals import array_literal
from tillroll.operators.periods import group_days
from tillroll.operators.reshape import DAYS_PER_CHUNK, all_days, chunks, day_chunks
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.scratch import checkpoint
from tillroll.sources.tables import RetailTables

SUMMARY_SCHEMA = "sales_year int, item_id string, units bigint"


def summarise_items(sales: DataFrame, n_counters: int) -> DataFrame:
    """Reduce each task's rows ``sales_year, item_id, units`` to ``n_counters`` items a year.

    Whenever a year has more, all its counts are lowered by the first that doesn't fit. Over all
    tasks an item loses at most the share 1 / (n_counters + 1) of its year's units, in any row
    order. The units taken off are kept under a null item, so that each year's total stays exact.
    """

    def prune_counters(counts: pa.Table) -> Iterator[pa.Table]:
        yield counts.filter(pc.field("item_id").is_null())
        items = counts.drop_null().sort_by([("units", "descending")])
        for year in pc.unique(items["sales_year"]):
            top_items = ranked = items.filter(pc.field("sales_year") == year)
            if len(ranked) > n_counters:
                decremented = pc.subtract(
                    ranked["units"][:n_counters], ranked["units"][n_counters]
                )
                top_items = ranked[:n_counters].set_column(2, "units", decremented)
                residual_units = pc.subtract(
                    pc.sum(ranked["units"]), pc.sum(decremented)
                )
                yield pa.table([[year], [None], [residual_units]], schema=counts.schema)
            yield top_items

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = []
        for batch in batches:
            rows = pa.concat_tables(
                [*summary, pa.table(batch)], promote_options="default"
            )
            by_item = rows.group_by(["sales_year", "item_id"], use_threads=False)
            counts = by_item.aggregate([("units", "sum")]).rename_columns(
                {"units_sum": "units"}
            )
            summary = list(prune_counters(counts))
        for table in summary:
            yield from table.to_batches()

    return sales.select("sales_year", "item_id", "units").mapInArrow(
        summarise_partition, SUMMARY_SCHEMA
    )


def yearly_heavy_hitters(
    units: DataFrame,
    calendar: SalesCalendar,
    min_share: float = 0.005,
    n_counters: int = 2000,
) -> DataFrame:
    """Return all items with at least ``min_share`` of a year's units, and possibly some just below.

    ``estimated_units`` undercounts by at most 1 / n_counters of the exact ``total_units``. Only the
    per-partition summaries are shuffled, regardless of item cardinality.
    """
    sales = _partial_yearly_sums(units.dropna(subset="item_id"), calendar)
    counts = checkpoint(summarise_items(sales, n_counters))
    # Safe to broadcast: one row per calendar year.
    totals = broadcast(
        counts.groupBy("sales_year").agg(F.sum("units").alias("total_units"))
    )
    return (
        counts.dropna(subset="item_id")
        .groupBy("sales_year", "item_id")
        .agg(F.sum("units").alias("estimated_units"))
        .join(totals, "sales_year")
        .filter(
            col("estimated_units") >= (min_share - 1 / n_counters) * col("total_units")
        )
    )


def _partial_yearly_sums(units: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Pre-aggregate each row's positive sales by year within each chunk of days."""
    days = all_days(units)
    slices_by_chunk = [
        [
            {"sales_year": year, "start": positions[0] + 1, "n_days": len(positions)}
            for (year,), positions in group_days(
                calendar, chunk, ["sales_year"]
            ).items()
        ]
        for chunk in chunks(days, DAYS_PER_CHUNK)
    ]
    year_slices = array_literal(
        slices_by_chunk, "array<struct<sales_year int, start int, n_days int>>"
    )
    units_sold = arrays.total(
        F.filter(F.slice("cells", "start", "n_days"), lambda cell: cell > 0)
    )
    return (
        day_chunks(units, days, ["item_id"])
        .select(
            "item_id",
            "cells",
            inline(year_slices[expr(f"int(offset div {DAYS_PER_CHUNK})")]),
        )
        .withColumn("units", units_sold)
        .filter("units > 0")
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which items account for at least 0.5% of chain-wide units in each year."""
    tables = RetailTables(spark, data_dir)
    return yearly_heavy_hitters(tables.units, tables.calendar)
