"""Estimate the number of distinct items sold using mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from tillroll.keys import STORE_ITEM_NOT_NULL
from tillroll.operators.periods import partial_period_sales
from tillroll.operators.reshape import all_days
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import RetailTables

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def monthly_item_sketches(units: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Build a sketch of the items sold per store and month, as ``store_id, month_start, sketch``."""
    sales = partial_period_sales(
        units.filter(STORE_ITEM_NOT_NULL), calendar, all_days(units), ["month_start"]
    )
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("item_id"), SKETCH_PRECISION)
    return sales.groupBy("store_id", "month_start").agg(sketch.alias("sketch"))


def estimate_item_counts(sketches: DataFrame) -> DataFrame:
    """Estimate ``n_items`` by store and month. A null key marks a rollup over all stores or months."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    grouped = sketches.groupingSets(
        [["store_id", "month_start"], ["store_id"], ["month_start"]],
        "store_id",
        "month_start",
    )
    grand_total = sketches.agg(estimate.alias("n_items"))
    return grouped.agg(estimate.alias("n_items")).unionByName(
        grand_total, allowMissingColumns=True
    )


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per store and month, then estimate every rollup level from the saved sketches."""
    tables = RetailTables(spark, data_dir)
    path = new_scratch_path(spark, "item-sketches")
    monthly_item_sketches(tables.units, tables.calendar).write.parquet(path)
    return estimate_item_counts(spark.read.parquet(path))
