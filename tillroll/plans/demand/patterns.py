"""Demand patterns in daily store-item sales series.

Each transformation takes the output of ``daily_series`` and processes one row's array at a time.
Threshold comparisons use integer arithmetic, so boundary cases never depend on rounding.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    count,
    element_at,
    expr,
    inline,
    lit,
    posexplode_outer,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    trunc,
    when,
)

from tillroll.functions import arrays
from tillroll.functions.matrices import to_dense_matrix, rolling_sums
from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.series import daily_series
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.tables import RetailTables

# Thresholds from Syntetos, Boylan and Croston (2005), scaled by 100: an average demand interval
# of 1.32 days and a squared coefficient of variation of 0.49.
INTERVAL_LIMIT = 132
VARIATION_LIMIT = 49


def find_peak_windows(series: DataFrame, n_days: int = 100) -> DataFrame:
    """Return each series' peak ``n_days`` window (earliest on ties) and its first window's total."""

    @arrow_udf("start_day int, peak_units bigint, first_units bigint")
    def find_peak(units: pa.Array) -> pa.Array:
        totals = rolling_sums(to_dense_matrix(units), n_days)
        start_days = (totals.argmax(axis=1) + 1).astype("int32")
        return pa.StructArray.from_arrays(
            [start_days, totals.max(axis=1), totals[:, 0]],
            ["start_day", "peak_units", "first_units"],
        )

    nonzero_series = series.filter("array_max(units) > 0")
    return nonzero_series.select(
        *STORE_ITEM_KEY, find_peak("units").alias("span")
    ).select(*STORE_ITEM_KEY, "span.*")


def find_unlikely_gaps(
    series: DataFrame, min_days: int = 7, min_expected_units: int = 10
) -> DataFrame:
    """Find long gaps between sales where the mean daily rate implies ``min_expected_units`` or more."""
    total = col("total")
    span = col("span")
    n_days = col("n_days")
    return (
        series.withColumns(
            {"days": arrays.selling_days("units"), "total": arrays.total("units")}
        )
        .withColumn("span", array_max("days") - array_min("days") + 1)
        .select(
            *STORE_ITEM_KEY, total, span, inline(arrays.find_gaps("days", min_days))
        )
        .filter(arrays.to_exact_decimal(total) * n_days >= min_expected_units * span)
        .withColumn("expected_units", total.cast("double") * n_days / span)
        .drop("total", "span")
    )


def detect_spikes(
    series: DataFrame, prior_days: int = 28, min_units: int = 10, z_threshold: int = 5
) -> DataFrame:
    """Find days more than ``z_threshold`` standard deviations above a positive trailing mean."""

    def with_prior_window(day_no: Column) -> Column:
        return struct(
            day_no.alias("day_no"),
            element_at("units", day_no).alias("sold"),
            F.slice("units", day_no - prior_days, prior_days).alias("prior"),
        )

    candidate_days = F.filter(
        arrays.selling_days("units", min_units), lambda day: day > prior_days
    )
    # Scaling by the window length keeps the excess over the mean and the variance as integers.
    total = col("total")
    scaled_variance = col("spread")
    excess = prior_days * col("sold") - total
    return (
        series.select(
            *STORE_ITEM_KEY, inline(transform(candidate_days, with_prior_window))
        )
        .withColumns(
            {"total": arrays.total("prior"), "spread": arrays.scaled_variance("prior")}
        )
        .filter((array_max("prior") > 0) & (excess > 0))
        .filter(
            arrays.to_exact_decimal(excess) * excess > z_threshold**2 * scaled_variance
        )
        .select(
            *STORE_ITEM_KEY,
            "day_no",
            col("sold").alias("units"),
            (total / prior_days).alias("prior_mean"),
            (sqrt(scaled_variance) / prior_days).alias("prior_sd"),
        )
    )


def classify_demand(series: DataFrame) -> DataFrame:
    """Classify series as smooth, erratic, intermittent or lumpy by sales frequency and variability."""
    span = col("span")
    total = col("total")
    scaled_variance = col("spread")
    n_intervals = size("sizes") - 1
    is_frequent = 100 * span < INTERVAL_LIMIT * n_intervals
    is_stable = (
        100 * scaled_variance < VARIATION_LIMIT * arrays.to_exact_decimal(total) * total
    )
    demand_class = (
        when(n_intervals < 1, "too_few")
        .when(is_frequent, when(is_stable, "smooth").otherwise("erratic"))
        .otherwise(when(is_stable, "intermittent").otherwise("lumpy"))
    )
    return (
        series.withColumn("sizes", arrays.nonzero_units("units"))
        .withColumn(
            "span", arrays.last_selling_day("units") - arrays.first_selling_day("units")
        )
        .withColumns(
            {"total": arrays.total("sizes"), "spread": arrays.scaled_variance("sizes")}
        )
        .select(
            *STORE_ITEM_KEY,
            size("sizes").alias("selling_days"),
            when(n_intervals > 0, span / n_intervals).alias("mean_interval"),
            when(n_intervals > 0, scaled_variance.cast("double") / total / total).alias(
                "cv2"
            ),
            demand_class.alias("demand_class"),
        )
    )


def cohort_ageing(
    series: DataFrame, calendar: SalesCalendar, period_days: int = 28
) -> DataFrame:
    """Aggregate active series and units sold by quarter of first sale and periods since launch.

    Only complete periods are included. Series with sales in the table's first period are assumed
    to have launched before it and are excluded.
    """
    launch_day = col("launch")
    last_start = size("units") - period_days + 1
    starts = sequence(launch_day, last_start, lit(period_days))
    period_units = transform(
        starts, lambda start: arrays.sum_slice("units", start, period_days)
    )
    return (
        series.withColumn("launch", arrays.first_selling_day("units"))
        .filter(launch_day.between(period_days + 1, last_start))
        .select(
            trunc(calendar.date_of("launch"), "quarter").alias("cohort_start"),
            period_units.alias("period_units"),
        )
        .select(
            "cohort_start", posexplode_outer("period_units").alias("age_period", "sold")
        )
        .groupBy("cohort_start", "age_period")
        .agg(
            count("*").alias("n_series"),
            expr("count_if(sold > 0)").alias("n_selling"),
            F.sum("sold").alias("units"),
        )
    )


def peak_100_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store-item pair's peak 100-day window with the first 100 days used by the report."""
    return find_peak_windows(daily_series(RetailTables(spark, data_dir).units))


def zero_sales_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely stock-outs: a week or more without sales where at least ten units were expected."""
    return find_unlikely_gaps(daily_series(RetailTables(spark, data_dir).units))


def sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily sales far above an item's recent mean, such as bulk orders or data entry errors."""
    return detect_spikes(daily_series(RetailTables(spark, data_dir).units))


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store-item pair's demand class, to guide stocking and forecasting."""
    return classify_demand(daily_series(RetailTables(spark, data_dir).units))


def launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales of newly listed items by launch quarter and 28-day period since launch."""
    tables = RetailTables(spark, data_dir)
    return cohort_ageing(daily_series(tables.units), tables.calendar)
