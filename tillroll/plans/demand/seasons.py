"""Cluster store-item series by their annual seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    element_at,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    transform,
    zip_with,
)

from tillroll.functions import arrays
from tillroll.functions.literals import array_literal
from tillroll.keys import STORE_ITEM_NOT_NULL, STORE_ITEM_KEY
from tillroll.operators.clustering import fit_k_means, with_cluster
from tillroll.operators.periods import group_days
from tillroll.operators.reshape import all_days, explode_days, filter_positive_sales
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.scratch import checkpoint, new_scratch_path
from tillroll.sources.tables import RetailTables

MONTHS = range(1, 13)
MIN_SPAN_DAYS = 365


def seasonal_profiles(units: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Build a ``profile`` for each series whose first and last sales are at least a year apart.

    The profile holds the mean daily units per calendar month over that span, normalised to sum to 1.
    """
    days = all_days(units)
    first_day = col("first_day")
    last_day = col("last_day")

    def count_overlap_days(day_range: Column) -> Column:
        n_days = (
            least(last_day, day_range.last) - greatest(first_day, day_range.first) + 1
        )
        return greatest(n_days, lit(0))

    def daily_rate(units_sold: Column, day_ranges: Column) -> Column:
        return units_sold / arrays.total(transform(day_ranges, count_overlap_days))

    monthly_units = [
        expr(f"sum(if(month = {month}, unit_sales, 0))") for month in MONTHS
    ]
    profile = transform("rates", lambda rate: rate / arrays.sum_doubles("rates"))
    return (
        filter_positive_sales(explode_days(units.filter(STORE_ITEM_NOT_NULL), days))
        .withColumn(
            "month", element_at(calendar.labels("month_no", days), col("day_no"))
        )
        .groupBy(*STORE_ITEM_KEY)
        .agg(
            array(monthly_units).alias("units"),
            F.min("day_no").alias("first_day"),
            F.max("day_no").alias("last_day"),
        )
        .filter(last_day - first_day >= MIN_SPAN_DAYS)
        .withColumn("rates", zip_with("units", _month_runs(calendar, days), daily_rate))
        .select(*STORE_ITEM_KEY, profile.alias("profile"))
    )


def _month_runs(calendar: SalesCalendar, days: range) -> Column:
    """Return each calendar month's ``first`` and ``last`` day numbers, with one range per year."""
    day_ranges = {month: [] for month in MONTHS}
    for (start,), positions in group_days(calendar, days, ["month_start"]).items():
        day_ranges[start.month].append(
            {"first": days[positions[0]], "last": days[positions[-1]]}
        )
    return array_literal(
        list(day_ranges.values()), "array<struct<first int, last int>>"
    )


def cluster_profiles(
    profiles: DataFrame, summary_path: str, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each profile's k-means ``cluster_no`` and its ``distance`` from the cluster centroid.

    Writes ``cluster_no, n_series, mean_profile`` as Parquet to ``summary_path``, which must not exist.
    """
    points = checkpoint(profiles)
    model = fit_k_means(
        points, "profile", k=n_clusters, maxIter=40, tol=5e-4, seed=seed
    )
    assigned = with_cluster(points, "profile", model)

    mean_profile = array(*[avg(element_at("profile", month)) for month in MONTHS])
    summary = assigned.groupBy("cluster_no").agg(
        count("*").alias("n_series"), mean_profile.alias("mean_profile")
    )
    summary.write.parquet(summary_path)
    saved_summary = profiles.sparkSession.read.schema(summary.schema).parquet(
        summary_path
    )
    means = dict(saved_summary.select("cluster_no", "mean_profile").take(n_clusters))
    centroids = array_literal(
        [means.get(cluster_no) for cluster_no in range(n_clusters)], "array<double>"
    )
    distance = sqrt(arrays.squared_distance("profile", centroids[col("cluster_no")]))
    return assigned.select(*STORE_ITEM_KEY, "cluster_no", distance.alias("distance"))


def seasonal_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series with at least a year of sales history into five clusters by seasonal profile."""
    tables = RetailTables(spark, data_dir)
    profiles = seasonal_profiles(tables.units, tables.calendar)
    return cluster_profiles(profiles, new_scratch_path(spark, "seasonal-clusters"))
