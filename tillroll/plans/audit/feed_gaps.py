"""Detection of days on which a store has no data in the report feed or the wide sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillroll.functions.literals import create_lookup_df
from tillroll.operators.reshape import all_days, day_label, pack_days
from tillroll.operators.runs import consecutive_runs
from tillroll.operators.series import sum_by_day
from tillroll.sources.tables import RetailTables


def find_feed_gaps(
    units: DataFrame, reports: DataFrame, trading_days: int = 28, feed_days: int = 56
) -> DataFrame:
    """Find runs of consecutive days for which an active store sent no reports, valid or invalid.

    A store is active if it has a sale in the last ``trading_days`` of the wide table. It is
    expected to report on each of the following ``feed_days``.
    """
    history_days = all_days(units)
    expected_days = range(history_days.stop, history_days.stop + feed_days)
    active_stores = (
        pack_days(units, history_days[-trading_days:], ["store_id"])
        .filter("store_id is not null and array_max(cells) > 0")
        .select("store_id")
        .distinct()
    )
    day_labels = [
        {"d": day_label(day_no), "day_no": day_no} for day_no in expected_days
    ]
    reported_days = (
        reports.join(
            create_lookup_df(units.sparkSession, day_labels, "d string, day_no int"),
            "d",
        )
        .select("store_id", "day_no")
        .distinct()
    )
    missing_days = active_stores.withColumn(
        "day_no", expr(f"explode(sequence({expected_days[0]}, {expected_days[-1]}))")
    ).join(reported_days, ["store_id", "day_no"], "left_anti")
    return _store_runs(missing_days)


def find_null_runs(units: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which all of a store's values are null.

    The revenue report treats such a day as having no sales. In the best-seller report, it makes
    all of the store's totals null.
    """
    units_with_store = units.filter("store_id is not null")
    null_days = (
        sum_by_day(units_with_store, all_days(units), ["store_id"], net=True)
        .selectExpr("store_id", "posexplode_outer(units) as (position, net_units)")
        .filter("net_units is null")
    )
    return _store_runs(null_days.withColumn("day_no", col("position") + 1))


def _store_runs(store_days: DataFrame) -> DataFrame:
    runs = consecutive_runs(store_days, ["store_id"], "day_no")
    return runs.toDF("store_id", "first_day", "last_day", "n_days")


def missing_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days in the eight-week feed for which an active store sent no reports."""
    tables = RetailTables(spark, data_dir)
    return find_feed_gaps(tables.units, tables.unit_reports)


def store_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days in the sales table on which all of a store's values are null."""
    return find_null_runs(RetailTables(spark, data_dir).units)
