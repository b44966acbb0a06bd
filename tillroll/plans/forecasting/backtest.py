"""Backtest three baseline forecasts that any model should outperform."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    count,
    flatten,
    greatest,
    inline_outer,
    lit,
    sqrt,
    struct,
    try_divide,
)

from tillroll.functions import arrays
from tillroll.operators.reshape import last_days
from tillroll.operators.series import daily_series
from tillroll.plans.forecasting.holdout import (
    HORIZON_DAYS,
    YEAR_DAYS,
    actuals,
    explode_cutoffs,
    lookback_units,
)
from tillroll.sources.calendar import DAYS_PER_WEEK
from tillroll.sources.tables import RetailTables


def score_baselines(units: DataFrame, n_periods: int = 3) -> DataFrame:
    """Return the mean RMSSE by store and baseline for each of the last ``n_periods`` 28-day periods.

    RMSSE (root mean squared scaled error) scales a series' errors by its mean squared day-to-day
    change between its first sale and the cut-off, so high- and low-volume series have equal weight.
    Series with no change in that range are not scored.
    """
    cutoffs = last_days(units, YEAR_DAYS + n_periods * HORIZON_DAYS)[
        YEAR_DAYS - 1 : -1 : HORIZON_DAYS
    ]
    launch_day = col("launch")
    cutoff = col("cutoff")
    first_cutoff = lit(cutoffs[0])
    # All cut-offs share the history before the first one, so its changes are summed only once.
    squared_changes = col("early_changes") + _squared_changes(
        greatest(launch_day, first_cutoff), cutoff
    )
    errors = [
        struct(
            lit(method).alias("method"),
            (arrays.squared_distance(forecasts, actuals()) / HORIZON_DAYS).alias(
                "error"
            ),
        )
        for method, forecasts in _baselines().items()
    ]
    series = (
        daily_series(units)
        .withColumn("launch", arrays.first_selling_day("units"))
        .withColumn("early_changes", _squared_changes(launch_day, first_cutoff))
    )
    return (
        explode_cutoffs(series, cutoffs)
        .withColumns(
            {
                "scale": try_divide(squared_changes, cutoff - launch_day),
                "errors": array(errors),
            }
        )
        .select("store_id", cutoff.alias("cutoff_day"), "scale", inline_outer("errors"))
        .withColumn("score", sqrt(try_divide("error", "scale")))
        .groupBy("store_id", "cutoff_day", "method")
        .agg(count("score").alias("n_series"), avg("score").alias("mean_score"))
        .filter("n_series > 0")
    )


def _baselines() -> dict[str, Column]:
    """Return each baseline method's forecasts for the days after the cut-off."""
    return {
        "last_week": flatten(
            array_repeat(lookback_units(DAYS_PER_WEEK), HORIZON_DAYS // DAYS_PER_WEEK)
        ),
        "mean_28": array_repeat(arrays.mean(lookback_units(28)), HORIZON_DAYS),
        "last_year": lookback_units(HORIZON_DAYS, days_ago=YEAR_DAYS - HORIZON_DAYS),
    }


def _squared_changes(first_day: Column, last_day: Column) -> Column:
    n_changes = greatest(last_day - first_day, lit(0))
    current_units, next_units = (
        F.slice("units", first_day + shift, n_changes) for shift in (0, 1)
    )
    return arrays.squared_distance(current_units, next_units)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the three baselines on the last three 28-day periods, by store."""
    return score_baselines(RetailTables(spark, data_dir).units)
