"""Per-series exponential smoothing over the output of ``daily_series``."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    element_at,
    lit,
    sequence,
    size,
    when,
)

from tillroll.functions import arrays
from tillroll.functions.matrices import to_dense_matrix, smooth
from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.series import daily_series
from tillroll.sources.tables import RetailTables

TIE_TOLERANCE = 1e-9


def fit_exponential_smoothing(
    series: DataFrame, alphas: Sequence[float] = (0.05, 0.1, 0.2, 0.3, 0.5)
) -> DataFrame:
    """Fit simple exponential smoothing to each series, starting at its first sale.

    Selects the ``alpha`` with the lowest squared one-step-ahead error, breaking near-ties by the
    smallest value. The final level is returned as ``daily_forecast``.
    """
    candidates = np.sort(alphas)

    @arrow_udf("alpha double, squared_error double, daily_forecast double")
    def fit_best_alpha(units: pa.Array) -> pa.Array:
        levels, errors = smooth(to_dense_matrix(units), candidates)
        alpha_indices = (errors <= errors.min(axis=0) * (1 + TIE_TOLERANCE)).argmax(
            axis=0
        )
        best_indices = (alpha_indices, np.arange(len(units)))
        forecasts = np.where(
            levels[best_indices] < TIE_TOLERANCE, 0.0, levels[best_indices]
        )
        return pa.StructArray.from_arrays(
            [candidates[alpha_indices], errors[best_indices], forecasts],
            ["alpha", "squared_error", "daily_forecast"],
        )

    active_series = series.filter("array_max(units) > 0")
    return active_series.select(
        *STORE_ITEM_KEY, fit_best_alpha("units").alias("fit")
    ).select(*STORE_ITEM_KEY, "fit.*")


def croston_rates(series: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Apply Croston's method: smoothed demand size divided by the smoothed interval between sales.

    Unlike simple exponential smoothing, the forecast doesn't decay between sales, which suits
    intermittent demand. Smoothing is initialized at each series' second sale.
    """
    days = col("days")

    def smooth_over_sales(value_fn: Callable[[Column], Column]) -> Column:
        def update_level(level: Column, sale_index: Column) -> Column:
            value = value_fn(sale_index)
            return when(sale_index == 1, value).otherwise(
                (1 - alpha) * level + alpha * value
            )

        return aggregate(sequence(lit(1), size(days) - 1), lit(0.0), update_level)

    return (
        series.filter(size(arrays.nonzero_units("units")) > 1)
        .withColumn("days", arrays.selling_days("units"))
        .select(
            *STORE_ITEM_KEY,
            smooth_over_sales(lambda i: element_at("units", days[i])).alias(
                "smoothed_size"
            ),
            smooth_over_sales(lambda i: days[i] - days[i - 1]).alias(
                "smoothed_interval"
            ),
        )
        .withColumn("daily_forecast", col("smoothed_size") / col("smoothed_interval"))
    )


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per store and item using simple exponential smoothing."""
    return fit_exponential_smoothing(daily_series(RetailTables(spark, data_dir).units))


def intermittent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per store and item using Croston's method."""
    return croston_rates(daily_series(RetailTables(spark, data_dir).units))
