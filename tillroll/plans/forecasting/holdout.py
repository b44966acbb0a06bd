"""Shared forecast horizon and holdout evaluation helpers.

The expressions operate on a series' array of daily units, where ``cutoff`` is the 1-based position
of the last day available to a forecast.
"""

import json
import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    explode,
    get,
    least,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from tillroll.functions import arrays
from tillroll.functions.literals import array_literal
from tillroll.operators.reshape import last_days
from tillroll.sources.calendar import DAYS_PER_WEEK
from tillroll.sources.files import Folder

log = logging.getLogger(__name__)

HORIZON_DAYS = 28
YEAR_DAYS = 52 * DAYS_PER_WEEK
SCORES_FILE = "held_out_scores.json"

# By default, a bulk order exceeds four times the 90th percentile of a series' nonzero daily sales.
BULK_FACTOR = 4
LARGE_SALE_QUANTILE = 0.9


def cap_bulk_orders(
    series: DataFrame, n_training_days: int, bulk_factor: int | None
) -> DataFrame:
    """Cap ``units`` at the bulk order threshold, keeping the original values in ``sold``.

    A single bulk order or data entry error would otherwise inflate forecasts for months. The
    threshold is ``bulk_factor`` times the ``LARGE_SALE_QUANTILE`` of nonzero daily sales in the
    first ``n_training_days``. A ``bulk_factor`` of None disables capping.
    """
    sorted_sales = sort_array(
        arrays.nonzero_units(F.slice("units", 1, n_training_days))
    )
    sales_quantile = get(
        "sizes", (LARGE_SALE_QUANTILE * (size("sizes") - 1)).cast("int")
    )
    capped = transform("units", lambda sold: least(sold, "limit"))
    adjusted_units = when(array_max("units") > col("limit"), capped).otherwise(
        col("units")
    )
    return (
        series.withColumn("sizes", sorted_sales)
        .withColumn("limit", lit(bulk_factor) * sales_quantile)
        .withColumns({"sold": col("units"), "units": adjusted_units})
        .drop("sizes", "limit")
    )


def all_cutoffs(units: DataFrame, lookback_days: int) -> range:
    """Return all valid cutoffs, one horizon apart. The last leaves one horizon as the holdout."""
    last_day = last_days(units, lookback_days + 2 * HORIZON_DAYS)[-1]
    return range(last_day - HORIZON_DAYS, lookback_days - 1, -HORIZON_DAYS)[::-1]


def explode_cutoffs(series: DataFrame, cutoffs: Iterable[int]) -> DataFrame:
    """Return one row per series and ``cutoff``."""
    return series.withColumn("cutoff", explode(array_literal(list(cutoffs), "int")))


def lookback_units(n_days: int, days_ago: int = 0, of: str = "units") -> Column:
    """Return the daily units for the ``n_days`` ending ``days_ago`` days before the cutoff."""
    return F.slice(of, col("cutoff") - (days_ago + n_days - 1), n_days)


def actuals(of: str = "units") -> Column:
    """Return the daily units for the forecast horizon after the cutoff."""
    return F.slice(of, col("cutoff") + 1, HORIZON_DAYS)


def report_scores(holdout: DataFrame, path: str, metrics: Mapping[str, Column]) -> None:
    """Compute the named aggregates, log them, and write them to ``SCORES_FILE`` in ``path``."""
    report = json.dumps(dict(zip(metrics, holdout.agg(*metrics.values()).first())))
    log.info("Held-out scores: %s", report)
    Folder(holdout.sparkSession, path).publish_text(SCORES_FILE, report)
