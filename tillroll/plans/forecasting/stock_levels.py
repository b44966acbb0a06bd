"""Stock levels that cover the next 28 days of demand at a target service level."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    size,
    sqrt,
)

from tillroll.functions import arrays
from tillroll.functions.literals import array_literal
from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.series import daily_series
from tillroll.plans.forecasting.holdout import (
    BULK_FACTOR,
    HORIZON_DAYS,
    actuals,
    all_cutoffs,
    explode_cutoffs,
    lookback_units,
    report_scores,
    cap_bulk_orders,
)
from tillroll.sources.scratch import checkpoint, new_scratch_path
from tillroll.sources.tables import RetailTables

LOOKBACK_DAYS = 6 * HORIZON_DAYS
# Assumed drift in a series' level over the horizon, as a fraction of that level.
DRIFT = 0.2
# Series are banded by expected units: under 4, under 16, under 64, under 256, and 256 or more.
N_VOLUME_BANDS = 5
# Weight of the prior, in samples, when shrinking a safety factor towards a broader estimate.
PRIOR_CASES = 100


def plan_stock(
    units: DataFrame,
    path: str,
    service_level: float = 0.9,
    bulk_factor: int | None = BULK_FACTOR,
) -> DataFrame:
    """Compute stock levels for the table's last 28 days, training on all earlier periods.

    A stock level is the expected demand plus a safety factor times the series' standard deviation.
    Demand is skewed, so instead of a normal z-score the factor is the empirical quantile of the
    standardized training errors for series of similar volume.

    Holdout coverage is written to the directory ``path``, along with the pinball loss of these
    levels and of a naive baseline that stocks the recent unit sales.
    ``bulk_factor`` is passed to ``cap_bulk_orders``.
    """
    *training_cutoffs, holdout_cutoff = all_cutoffs(units, LOOKBACK_DAYS)
    series = checkpoint(
        cap_bulk_orders(daily_series(units), holdout_cutoff, bulk_factor)
    )
    factors = _safety_factors(_estimate_demand(series, training_cutoffs), service_level)
    safety_stock = array_literal(factors, "double")[col("band")] * col("spread")
    level = greatest(col("expected") + safety_stock, lit(0.0)).alias("stock_level")
    holdout = _estimate_demand(series, [holdout_cutoff]).select(
        *STORE_ITEM_KEY, "recent_units", "actual_units", level
    )

    def pinball_loss(stock_column: str) -> Column:
        shortfall = col("actual_units") - col(stock_column)
        return F.sum(
            greatest(service_level * shortfall, (service_level - 1) * shortfall)
        )

    metrics = {
        "coverage": expr("avg(int(actual_units <= stock_level))"),
        "loss": pinball_loss("stock_level"),
        "loss_of_recent_units": pinball_loss("recent_units"),
    }
    report_scores(holdout, path, metrics)
    return holdout


def _estimate_demand(series: DataFrame, cutoffs: list[int]) -> DataFrame:
    """Estimate ``expected`` demand and its standard deviation (``spread``) per series and cutoff.

    Only series with a sale in the 28 days up to the cutoff are included.
    """
    start_day = least(
        arrays.first_selling_day("past"), lit(LOOKBACK_DAYS - HORIZON_DAYS + 1)
    )
    daily_variance = (
        arrays.scaled_variance("on_sale").cast("double") / size("on_sale") ** 2
    )
    expected = col("expected")
    band = log(4.0, greatest(expected, lit(1))).cast("int")
    return (
        explode_cutoffs(series, cutoffs)
        .filter(array_max(lookback_units(HORIZON_DAYS)) > 0)
        .select(
            *STORE_ITEM_KEY,
            lookback_units(LOOKBACK_DAYS).alias("past"),
            arrays.total(lookback_units(HORIZON_DAYS)).alias("recent_demand"),
            arrays.total(lookback_units(HORIZON_DAYS, of="sold")).alias("recent_units"),
            arrays.total(actuals(of="sold")).alias("actual_units"),
        )
        .withColumn("on_sale", F.slice("past", start_day, LOOKBACK_DAYS))
        .withColumn(
            "expected",
            (col("recent_demand") + HORIZON_DAYS * arrays.mean("on_sale")) / 2,
        )
        .withColumn(
            "spread", sqrt(HORIZON_DAYS * daily_variance + (DRIFT * expected) ** 2)
        )
        .withColumn("band", least(band, lit(N_VOLUME_BANDS - 1)))
    )


def _safety_factors(training: DataFrame, service_level: float) -> list[float]:
    """Estimate a safety factor for each volume band.

    Each is shrunk towards the pooled factor, which is itself shrunk towards the normal quantile.
    """
    error = expr("(actual_units - expected) / spread")
    band_stats = training.rollup("band").agg(
        count("*"), percentile_approx(error, service_level)
    )
    estimates = {
        band: (n_samples, factor) for band, n_samples, factor in band_stats.collect()
    }

    def shrink_to_prior(band: int | None, prior: float) -> float:
        n_samples, factor = estimates.get(band, (0, prior))
        return (n_samples * factor + PRIOR_CASES * prior) / (n_samples + PRIOR_CASES)

    pooled = shrink_to_prior(None, NormalDist().inv_cdf(service_level))
    return [shrink_to_prior(band, pooled) for band in range(N_VOLUME_BANDS)]


def stock_level_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 28-day stock levels at a 90% service level for each store and item with recent sales."""
    return plan_stock(
        RetailTables(spark, data_dir).units, new_scratch_path(spark, "stock-levels")
    )
