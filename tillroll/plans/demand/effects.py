"""Store and item effects on demand, estimated by iterative proportional fitting.

Each iteration (sweep) fits the item factors given the store factors, then refits the store factors.
When stores share few items, this alone takes a thousand iterations or more to converge. Store
updates therefore use Nesterov momentum, which is reset after an overshoot (O'Donoghue and Candès,
"Adaptive Restart for Accelerated Gradient Schemes", 2015).
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.joins import join_skewed, prepare_skew_join
from tillroll.operators.series import selling_spans
from tillroll.sources.scratch import checkpoint
from tillroll.sources.tables import RetailTables


class ConvergenceError(RuntimeError):
    """Raised when the fitted totals do not converge to the observed totals."""


def fitted_effects(
    units: DataFrame, tolerance: float = 0.001, max_sweeps: int = 300
) -> DataFrame:
    """Fit ``expected_units = days_on_sale * store_factor * item_factor`` for each series.

    Expected totals per store and per item match the observed totals within ``tolerance``. This is
    the maximum-likelihood Poisson fit; a large residual means an item sells unusually well or badly
    in that store. Both sets of factors stay in DataFrames, and only two metrics are sent to the
    driver per iteration.
    """
    spans = checkpoint(
        selling_spans(units).select(*STORE_ITEM_KEY, "units", "days_on_sale")
    )
    store_ids = prepare_skew_join(spans.select("store_id").distinct())
    stores = store_ids.selectExpr("store_id", "1D as store_factor", "1D as last_fit")
    momentum_steps = 0
    for _ in range(max_sweeps):
        fitted = _fit_items(join_skewed(spans, stores, ["store_id"]))
        updated_stores, metrics = _fit_stores(fitted)
        if metrics["error"] < tolerance:
            return fitted.select(
                *spans.columns, "store_factor", "item_factor", "expected_units"
            )
        if metrics["overshot"]:
            momentum_steps = 0
        extrapolated_factor = col("last_fit") * col("move") ** (
            momentum_steps / (momentum_steps + 3)
        )
        stores = updated_stores.select(
            "store_id", extrapolated_factor.alias("store_factor"), "last_fit"
        )
        momentum_steps += 1
    raise ConvergenceError(
        f"Store totals are over {tolerance:.2%} off after {max_sweeps} sweeps"
    )


def _fit_items(spans: DataFrame) -> DataFrame:
    items = spans.groupBy("item_id").agg(
        expr("sum(units) / sum(days_on_sale * store_factor)").alias("item_factor")
    )
    expected_units = expr("days_on_sale * store_factor * item_factor")
    return spans.join(prepare_skew_join(items), "item_id").withColumn(
        "expected_units", expected_units
    )


def _fit_stores(fitted: DataFrame) -> tuple[DataFrame, dict]:
    """Refit the store factors and return them with the iteration's convergence metrics.

    ``last_fit`` is the new factor, and ``move`` is its ratio to the previous fit.
    """
    observation = Observation()
    stores = checkpoint(
        fitted.groupBy("store_id", "store_factor", "last_fit")
        .agg(
            F.sum("units").alias("units"),
            expr("sum(expected_units) / sum(units) as excess"),
        )
        .withColumn("move", expr("store_factor / excess / last_fit"))
        .observe(
            observation,
            expr("coalesce(max(abs(excess - 1)), 0)").alias("error"),
            expr("sum(units * ln(excess) * ln(move)) > 0").alias("overshot"),
        )
        .selectExpr("store_id", "store_factor / excess as last_fit", "move")
    )
    return stores, observation.get


def store_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store-item pair's actual units and those expected from its store and item effects."""
    return fitted_effects(RetailTables(spark, data_dir).units)
