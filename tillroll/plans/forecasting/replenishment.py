"""Backtest a weekly replenishment policy to compare its service level with the inventory it holds."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, arrow_udf, size

from tillroll.functions.matrices import to_dense_matrix, simulate_inventory
from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.series import daily_series
from tillroll.sources.calendar import DAYS_PER_WEEK
from tillroll.sources.tables import RetailTables

OUTCOME_SCHEMA = """demand_units bigint, served_units bigint, short_days int, mean_stock double,
    n_orders int, final_stock bigint"""


def simulate_replenishment(
    series: DataFrame, cover_days: int = 14, lead_days: int = 3
) -> DataFrame:
    """Simulate an order-up-to policy for each ``daily_series`` row, starting with zero stock.

    After closing on day ``cover_days`` and weekly thereafter, the inventory position (on hand plus
    on order) is raised to the demand of the last ``cover_days``. Orders arrive ``lead_days`` later,
    before opening. Demand is counted from the day of the first delivery, and unmet demand is lost.
    Series with no demand in that period are excluded.
    """
    if min(cover_days, lead_days) < 1:
        raise ValueError("Cover and lead time must be at least a day")

    @arrow_udf(OUTCOME_SCHEMA)
    def simulate(units: pa.Array) -> pa.Array:
        outcome = simulate_inventory(
            to_dense_matrix(units), cover_days, lead_days, DAYS_PER_WEEK
        )
        return pa.StructArray.from_arrays(list(outcome.values()), list(outcome))

    evaluated_demand = F.slice("units", cover_days + lead_days, size("units"))
    active_series = series.filter(array_max(evaluated_demand) > 0)
    return active_series.withColumn("outcome", simulate("units")).select(
        *STORE_ITEM_KEY, "outcome.*"
    )


def replenishment_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fulfilled demand and stock per series under weekly replenishment to 14 days of cover."""
    return simulate_replenishment(daily_series(RetailTables(spark, data_dir).units))
