"""Forecasts at all twelve hierarchy levels, reconciled so that the levels add up.

Aggregate levels give better estimates of seasonality, while granular levels capture the store and
item mix. Each level's base forecasts are disaggregated to the leaf series, which gives twelve
coherent sets of forecasts (Hollyman, Petropoulos and Tipping, 2021). These are combined with the
weights that minimize the backtest error over all earlier cutoffs. This approach needs no matrix
over all series and never produces a negative forecast.

Each series is stored as one row, with an array over all cutoffs for each metric. It is exploded to
one row per cutoff only just before aggregation, and group-level tables are never broadcast.
"""

from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat_ws, expr, inline, lit

from tillroll.functions.literals import array_literal
from tillroll.functions.matrices import to_list_array, to_dense_matrix
from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.hierarchy import (
    GEO_LEVELS,
    NODE,
    PARENT_IDS,
    PRODUCT_LEVELS,
    explode_hierarchy_levels,
)
from tillroll.operators.joins import null_safe_join, hint_sort_merge
from tillroll.operators.reshape import all_days, last_days
from tillroll.operators.series import sum_by_day
from tillroll.operators.sizing import estimate_bytes, spread
from tillroll.sources.calendar import DAYS_PER_WEEK, SalesCalendar
from tillroll.sources.scratch import checkpoint_to_parquet
from tillroll.sources.tables import RetailTables

YEAR_WEEKS = 52
# A series' level is the average of its trailing means over these window sizes, in weeks.
LEVEL_WEEKS = (4, 13)
MIN_WEEKS = YEAR_WEEKS + min(LEVEL_WEEKS)
# Weekly units added to both terms of the seasonal ratio to keep it near 1 for low-volume groups.
SEASON_SMOOTHING_UNITS = 500
# L2 penalty that shrinks towards uniform weights, in units of weighted squared error.
WEIGHT_PENALTY = 100.0

LEAF_KEYS = (*STORE_ITEM_KEY, *PARENT_IDS)
# All series in a section belong to the same group at every level above the item.
SECTION_KEYS = ("store_id", *PARENT_IDS)
CASE_KEYS = ("cutoff", "weeks_ahead")
PRIOR_YEAR_COLUMNS = ("units_then", "levels_then")
METRIC_COLUMNS = ("level", "actual", *PRIOR_YEAR_COLUMNS)
HIERARCHY_LEVELS = [
    f"{geo_level}_{product_level}"
    for geo_level, product_level in product(GEO_LEVELS, PRODUCT_LEVELS)
]


def coherent_forecasts(
    units: DataFrame, calendar: SalesCalendar, n_weeks: int = 4
) -> DataFrame:
    """Forecast units for each group at each level for the ``n_weeks`` after the table's last day.

    ``base_forecast`` is the group's recent level times its seasonal factor, estimated from the same
    period in all prior years. ``reconciled_forecast`` adds up across all levels. Groups with no
    sales in the last 13 weeks get a forecast of 0.
    """
    if not 0 < n_weeks < YEAR_WEEKS:
        raise ValueError(f"The forecast must be for 1 to {YEAR_WEEKS - 1} weeks")
    n_history_weeks = max(len(all_days(units)) // DAYS_PER_WEEK, MIN_WEEKS)
    days = last_days(units, n_history_weeks * DAYS_PER_WEEK)
    weekly = sum_by_day(units, days, LEAF_KEYS, step=DAYS_PER_WEEK)
    cutoffs = enumerate(range(n_history_weeks - n_weeks, MIN_WEEKS - 1, -n_weeks))
    future_cases = [(n_history_weeks, horizon) for horizon in range(1, n_weeks + 1)]
    cases = [(cutoff, 1 + i % n_weeks) for i, cutoff in cutoffs] + future_cases
    leaves = checkpoint_to_parquet(_at_each_case(weekly, cases), "series-cases")
    weights = _fit_weights(
        _forecasts_by_level(leaves, cases).filter(
            f"cutoff < {n_history_weeks} and level > 0"
        )
    )

    latest_metrics = leaves.withColumns(
        {name: F.slice(name, -n_weeks, n_weeks) for name in METRIC_COLUMNS}
    )
    forecast = sum(
        weight * col(level_name)
        for level_name, weight in zip(HIERARCHY_LEVELS, weights)
    )
    return (
        explode_hierarchy_levels(
            _forecasts_by_level(latest_metrics, future_cases).withColumn(
                "forecast", forecast
            )
        )
        .groupBy(*NODE, "weeks_ahead")
        .agg(
            expr(f"sum(level) * ({_seasonal_factor_sql('sum({})')})").alias(
                "base_forecast"
            ),
            F.sum("forecast").alias("reconciled_forecast"),
        )
        .withColumn("first_day", days.stop + DAYS_PER_WEEK * (col("weeks_ahead") - 1))
        .select(
            *NODE,
            "weeks_ahead",
            calendar.date_of("first_day").alias("week_start"),
            "base_forecast",
            "reconciled_forecast",
        )
    )


def _at_each_case(weekly: DataFrame, cases: list[tuple[int, int]]) -> DataFrame:
    """Compute each series' ``METRIC_COLUMNS`` as arrays with one element per case.

    A case is a (cutoff, horizon) pair. ``actual`` is NaN for future weeks.
    """

    @arrow_udf(", ".join(f"{name} array<double>" for name in METRIC_COLUMNS))
    def compute_metrics(units: pa.Array) -> pa.Array:
        weekly_units = to_dense_matrix(units).T
        cumulative_units = np.pad(weekly_units.cumsum(axis=0), ((1, 0), (0, 0)))
        missing_actuals = np.full(len(units), np.nan)

        def trailing_mean(week: int, window_size: int) -> np.ndarray:
            window_size = min(week, window_size)
            return (
                cumulative_units[week] - cumulative_units[week - window_size]
            ) / window_size

        def estimate_level(week: int) -> np.ndarray:
            return sum(
                trailing_mean(week, window_size) for window_size in LEVEL_WEEKS
            ) / len(LEVEL_WEEKS)

        def compute_case_metrics(cutoff: int, horizon: int) -> tuple[np.ndarray, ...]:
            prior_year_cutoffs = range(
                cutoff - YEAR_WEEKS, min(LEVEL_WEEKS) - 1, -YEAR_WEEKS
            )
            return (
                estimate_level(cutoff),
                (
                    weekly_units[cutoff + horizon - 1]
                    if cutoff + horizon <= len(weekly_units)
                    else missing_actuals
                ),
                sum(
                    trailing_mean(week + horizon + 1, 3) for week in prior_year_cutoffs
                ),
                sum(map(estimate_level, prior_year_cutoffs)),
            )

        values_by_metric = zip(*[compute_case_metrics(*case) for case in cases])
        metric_arrays = [
            to_list_array(np.column_stack(values)) for values in values_by_metric
        ]
        return pa.StructArray.from_arrays(metric_arrays, METRIC_COLUMNS)

    return weekly.select(*LEAF_KEYS, compute_metrics("units").alias("figures")).select(
        *LEAF_KEYS, "figures.*"
    )


def _seasonal_factor_sql(total: str) -> str:
    """Build the SQL for a group's seasonal factor: the smoothed prior-year ratio of units to level.

    ``total`` is a SQL template that sums a metric, with ``{}`` as the column name placeholder.
    """
    numerator, denominator = (
        f"({total.format(name)} + {SEASON_SMOOTHING_UNITS})"
        for name in PRIOR_YEAR_COLUMNS
    )
    return f"{numerator} / {denominator}"


def _array_by_case(sql: str, n_cases: int) -> Column:
    """Build an array that evaluates ``sql`` per case, substituting its index into ``[case]``."""
    return expr(
        f"array({', '.join(sql.replace('[case]', f'[{i}]') for i in range(n_cases))})"
    )


def _with_seasonal_factors(leaves: DataFrame, n_cases: int) -> DataFrame:
    """Add a column for each of ``HIERARCHY_LEVELS`` with the group's seasonal factors by case.

    An item has one series per store, so item-level groups are summed with window functions that
    share a single shuffle.
    """
    n_bytes = estimate_bytes(
        leaves.count(), n_cases * len(METRIC_COLUMNS) * len(GEO_LEVELS)
    )
    by_item = spread(leaves, n_bytes, "item_id")
    for geo_level, geo_id in GEO_LEVELS.items():
        partition_keys = ", ".join(filter(None, ("item_id", geo_id)))
        factor_sql = _seasonal_factor_sql(
            f"sum({{}}[case]) over (partition by {partition_keys})"
        )
        by_item = by_item.withColumn(
            f"{geo_level}_item", _array_by_case(factor_sql, n_cases)
        )
    return null_safe_join(
        by_item,
        hint_sort_merge(_section_seasonal_factors(leaves, n_cases)),
        SECTION_KEYS,
    )


def _section_seasonal_factors(leaves: DataFrame, n_cases: int) -> DataFrame:
    """Return one row per section with its groups' seasonal factors at the levels above the item."""
    totals = [
        _array_by_case(f"sum({name}[case])", n_cases).alias(name)
        for name in PRIOR_YEAR_COLUMNS
    ]
    sections = (
        leaves.groupBy(*SECTION_KEYS).agg(*totals).withColumn("item_id", lit(None))
    )
    memberships = explode_hierarchy_levels(sections).filter("product_level != 'item'")
    group_factors = memberships.groupBy(*NODE).agg(
        _array_by_case(_seasonal_factor_sql("sum({}[case])"), n_cases).alias("season")
    )
    levels_above_item = [
        level_name
        for level_name in HIERARCHY_LEVELS
        if not level_name.endswith("_item")
    ]
    return (
        null_safe_join(memberships, hint_sort_merge(group_factors), NODE)
        .withColumn("version", concat_ws("_", "geo_level", "product_level"))
        .groupBy(*SECTION_KEYS)
        .agg(
            *[
                expr(
                    f"first(season) filter (where version = '{level_name}') as {level_name}"
                )
                for level_name in levels_above_item
            ]
        )
    )


def _forecasts_by_level(leaves: DataFrame, cases: list[tuple[int, int]]) -> DataFrame:
    """Return one row per series and case, with its share of the group forecast at each level."""
    case_array = array_literal(
        [{"position": i, **dict(zip(CASE_KEYS, case))} for i, case in enumerate(cases)],
        "struct<position int, cutoff int, weeks_ahead int>",
    )
    return (
        _with_seasonal_factors(leaves, len(cases))
        .select("*", inline(case_array))
        .selectExpr(
            *LEAF_KEYS,
            *CASE_KEYS,
            *[f"{name}[position] as {name}" for name in METRIC_COLUMNS],
            *[
                f"level[position] * {level_name}[position] as {level_name}"
                for level_name in HIERARCHY_LEVELS
            ],
        )
    )


def _fit_weights(level_forecasts: DataFrame) -> list[float]:
    """Fit the forecast combination weights by non-negative least squares.

    Uses coordinate descent on sums of cross-products aggregated in Spark. Noise grows with a
    series' level, so its squared error is weighted by ``1 / (1 + level)``.
    """
    columns = [*HIERARCHY_LEVELS, "actual"]
    moment_exprs = [
        expr(f"sum({a} / (1 + level) * {b})")
        for a, b in combinations_with_replacement(columns, 2)
    ]
    moments = np.zeros((len(columns), len(columns)))
    moments[np.triu_indices(len(columns))] = [
        total or 0 for total in level_forecasts.agg(*moment_exprs).first()
    ]
    moments += np.triu(moments, 1).T

    weights = np.full(len(HIERARCHY_LEVELS), 1 / len(HIERARCHY_LEVELS))
    gram = moments[:-1, :-1] + WEIGHT_PENALTY * np.eye(len(HIERARCHY_LEVELS))
    targets = moments[-1, :-1] + WEIGHT_PENALTY * weights
    for _, i in product(range(5000), range(len(weights))):
        weights[i] = max(0, weights[i] + (targets[i] - gram[i] @ weights) / gram[i, i])
    return weights.tolist()


def reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next four weeks' units at every level of the store and product hierarchies."""
    tables = RetailTables(spark, data_dir)
    return coherent_forecasts(tables.units, tables.calendar)
