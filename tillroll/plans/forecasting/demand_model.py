"""A global regression model of daily unit sales across all stores and items.

The target is the difference between a day's units and the series' mean over the 28 days before the
cutoff. Every feature is either in units or scaled by the series' level, so the same coefficients
apply to high- and low-volume series. A ridge penalty shrinks the forecast towards that mean when
the signal is weak. The model is trained on the full history, with the last 28 days held out.

Each series yields over a thousand examples, but least squares only needs their cross-product sums.
Each task accumulates those sums, so the training examples are never materialized as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, avg, coalesce, col, expr, lit

from tillroll.functions.matrices import to_list_array, to_dense_matrix
from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.joins import hint_sort_merge
from tillroll.operators.reshape import all_days
from tillroll.operators.series import daily_series
from tillroll.operators.weekly_prices import price_histories
from tillroll.plans.forecasting.demand_features import (
    LOOKBACK_DAYS,
    BASELINE_DAYS,
    BASELINE_WEEKS,
    Periods,
    iter_example_batches,
    stand_ins,
)
from tillroll.plans.forecasting.holdout import (
    BULK_FACTOR,
    HORIZON_DAYS,
    all_cutoffs,
    lookback_units,
    report_scores,
    cap_bulk_orders,
)
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.scratch import checkpoint, new_scratch_path, checkpoint_to_parquet
from tillroll.sources.tables import RetailTables

RIDGE_PENALTY = 0.3

Batches = Iterator[pa.RecordBatch]


def forecast_demand(
    units: DataFrame,
    calendar: SalesCalendar,
    prices: DataFrame,
    path: str,
    bulk_factor: int | None = BULK_FACTOR,
) -> DataFrame:
    """Return ``actual_units`` and ``forecast_units`` per series for each of the last 28 days.

    The model is trained on all earlier periods, saved under the new directory ``path``, and
    reloaded for scoring. The mean squared errors of the model and two baselines are written to the
    same directory. ``bulk_factor`` is passed to ``cap_bulk_orders``.
    """
    days = all_days(units)
    *training_cutoffs, holdout_cutoff = all_cutoffs(units, LOOKBACK_DAYS)
    price_history = hint_sort_merge(price_histories(prices, calendar))
    capped = cap_bulk_orders(daily_series(units), holdout_cutoff, bulk_factor)
    with_prices = capped.join(price_history, list(STORE_ITEM_KEY), "left").withColumns(
        {
            "sold": F.slice("sold", -2 * HORIZON_DAYS, 2 * HORIZON_DAYS),
            "prices": coalesce("prices", array_repeat(lit(None), len(calendar.weeks))),
        }
    )
    series = checkpoint_to_parquet(with_prices, "priced-series")

    holdout = _held_out_examples(
        series, _build_periods(calendar, days, [holdout_cutoff]), days[-HORIZON_DAYS:]
    )
    if series.isEmpty():
        predictions = holdout.withColumn("prediction", lit(0.0))
    else:
        regression = LinearRegression(
            regParam=RIDGE_PENALTY,
            fitIntercept=False,
            solver="normal",
            weightCol="weight",
        )
        training = checkpoint(
            _training_rows(series, _build_periods(calendar, days, training_cutoffs))
        )
        regression.fit(training).save(f"{path}/model")
        predictions = LinearRegressionModel.load(f"{path}/model").transform(holdout)

    forecast = predictions.withColumn(
        "model", expr("greatest(mean_28 + prediction, 0D)")
    )
    scored = checkpoint_to_parquet(
        forecast.drop("features", "mean_28", "prediction"), "forecasts"
    )
    forecast_columns = {
        "model": "model",
        "last_week": "last_week",
        "mean_28": "mean_sold",
    }
    error_metrics = {
        f"{method}_error": avg((col(column) - col("actual_units")) ** 2)
        for method, column in forecast_columns.items()
    }
    report_scores(scored, path, error_metrics)
    return scored.selectExpr(
        *STORE_ITEM_KEY, "day_no", "actual_units", "model as forecast_units"
    )


def _build_periods(calendar: SalesCalendar, days: range, cutoffs: list[int]) -> Periods:
    horizons = [
        [calendar.day(n) for n in days[cutoff : cutoff + HORIZON_DAYS]]
        for cutoff in cutoffs
    ]
    baseline_start_weeks = [
        calendar.day(days[cutoff - BASELINE_DAYS]).week_no for cutoff in cutoffs
    ]
    return Periods(
        cutoff=np.array(cutoffs)[:, None],
        usual_weeks=np.add.outer(baseline_start_weeks, range(BASELINE_WEEKS)),
        week_no=np.array([[day.week_no for day in horizon] for horizon in horizons]),
        weekday_no=np.array(
            [[day.weekday_no for day in horizon] for horizon in horizons]
        ),
        is_event=np.array(
            [[day.event_name is not None for day in horizon] for horizon in horizons]
        ),
    )


def _training_rows(series: DataFrame, periods: Periods) -> DataFrame:
    """Compress each partition's examples into a few ``features, label, weight`` rows with the same fit."""

    def compress_partition(batches: Batches) -> Batches:
        moments, buffer = 0, np.empty(0)
        for _, examples in iter_example_batches(batches, periods):
            columns = [1, *examples.features.values(), examples.label]
            sqrt_weight = np.sqrt(examples.weight)
            if buffer.shape[1:] != examples.label.shape:
                buffer = np.empty((len(columns), *examples.label.shape))
            for i, column in enumerate(columns):
                buffer[i] = column * sqrt_weight
            weighted = buffer.reshape(len(columns), -1)
            moments += weighted @ weighted.T
        if np.any(moments):
            points, weight = stand_ins(moments)
            data = {"features": to_list_array(points[:, :-1]), "label": points[:, -1]}
            yield pa.record_batch({**data, "weight": np.full(len(points), weight)})

    schema = "features array<double>, label double, weight double"
    compressed = series.select("units", "prices").mapInArrow(compress_partition, schema)
    return compressed.withColumn("features", array_to_vector("features"))


def _held_out_examples(series: DataFrame, period: Periods, days: range) -> DataFrame:
    """Return one row per series and holdout day, with ``features`` and both baselines."""

    def build_features(batches: Batches) -> Batches:
        for batch, examples in iter_example_batches(batches, period):
            history, actual = np.hsplit(to_dense_matrix(batch["sold"]), 2)
            features = np.stack(
                np.broadcast_arrays(*examples.features.values()), axis=-1
            )
            series_indices = np.arange(len(batch)).repeat(HORIZON_DAYS)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(series_indices)
                        for name in STORE_ITEM_KEY
                    },
                    "actual_units": actual.ravel(),
                    "day_no": np.tile(np.array(days, np.int32), len(batch)),
                    "features": to_list_array(
                        features.reshape(len(series_indices), -1)
                    ),
                    "mean_28": examples.mean_28.ravel()[series_indices],
                    "mean_sold": history.mean(axis=1)[series_indices],
                    "last_week": history[:, np.arange(HORIZON_DAYS) % 7 - 7].ravel(),
                }
            )

    schema = series.selectExpr(
        *STORE_ITEM_KEY,
        "sold[0] as actual_units",
        "0 as day_no",
        "prices as features",
        "0D as mean_28",
        "0D as mean_sold",
        "sold[0] as last_week",
    ).schema
    return series.mapInArrow(build_features, schema).withColumn(
        "features", array_to_vector("features")
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per store and item for the last 28 days."""
    tables = RetailTables(spark, data_dir)
    path = new_scratch_path(spark, "demand-model")
    return forecast_demand(tables.units, tables.calendar, tables.prices, path)
