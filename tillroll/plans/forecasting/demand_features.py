"""Build the demand model's examples as NumPy arrays, in small batches of series.

Array axes are (series, cut-off, horizon day). The module is pickled by value and shipped to the
executors with each task.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tillroll.plans.forecasting.holdout import HORIZON_DAYS, YEAR_DAYS
from tillroll.sources.calendar import DAYS_PER_WEEK

cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUARTER_WEEKS = 13
QUARTER_DAYS = QUARTER_WEEKS * DAYS_PER_WEEK
BASELINE_WEEKS = 8
BASELINE_DAYS = BASELINE_WEEKS * DAYS_PER_WEEK
SEASON_DAYS = 6 * DAYS_PER_WEEK
LOOKBACK_DAYS = YEAR_DAYS + BASELINE_DAYS
# Small enough for a batch's arrays to fit in the CPU cache.
EXAMPLES_PER_BATCH = 2**14


class Periods(NamedTuple):
    """Baseline price weeks and calendar attributes of the horizon days, with one row per cut-off."""

    cutoff: np.ndarray
    usual_weeks: np.ndarray
    week_no: np.ndarray
    weekday_no: np.ndarray
    is_event: np.ndarray


class Examples(NamedTuple):
    """A batch of examples. Arrays that are constant over the horizon have length 1 on that axis."""

    features: dict[str, np.ndarray]
    label: np.ndarray
    weight: np.ndarray
    mean_28: np.ndarray


def iter_example_batches(
    batches: Iterator[pa.RecordBatch], periods: Periods
) -> Iterator[tuple[pa.RecordBatch, Examples]]:
    """Split rows of ``units`` and ``prices`` into mini-batches and yield each with its examples."""
    n_series = max(EXAMPLES_PER_BATCH // periods.week_no.size, 1)
    for batch in batches:
        for start in range(0, len(batch), n_series):
            mini_batch = batch.slice(start, n_series)
            units, prices = (
                mini_batch[name]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(mini_batch), -1)
                for name in ("units", "prices")
            )
            yield mini_batch, _build_examples(
                units.astype(float), prices.astype(float), periods
            )


def _build_examples(
    units: np.ndarray, prices: np.ndarray, periods: Periods
) -> Examples:
    """Build examples from each series' daily ``units`` and weekly ``prices`` (NaN where missing)."""
    cutoff = periods.cutoff
    horizon_offsets = np.arange(HORIZON_DAYS)
    prefix_sums = np.pad(units.cumsum(axis=1), ((0, 0), (1, 0)))
    days_on_sale = cutoff - (units > 0).argmax(axis=1)[:, None, None]

    def sum_window(n_days: int, days_ago: int = 0) -> np.ndarray:
        end = cutoff - days_ago
        return prefix_sums.take(end, axis=1) - prefix_sums.take(end - n_days, axis=1)

    mean_7 = sum_window(7) / 7
    mean_28 = sum_window(28) / 28
    mean_quarter, mean_year = (
        sum_window(n) / days_on_sale.clip(28, n) for n in (QUARTER_DAYS, YEAR_DAYS)
    )
    level = (mean_28 + mean_quarter) / 2
    quarter_idx = (cutoff - QUARTER_DAYS + np.arange(QUARTER_DAYS)).reshape(
        -1, QUARTER_WEEKS, DAYS_PER_WEEK
    )
    weekday_effect = (
        units.take(quarter_idx, axis=1).sum(axis=2) / QUARTER_WEEKS
        - sum_window(QUARTER_DAYS) / QUARTER_DAYS
    )

    # Smooth both rates by 0.5 units per day to shrink the seasonality of sparse series towards zero.
    seasonal_rate = (
        sum_window(SEASON_DAYS, days_ago=YEAR_DAYS - SEASON_DAYS) / SEASON_DAYS + 0.5
    )
    baseline_rate = sum_window(BASELINE_DAYS, days_ago=YEAR_DAYS) / BASELINE_DAYS + 0.5
    seasonality = np.tanh(np.log(seasonal_rate / baseline_rate)) * (
        days_on_sale > YEAR_DAYS
    )
    price_change, is_delisted = _price_change_features(prices, periods)

    features = {
        "last week against the mean": mean_7 - mean_28,
        "last quarter against the mean": mean_quarter - mean_28,
        "last year against the mean, while selling": (mean_year - mean_28)
        * (mean_28 > 0),
        "return after four weeks without sales": mean_quarter * (mean_28 == 0),
        "the series' own weekday pattern": weekday_effect.take(
            horizon_offsets % DAYS_PER_WEEK, axis=2
        ),
        "the season a year ago": level * seasonality,
        "price move": level * price_change,
        "price withdrawn": level * is_delisted,
        "event day": level * periods.is_event,
        **{
            f"weekday {n}": level * ((periods.weekday_no == n) - 1 / 7)
            for n in range(1, 8)
        },
    }
    # Variance grows with the sales level. Without weights, a few high-volume items would dominate.
    weight = (1 + np.maximum(level, mean_year)) ** -1.5
    return Examples(
        features,
        units.take(cutoff + horizon_offsets, axis=1) - mean_28,
        weight,
        mean_28,
    )


def stand_ins(moments: np.ndarray) -> tuple[np.ndarray, float]:
    """Return synthetic points and a per-point weight that reproduce the examples' least-squares fit.

    ``moments`` is the examples' weighted Gram matrix, with the intercept column first. Two points
    on each principal axis preserve the total weight, means and covariances.
    """
    total_weight = moments[0, 0]
    mean = moments[0, 1:] / moments[0, 0]
    covariance = moments[1:, 1:] / total_weight - np.outer(mean, mean)
    # Scaling keeps an unused feature at exactly 0. Otherwise the regression's standardisation
    # would amplify any numerical noise in it.
    std = np.sqrt(covariance.diagonal().clip(0))
    scale = np.where(std > 0, std, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(scale, scale))
    offsets = (eigenvectors * np.sqrt(len(mean) * eigenvalues.clip(0))).T * std
    return np.vstack([mean + offsets, mean - offsets]), total_weight / (2 * len(mean))


def _price_change_features(
    prices: np.ndarray, periods: Periods
) -> tuple[np.ndarray, np.ndarray]:
    """Return each horizon day's log price change from the baseline, and a delisted flag.

    The flag marks days that have a baseline price but no current price. Extreme changes are
    treated as data entry errors and smoothly damped towards zero.
    """
    log_prices = np.log(prices)
    baseline, future = (
        log_prices.take(n, axis=1) for n in (periods.usual_weeks, periods.week_no)
    )
    n_baseline = (~np.isnan(baseline)).sum(axis=2, keepdims=True)
    baseline_mean = np.nansum(baseline, axis=2, keepdims=True) / np.maximum(
        n_baseline, 1
    )
    log_change = np.where(
        (n_baseline > 0) & ~np.isnan(future), future - baseline_mean, 0
    )
    return log_change * np.exp(-log_change * log_change), (n_baseline > 0) & np.isnan(
        future
    )
