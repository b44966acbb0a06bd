"""Tests for forecasts against held-out data."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    PRICES_SCHEMA,
    assert_rows_equal,
    query_duckdb,
    with_sample_dataset,
    parametrize_jobs,
)
from tillroll.operators.hierarchy import GEO_LEVELS, PRODUCT_LEVELS
from tillroll.operators.series import daily_series
from tillroll.plans.forecasting.backtest import score_baselines
from tillroll.plans.forecasting.demand_model import forecast_demand
from tillroll.plans.forecasting.holdout import SCORES_FILE
from tillroll.plans.forecasting.reconciliation import coherent_forecasts
from tillroll.plans.forecasting.replenishment import simulate_replenishment
from tillroll.plans.forecasting.smoothing import (
    croston_rates,
    fit_exponential_smoothing,
)
from tillroll.plans.forecasting.stock_levels import plan_stock
from tillroll.sources.tables import RetailTables


def load_sales_series(data_dir: str) -> dict[tuple, np.ndarray]:
    sql = (
        "SELECT store_id, item_id, list(units ORDER BY day_no) FROM series GROUP BY ALL"
    )
    return {
        (store, item): np.array(units)
        for store, item, units in query_duckdb(data_dir, sql)
    }


def make_weekly_seasonal_rows(holdout_factor: int = 1) -> list[tuple]:
    """Generate series with triple demand on two days per week, two of them with a bulk order."""
    rates = np.outer(np.linspace(0.5, 12, 24), np.resize([3, 3, 1, 1, 1, 1, 1], 476))
    sales = np.random.default_rng(3).poisson(rates)
    sales[[0, 9], [-60, -90]] = 50_000
    sales[:, -28:] *= holdout_factor
    return [("N", f"I{i}", series) for i, series in enumerate(sales.tolist())]


@parametrize_jobs("demand_forecast")
def test_forecast_covers_every_series_and_holdout_day(result, data_dir):
    holdout = query_duckdb(data_dir, "FROM series WHERE day_no > 1885")
    assert_rows_equal(result.drop_columns("forecast_units"), holdout)
    forecasts = result["forecast_units"].to_numpy()
    assert np.isfinite(forecasts).all() and (forecasts >= 0).all()


@with_sample_dataset
@parametrize_jobs("demand_forecast")
def test_demand_model_outperforms_both_baselines(result, data_dir):
    series = load_sales_series(data_dir)
    errors = Counter()
    for row in result.to_pylist():
        history = series[row["store_id"], row["item_id"]][:1885]
        forecasts = {
            "model": row["forecast_units"],
            "last_week": history[-7:][(row["day_no"] - 1886) % 7],
            "mean_28": history[-28:].mean(),
        }
        errors.update(
            {name: (f - row["actual_units"]) ** 2 for name, f in forecasts.items()}
        )
    assert errors["model"] < min(errors["last_week"], errors["mean_28"])


def test_demand_model_learns_weekly_seasonality_without_holdout_leakage(
    wide, frame, calendar, tmp_path
):
    baseline, scaled = (
        forecast_demand(
            wide(make_weekly_seasonal_rows(factor)),
            calendar,
            frame(PRICES_SCHEMA, []),
            f"{tmp_path}/{factor}",
        )
        for factor in (1, 10)
    )
    assert_rows_equal(scaled.drop("actual_units"), baseline.drop("actual_units"))
    scores = json.loads((tmp_path / "1" / SCORES_FILE).read_text())
    assert scores["model_error"] < 0.7 * min(
        scores["last_week_error"], scores["mean_28_error"]
    )
    assert (tmp_path / "1" / "model").is_dir()


@parametrize_jobs("stock_level_forecast")
def test_every_series_with_recent_sales_has_stock_level(result, data_dir):
    totals = [
        (*key, u[-56:-28].sum(), u[-28:].sum())
        for key, u in load_sales_series(data_dir).items()
    ]
    assert_rows_equal(
        result.drop_columns("stock_level"), [row for row in totals if row[2] > 0]
    )
    levels = result["stock_level"].to_numpy()
    assert np.isfinite(levels).all() and (levels >= 0).all()


@with_sample_dataset
@parametrize_jobs("stock_level_forecast")
def test_stock_levels_approximate_target_coverage_and_reduce_pinball_loss(result):
    rows = result.to_pandas()

    def pinball_loss(stock) -> float:
        shortfall = rows.actual_units - stock
        return np.maximum(0.9 * shortfall, -0.1 * shortfall).sum()

    assert 0.8 <= (rows.actual_units <= rows.stock_level).mean() <= 0.97
    assert pinball_loss(rows.stock_level) < pinball_loss(rows.recent_units)


def test_holdout_affects_reported_coverage_but_not_stock_levels(wide, tmp_path):
    baseline, scaled = (
        plan_stock(wide(make_weekly_seasonal_rows(factor)), f"{tmp_path}/{factor}")
        for factor in (1, 10)
    )
    assert_rows_equal(scaled.drop("actual_units"), baseline.drop("actual_units"))
    assert all(
        row.stock_level < 2 * row.recent_units + 20 for row in baseline.collect()
    )
    assert json.loads((tmp_path / "1" / SCORES_FILE).read_text())["coverage"] > 0.7
    assert json.loads((tmp_path / "10" / SCORES_FILE).read_text())["coverage"] == 0


@parametrize_jobs("reconciled_forecast")
def test_reconciled_totals_match_across_hierarchy_levels(result, dataset):
    totals = defaultdict(Counter)
    for row in result.to_pylist():
        assert row["reconciled_forecast"] >= 0
        level = row["geo_level"], row["product_level"]
        totals[row["weeks_ahead"]][level] += row["reconciled_forecast"]
    assert len(totals) == (0 if dataset == "empty" else 4)
    for by_level in totals.values():
        assert len(by_level) == len(GEO_LEVELS) * len(PRODUCT_LEVELS)
        assert min(by_level.values()) == pytest.approx(max(by_level.values()))


def test_reconciled_forecasts_outperform_base_and_mean_on_holdout(spark, folders):
    tables = RetailTables(spark, folders["sf0.01"])
    train_df = tables.units.drop(*[f"d_{day_no}" for day_no in range(1886, 1914)])
    leaf_filter = "geo_level = 'store' and product_level = 'item'"
    rows = (
        coherent_forecasts(train_df, tables.calendar)
        .where(leaf_filter)
        .dropna()
        .toPandas()
    )
    weekly_by_key = {
        key: u[-56:].reshape(8, 7).sum(axis=1)
        for key, u in load_sales_series(folders["sf0.01"]).items()
    }
    weekly_units = np.array(
        [weekly_by_key[key] for key in zip(rows.geo_id, rows.product_id)]
    )
    actual = weekly_units[range(len(rows)), 3 + rows.weeks_ahead]
    forecasts = (
        rows.reconciled_forecast,
        rows.base_forecast,
        weekly_units[:, :4].mean(axis=1),
    )
    reconciled_mse, *baseline_mses = [
        np.mean((forecast - actual) ** 2) for forecast in forecasts
    ]
    assert len(rows) == 4 * len(weekly_by_key) and reconciled_mse < min(baseline_mses)


def test_demand_and_stock_forecasts_train_on_early_history(
    wide, frame, calendar, tmp_path
):
    def run_forecasts(early_rates: list[int]) -> tuple[float, float]:
        rates = np.concatenate([np.resize(early_rates, 700), np.full(1213, 5)])
        units = wide([("N", "TEA", rates.tolist())])
        path = f"{tmp_path}/{len(early_rates)}"
        daily = forecast_demand(
            units, calendar, frame(PRICES_SCHEMA, []), f"{path}/daily"
        ).toPandas()
        return (
            daily.forecast_units.std(),
            plan_stock(units, f"{path}/stock").first().stock_level,
        )

    steady = run_forecasts([5])
    volatile = run_forecasts([15, 15, 1, 1, 1, 1, 1] * 4 + [1] * 56)
    assert steady[0] < 0.01 < volatile[0]
    assert steady[1] < volatile[1]


def test_bulk_order_inflates_stock_level_only_when_uncapped(wide, tmp_path):
    capped, uncapped = (
        plan_stock(
            wide(make_weekly_seasonal_rows()),
            f"{tmp_path}/{factor}",
            bulk_factor=factor,
        )
        .where("item_id = 'I0'")
        .first()
        for factor in (4, None)
    )
    assert capped.stock_level < 100 < 5000 < uncapped.stock_level


@parametrize_jobs("replenishment_replay")
def test_replenishment_matches_daily_reference_simulation(result, data_dir):
    expected = []
    for key, demand in load_sales_series(data_dir).items():
        demand, orders, fulfilled, closing_stock = [0, *demand.tolist()], {}, [], [0]
        for day in range(14, 1914):
            if day >= 17:
                stock = closing_stock[-1] + orders.get(day - 3, 0)
                fulfilled.append(min(stock, demand[day]))
                closing_stock.append(stock - fulfilled[-1])
            if (
                day % 7 == 0
                and (shortfall := sum(demand[day - 13 : day + 1]) - closing_stock[-1])
                > 0
            ):
                orders[day] = shortfall
        if total_demand := sum(demand[17:]):
            n_stock_out_days = sum(
                sold < demanded for sold, demanded in zip(fulfilled, demand[17:])
            )
            expected.append(
                (
                    *key,
                    total_demand,
                    sum(fulfilled),
                    n_stock_out_days,
                    np.mean(closing_stock[1:]),
                    len(orders),
                    closing_stock[-1],
                )
            )
    assert_rows_equal(result, expected)


def test_in_transit_stock_is_not_reordered(wide):
    # Day 2 orders 6 units, due on day 11. Day 9 raises the quantity on order to 8.
    # On day 16, 2 units are still on order against a target of 3.
    series = daily_series(
        wide([("N", "TEA", [3, 3, 0, 0, 0, 0, 0, 4, 4, 9, 1, 0, 0, 4, 3, 0])])
    )
    assert_rows_equal(
        simulate_replenishment(series, cover_days=2, lead_days=9),
        [("N", "TEA", 8, 6, 1, 16 / 6, 3, 0)],
    )


def test_reconciliation_propagates_chain_seasonality_to_low_volume_series(
    wide, calendar
):
    # Demand doubles for four weeks, as it did 52 weeks earlier.
    rates = np.where((np.arange(448) - 56) % 364 < 28, 4, 2)
    sales = np.random.default_rng(5).poisson(rates, (600, 448))
    ids = [
        (f"S{n % 20}", f"I{n // 20}", f"R{n % 2}", "FOOD", f"D{n // 300}")
        for n in range(600)
    ]
    columns = ("store_id", "item_id", "state_id", "cat_id", "dept_id")
    units = wide(
        [(*key, series) for key, series in zip(ids, sales.tolist())],
        columns,
        n_days=420,
    )

    rows = coherent_forecasts(units, calendar).toPandas()

    store_rows = rows[rows.geo_level == "store"]
    leaves, stores = (
        store_rows[store_rows.product_level == level] for level in ("item", "all")
    )
    key = ["geo_id", "weeks_ahead"]
    assert np.allclose(
        *[pdf.groupby(key).reconciled_forecast.sum() for pdf in (leaves, stores)]
    )
    holdout = dict(
        zip([key[:2] for key in ids], sales[:, 420:].reshape(-1, 4, 7).sum(axis=2))
    )
    actual = [
        holdout[r.geo_id, r.product_id][r.weeks_ahead - 1] for r in leaves.itertuples()
    ]
    base_mse = ((leaves.base_forecast - actual) ** 2).mean()
    assert ((leaves.reconciled_forecast - actual) ** 2).mean() < 0.5 * base_mse


def test_smoothing_starts_at_first_sale_and_selects_best_alpha(wide):
    levels = fit_exponential_smoothing(
        daily_series(wide([("N", "TEA", [0, 4, 8, 8])])), alphas=(0.1, 0.5)
    )
    assert_rows_equal(levels, [("N", "TEA", 0.5, 4.0**2 + 2.0**2, 7.0)])


def test_croston_rate_starts_at_second_sale_and_ignores_trailing_zeros(wide):
    units = wide([("N", "TEA", [9, 0, 4, 0, 0, 0, 8, 0]), ("N", "ONCE", [0] * 7 + [3])])
    assert_rows_equal(
        croston_rates(daily_series(units), alpha=0.5), [("N", "TEA", 6.0, 3.0, 2.0)]
    )


def test_backtest_raises_on_insufficient_history(wide):
    with pytest.raises(ValueError, match="needs 448 days of sales; the table has 3"):
        score_baselines(wide([("N", "TEA", [1, 2, 3])]))
