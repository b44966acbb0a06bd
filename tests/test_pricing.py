"""Tests for price history, price zones and price response, focusing on boundary cases."""

import math
import re
from datetime import UTC, datetime

import numpy as np
import pytest

from tests.support import (
    PRICES_SCHEMA,
    assert_rows_equal,
    with_sample_dataset,
    parametrize_jobs,
    week_of,
)
from tillroll.plans.pricing.across_stores import price_spreads, assign_price_zones
from tillroll.plans.pricing.cannibalisation import cannibalised_shares
from tillroll.plans.pricing.history import (
    forward_fill_prices,
    store_price_index,
    price_validity_periods,
    value_reports_as_of_sent,
)
from tillroll.plans.pricing.response import (
    estimate_elasticities,
    detect_price_cuts,
    prices_and_units,
)
from tillroll.sources.tables import PRICE_CHANGES_SCHEMA, UNIT_REPORTS_SCHEMA


def make_price_rows(
    store: str, item: str, weekly_prices: list[float | None]
) -> list[tuple]:
    return [
        (store, item, week_of(7 * week_index + 1), price)
        for week_index, price in enumerate(weekly_prices)
    ]


def weekly_to_daily_units(weekly_units: list[int]) -> list[int]:
    return [daily_units for units in weekly_units for daily_units in [units] + [0] * 6]


def test_validity_periods_and_forward_fill_span_year_boundary(frame, calendar):
    continuous_rows = make_price_rows("N", "TEA", [None] * 51 + [2.0, 2.0])
    rows_with_gap = make_price_rows("N", "JAM", [None] * 50 + [3.0, 0.0, None, 3.0])
    prices_df = frame(PRICES_SCHEMA, continuous_rows + rows_with_gap)
    assert_rows_equal(
        price_validity_periods(prices_df, calendar).drop("store_id", "sell_price"),
        [("TEA", 11952, 12001, 2), ("JAM", 11951, 11951, 1), ("JAM", 12002, 12002, 1)],
    )
    assert_rows_equal(
        forward_fill_prices(prices_df, calendar),
        [("N", "JAM", 11952, 11951, 3.0, 1), ("N", "JAM", 12001, 11951, 3.0, 2)],
    )


def test_median_price_uses_max_price_per_store(frame, calendar):
    store_prices = [
        ("B", 1.0),
        ("A", 1.0),
        ("C", 0.5),
        ("C", 2.0),
        ("D", 9.0),
        ("E", 0.0),
        (None, 0.1),
    ]
    prices_df = frame(
        PRICES_SCHEMA, [(store, "TEA", 11901, price) for store, price in store_prices]
    )
    assert_rows_equal(
        price_spreads(prices_df, calendar), [("TEA", 11901, 4, 1.0, 1.5, 9.0, "A")]
    )


def test_new_item_does_not_affect_price_index(frame, calendar):
    prices_by_item = {
        "TEA": [1.0, 4.0, None, 4.0],
        "JAM": [2.0, 2.0, None, 1.0],
        "NEW": [None, 50.0],
    }
    rows = [
        row
        for item, prices in prices_by_item.items()
        for row in make_price_rows("N", item, prices)
    ]
    assert_rows_equal(
        store_price_index(frame(PRICES_SCHEMA, rows), calendar).drop("store_id"),
        [
            (11901, 0, 1.0, 100.0),
            (11902, 2, 2.0, 200.0),
            (11903, 0, 1.0, 200.0),
            (11904, 0, 1.0, 200.0),
        ],
    )


def test_price_change_takes_effect_at_its_timestamp(frame, calendar):
    timestamps = [datetime(2024, 5, 1, hour, tzinfo=UTC) for hour in range(3)]
    reports_df = frame(
        UNIT_REPORTS_SCHEMA,
        [(n, "N", "TEA", "d_1", 2, ts, ts) for n, ts in enumerate(timestamps)],
    )
    changes = [
        (7, "N", "TEA", 11901, 5.0, "set", timestamps[1], None),
        (8, "N", "TEA", 11901, None, "remove", timestamps[2], None),
    ]
    prices_df = frame(
        PRICES_SCHEMA, [("N", "TEA", 11901, 1.0), ("N", "TEA", 11901, 1.5)]
    )
    valued_df = value_reports_as_of_sent(
        reports_df, frame(PRICE_CHANGES_SCHEMA, changes), calendar, prices_df
    )
    assert_rows_equal(
        valued_df, [(0, None, 1.5, 3.0), (1, 7, 5.0, 10.0), (2, 8, None, None)]
    )


def test_detects_price_cut_of_exactly_ten_percent(wide, frame, calendar):
    units_df = wide(
        [
            ("N", item, weekly_to_daily_units([1, 2, 3, 2, 6]))
            for item in ("AT", "ABOVE")
        ]
    )
    rows = make_price_rows("N", "AT", [3.3] * 4 + [2.97]) + make_price_rows(
        "N", "ABOVE", [3.3] * 4 + [2.98]
    )
    cuts_df = detect_price_cuts(
        prices_and_units(units_df, calendar, frame(PRICES_SCHEMA, rows)), calendar
    )
    assert_rows_equal(cuts_df, [("N", "AT", 11905, 2.97, 3.3, 6, 2.0, 3.0)])


def test_elasticity_controls_for_store_size(wide, frame, calendar):
    units_df = wide(
        [
            ("N", "TEA", weekly_to_daily_units([16, 4])),
            ("S", "TEA", weekly_to_daily_units([400, 100])),
        ]
    )
    rows = make_price_rows("N", "TEA", [1.0, 2.0]) + make_price_rows(
        "S", "TEA", [3.0, 6.0]
    )
    priced_units_df = prices_and_units(units_df, calendar, frame(PRICES_SCHEMA, rows))
    assert_rows_equal(
        estimate_elasticities(priced_units_df, min_observations=4),
        [("TEA", 4, 2, -2.0)],
    )


def test_price_zones_are_transitive_across_panels(frame, calendar):
    # Each consecutive pair of stores from S0 to S5 has matching prices in exactly 40 of 50 weeks.
    linked = {f"S{n}": [2.0] * (10 * n) + [1.0] * (50 - 10 * n) for n in range(6)}
    isolated = {"SHORT": [1.0] * 49, "APART": [1.0] * 39 + [7.0] * 11}
    rows = [
        row
        for store, prices in (linked | isolated).items()
        for row in make_price_rows(store, "TEA", prices)
    ]
    zones_df = assign_price_zones(frame(PRICES_SCHEMA, rows), calendar, panel_stores=3)
    assert_rows_equal(
        zones_df, [(store, "S0", 6) for store in linked] + [(s, s, 1) for s in isolated]
    )


def test_recovers_known_cannibalised_share(wide, frame, calendar):
    # During a price cut TEA gains 1,000 units, 400 of them from JAM. Some weeks have a store-wide uplift.
    cut_flags = [week % 6 == 5 for week in range(48)]
    uplifts = [1.3 if week % 12 in (2, 5) else 1 for week in range(48)]
    unit_deltas = {("TEA", "FOOD"): 1000, ("JAM", "FOOD"): -400, ("SOAP", "HOME"): 0}
    unit_rows = [
        (
            "N",
            *ids,
            weekly_to_daily_units(
                [round(u * (2000 + c * delta)) for u, c in zip(uplifts, cut_flags)]
            ),
        )
        for ids, delta in unit_deltas.items()
    ]
    units_df = wide(unit_rows, ("store_id", "item_id", "dept_id"))
    price_rows = make_price_rows(
        "N", "TEA", [1.0 if is_cut else 2.0 for is_cut in cut_flags]
    )
    price_rows += make_price_rows("N", "JAM", [2.0] * 48) + make_price_rows(
        "N", "SOAP", [2.0] * 48
    )

    estimates = cannibalised_shares(
        units_df, calendar, frame(PRICES_SCHEMA, price_rows)
    ).collect()

    assert {row[:3] for row in estimates} == {("N", "FOOD", 8), (None, "FOOD", 8)}
    assert [row.cannibalised_share for row in estimates] == pytest.approx(
        [0.4, 0.4], abs=0.02
    )


@pytest.mark.parametrize(("share", "spread"), [(0, 0), (0.4, 0), (0.4, 0.15)])
def test_recovers_noisy_shares_with_calibrated_standard_errors(
    wide, frame, calendar, share, spread
):
    rng = np.random.default_rng(8)
    true_shares = rng.normal(share, spread, 40)
    unit_rows = []
    price_rows = []
    for store, store_share in enumerate(true_shares):
        cut_flags = (np.arange(150) + store) % 7 == 0
        baseline = rng.choice([5, 20, 80]) * rng.lognormal(0, 0.1, 150)
        rates = {
            ("TEA", "FOOD"): 1 + cut_flags,
            ("JAM", "FOOD"): 3 - store_share * cut_flags,
            ("SOAP", "HOME"): 9,
        }
        for (item, dept), rate in rates.items():
            unit_rows.append(
                (
                    str(store),
                    item,
                    dept,
                    weekly_to_daily_units(rng.poisson(baseline * rate).tolist()),
                )
            )
            price_rows += make_price_rows(
                str(store), item, (2.0 - cut_flags * (item == "TEA")).tolist()
            )
    units_df = wide(unit_rows, ("store_id", "item_id", "dept_id"))

    estimates = cannibalised_shares(
        units_df, calendar, frame(PRICES_SCHEMA, price_rows)
    ).toPandas()

    (pooled,) = estimates[estimates.store_id.isna()].itertuples()
    assert abs(pooled.cannibalised_share - share) < 0.03 + spread / 2
    store_estimates = estimates.dropna()
    errors = (
        store_estimates.cannibalised_share
        - true_shares[store_estimates.store_id.astype(int)]
    )
    assert (
        len(store_estimates) == 40 and np.sqrt(np.mean(errors**2)) < 0.04 + spread / 2
    )
    assert np.mean(errors.abs() < 2 * store_estimates.standard_error) >= 0.85
    assert store_estimates.standard_error.median() < 0.12


@with_sample_dataset
@parametrize_jobs("online_cannibalisation")
def test_detects_online_cannibalisation(result):
    estimates = result.to_pandas().dropna(subset="cannibalised_share")
    assert estimates.cannibalised_share.between(-0.1, 1).mean() > 0.9
    assert (estimates.cannibalised_share > 3 * estimates.standard_error).any()


@with_sample_dataset
@parametrize_jobs("price_known_at_report", "repaired_store_revenue")
def test_week_filter_is_pushed_down_to_every_price_scan(outcome):
    scans = [
        line for line in outcome.plan.splitlines() if "sell_prices.parquet" in line
    ]
    assert scans and all(
        re.search(r"PushedFilters.*(In|LessThanOrEqual)\(wm_yr_wk", scan)
        for scan in scans
    )


@parametrize_jobs("markdown_cannibalisation", "online_cannibalisation")
def test_each_department_with_price_cut_has_one_finite_estimate(result, dataset):
    rows = result.to_pylist()
    assert any(row["cannibalised_share"] is not None for row in rows) == (
        dataset != "empty"
    )
    assert len({(row["store_id"], row["dept_id"]) for row in rows}) == len(rows)
    for row in rows:
        assert row["n_cuts"] > 0
        if row["cannibalised_share"] is not None:
            assert (
                math.isfinite(row["cannibalised_share"]) and row["standard_error"] >= 0
            )
