"""Tests for trading reports against hand-computed results. Day 1 is Saturday, 2 February 2019."""

from datetime import date

import pytest

from tests.support import (
    PRICES_SCHEMA,
    assert_rows_equal,
    build_calendar_table,
    week_of,
)
from tillroll.plans.trading import daily_rhythm, items, rollup, stores
from tillroll.sources.calendar import SalesCalendar


def make_daily_units(units_by_day: dict[int, int], n_days: int) -> list[int]:
    return [units_by_day.get(day_no, 0) for day_no in range(1, n_days + 1)]


@pytest.fixture
def priced_at(frame):
    """Return a factory that builds constant weekly prices from (store, item, price) rows."""
    weeks = {week_of(day_no) for day_no in range(1, 500)}
    return lambda *rows: frame(
        PRICES_SCHEMA, [(*ids, week, price) for *ids, price in rows for week in weeks]
    )


@pytest.mark.parametrize(
    ("sold", "classes", "shares"),
    [
        pytest.param([80, 15, 5], "ABC", [0.8, 0.95, 1.0], id="limits met exactly"),
        pytest.param(
            [70, 12, 12, 6], "AAAB", [0.7, 0.94, 0.94, 1.0], id="a tie across the limit"
        ),
    ],
)
def test_abc_class_uses_revenue_share_of_higher_ranked_items(
    wide, priced_at, calendar, sold, classes, shares
):
    units = wide([("N", f"I{i}", [n]) for i, n in enumerate(sold)])
    prices = priced_at(*[("N", f"I{i}", 1.0) for i in range(4)])
    actual = items.classify_abc(units, calendar, prices).drop("item_id")
    assert_rows_equal(actual, zip(map(float, sold), shares, classes))


def test_revenue_share_denominator_includes_items_outside_top_n(
    wide, priced_at, calendar
):
    units = wide(
        [
            ("N", "TEA", [1]),
            ("N", "JAM", [8]),
            ("N", "OIL", [2]),
            ("N", "UNPRICED", [99]),
        ]
    )
    prices = priced_at(("N", "TEA", 8.0), ("N", "JAM", 1.0), ("N", "OIL", 2.0))
    expected = [("N", "TEA", 8.0, 1, 0.4), ("N", "JAM", 8.0, 1, 0.4)]
    assert_rows_equal(items.top_earners(units, calendar, prices), expected)


def test_department_ranking_includes_returns_and_resets_each_year(wide, calendar):
    # Day 333 is 31 December.
    rows = [
        ("N", "TEA", {332: 9, 333: -6, 334: 1}),
        ("N", "JAM", {333: 2}),
        ("S", "JAM", {1: 2}),
    ]
    columns = ("store_id", "item_id", "state_id", "dept_id")
    units = wide(
        [(*ids, None, "FOOD", make_daily_units(days, 334)) for *ids, days in rows],
        columns,
    )
    top_items = items.rank_items_by_department(units, calendar, n_items=1).drop(
        "state_id", "dept_id"
    )
    assert_rows_equal(top_items, [(2019, "JAM", 4, 1, 2), (2020, "TEA", 1, 1, 1)])


def test_best_seller_streak_spans_year_boundary(wide, calendar):
    tea = make_daily_units({1: 5, 8: 1, 364: 5, 365: 5}, 365)
    jam = make_daily_units({8: 2, 365: 5}, 365)
    summary = items.summarize_best_seller_weeks(
        wide([("N", "TEA", tea), ("N", "JAM", jam)]), calendar, 1
    )
    assert_rows_equal(
        summary, [("N", "TEA", 3, 11901, 12001, 2), ("N", "JAM", 2, 11902, 12001, 1)]
    )


def test_previous_week_uses_calendar_not_last_week_with_sales(
    wide, priced_at, calendar
):
    units = wide(
        [
            ("N", "TEA", make_daily_units({1: 1, 364: 2, 365: 3}, 365)),
            (None, "TEA", make_daily_units({2: 7}, 365)),
        ]
    )
    assert_rows_equal(
        stores.weekly_trading(units, calendar, priced_at(("N", "TEA", 0.1))),
        [
            ("N", 11901, 1, 0.1, None, 0.1),
            ("N", 11952, 2, 0.2, None, 0.3),
            ("N", 12001, 3, 0.3, 0.2, 0.6),
            (None, 11901, 7, None, None, None),
        ],
    )


def test_monthly_top_stores_splits_week_at_month_boundary(wide, priced_at, calendar):
    # Days 27 and 28 (28 February and 1 March) fall in the same week.
    units = wide(
        [
            ("N", "TEA", make_daily_units({27: 5, 28: 1}, 28)),
            ("S", "TEA", make_daily_units({27: 2, 28: 3}, 28)),
        ]
    )
    prices = priced_at(("N", "TEA", 1.0), ("S", "TEA", 1.0))
    expected = [
        (date(2019, 2, 1), "N", 5.0, 1, None),
        (date(2019, 3, 1), "S", 3.0, 1, 2),
    ]
    assert_rows_equal(
        stores.monthly_top_stores(units, calendar, prices, n_stores=1), expected
    )


def test_comparable_growth_excludes_partial_months_and_new_stores(
    wide, priced_at, calendar
):
    # March 2019 begins on day 28, March 2020 on day 394 and April 2020 on day 425.
    old = {1: 1, 28: 4, 59: 1, 365: 9, 394: 5, 425: 9}
    new = {394: 50}
    rows = [
        ("N", "TEA", "UP", make_daily_units(old, 430)),
        ("S", "TEA", "UP", make_daily_units(new, 430)),
    ]
    units = wide(rows, ("store_id", "item_id", "state_id"))
    growth = stores.comparable_growth(
        units, calendar, priced_at(("N", "TEA", 1.0), ("S", "TEA", 1.0))
    )
    assert_rows_equal(growth, [("UP", date(2020, 3, 1), 1, 5.0, 4.0, 1.25)])


def test_revenue_bridge_decomposes_change_into_four_effects(wide, frame, calendar):
    sales = {"TEA": {1: 10, 8: 12}, "OLD": {1: 3}, "NEW": {8: 5}}
    units = wide(
        [("N", item, make_daily_units(days, 14)) for item, days in sales.items()]
    )
    prices = frame(
        PRICES_SCHEMA,
        [("N", item, *week) for item in sales for week in ((11901, 2.0), (11902, 3.0))],
    )
    bridge = stores.revenue_bridge(units, calendar, prices, period_days=7)
    assert_rows_equal(bridge, [("N", 26.0, 51.0, 6.0, 15.0, 4.0, 12.0)])


def test_trailing_means_include_returns_and_treat_nulls_as_zero(wide):
    means = daily_rhythm.trailing_means(
        wide([(None, "TEA", [4, None, -1]), (None, "JAM", [1, None, 0])]), [2]
    )
    assert_rows_equal(
        means, [(None, 1, 5, None), (None, 2, 0, 2.5), (None, 3, -1, -0.5)]
    )


def test_weekday_index_averages_repeated_weekdays(wide, calendar):
    units = wide(
        [("N", "FOOD", make_daily_units({1: 2, 3: 2, 8: 4}, 8))], ("store_id", "cat_id")
    )
    indexes = daily_rhythm.weekday_indexes(units, calendar).drop("store_id", "cat_id")
    assert_rows_equal(
        indexes, [(1, 2, 2.0), (6, 6, 3.0), *[(day, 0, 0.0) for day in (2, 3, 4, 5, 7)]]
    )


def test_event_baseline_excludes_other_event_days(spark, wide):
    calendar = SalesCalendar(
        spark.createDataFrame(build_calendar_table(22, {8: "Fair", 15: "Feast"}))
    )
    units = wide(
        [("FOOD", make_daily_units({1: 2, 8: 9, 15: 30, 22: 4}, 22))], ("cat_id",)
    )
    expected = [("Fair", "FOOD", 1, 9, 3.0, 3.0), ("Feast", "FOOD", 1, 30, 3.0, 10.0)]
    assert_rows_equal(daily_rhythm.event_effects(units, calendar), expected)


def test_rollup_keeps_null_store_separate_from_chain_total(wide, priced_at, calendar):
    rows = [
        (store, "TEA", "UP", "FOOD", "D_1", [qty])
        for store, qty in (("N", 2), (None, 3))
    ]
    units = wide(rows, ("store_id", "item_id", "state_id", "cat_id", "dept_id"))
    prices = priced_at(("N", "TEA", 1.5))
    rollup_df = rollup.yearly_rollup(units, calendar, prices).filter(
        "product_level = 'all'"
    )
    assert_rows_equal(
        rollup_df.select("geo_level", "geo_id", "units", "revenue"),
        [
            ("chain", None, 5, 3.0),
            ("state", "UP", 5, 3.0),
            ("store", "N", 2, 3.0),
            ("store", None, 3, None),
        ],
    )
