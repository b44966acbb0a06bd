"""Tests for reshaping wide day columns into long format, periods, blocks and series."""

from datetime import date

import pytest

from tests.support import assert_rows_equal, week_of
from tillroll.operators import blocks
from tillroll.operators.periods import partial_period_sales
from tillroll.operators.reshape import (
    DAYS_PER_CHUNK,
    all_days,
    explode_days,
    first_days,
    filter_positive_sales,
    select_days,
    to_long,
)
from tillroll.operators.series import daily_series, sum_by_day


def test_selects_only_requested_days(wide):
    selected_df = select_days(
        wide([("N", "TEA", [1, 2, 3])]), first_days(2), keep=["item_id"]
    )
    assert selected_df.columns == ["item_id", "d_1", "d_2"]
    assert_rows_equal(selected_df, [("TEA", 1, 2)])


def test_day_column_lookup_ignores_case_and_order(frame):
    units_df = frame("D_2 int, `shop name` string, d_1 int", [(5, "N", 4)])
    assert_rows_equal(
        to_long(units_df, all_days(units_df)), [("N", "d_1", 4), ("N", "d_2", 5)]
    )


def test_to_long_preserves_all_values_and_duplicates(wide):
    long_df = to_long(wide([("N", None, [0, -2, None])] * 2), first_days(3))
    assert long_df.dtypes[2:] == [("day", "string"), ("unit_sales", "int")]
    assert not long_df.schema["day"].nullable
    assert_rows_equal(
        long_df,
        [("N", None, f"d_{n}", units) for n, units in enumerate([0, -2, None], 1)] * 2,
    )


def test_sales_filter_keeps_only_positive_units(wide):
    long_df = to_long(wide([("N", "TEA", [0, -2, None, 3])]), first_days(4))
    assert_rows_equal(filter_positive_sales(long_df), [("N", "TEA", "d_4", 3)])


def test_explode_days_preserves_day_numbers_across_chunks(wide):
    days = range(3, 2 * DAYS_PER_CHUNK + 9)
    units_df = wide([("N", "TEA", list(range(1, days.stop)))])
    assert_rows_equal(explode_days(units_df, days, keep=()), zip(days, days))


def test_mixed_int_and_double_day_columns_widen_to_double(frame):
    long_df = to_long(frame("d_1 int, d_2 double", [(1, 0.5)]), first_days(2))
    assert_rows_equal(long_df, [("d_1", 1.0), ("d_2", 0.5)])


@pytest.mark.parametrize(
    ("n_days", "error", "message"),
    [
        (0, ValueError, "at least 1"),
        (2, TypeError, "d_2 holds string"),
        (3, ValueError, "d_3"),
    ],
)
def test_rejects_invalid_day_selection(frame, n_days, error, message):
    with pytest.raises(error, match=message):
        to_long(frame("d_1 int, d_2 string", []), first_days(n_days))


def test_week_is_split_at_month_boundary(wide, calendar):
    # Days 22 to 28 are one week, from 23 February to 1 March.
    units_df = wide([("N", "TEA", [0] * 21 + [1, -5, None, 0, 0, 2, 4])])
    period_sales_df = partial_period_sales(
        units_df, calendar, first_days(28), ["week", "month_start"], keep=()
    )
    week = week_of(22)
    assert_rows_equal(
        period_sales_df,
        [(week, date(2019, 2, 1), 3, 2), (week, date(2019, 3, 1), 4, 1)],
    )


def test_daily_series_sums_positive_units_across_duplicate_keys(wide):
    int_max = 2**31 - 1
    rows = [
        ("N", "TEA", [int_max, -1, None]),
        ("N", "TEA", [int_max, 4, None]),
        (None, "TEA", [1] * 3),
    ]
    assert_rows_equal(daily_series(wide(rows)), [("N", "TEA", [2 * int_max, 4, 0])])


def test_net_sums_include_returns_and_preserve_all_null_days(wide):
    units_df = wide([("N", "TEA", [1, -1, None]), ("N", "JAM", [None, 4, None])])
    assert_rows_equal(
        sum_by_day(units_df, first_days(3), ["store_id"], net=True),
        [("N", [1, 3, None])],
    )


def test_unpacked_blocks_match_group_by_aggregation(frame):
    weeks = [None, -(2**31), -17, -1, 0, 15, 16, 11952, 2**31 - 1]
    df = frame(
        "shop string, week int", [(shop, w) for shop in ("N", "N", None) for w in weeks]
    )
    unpacked_df = blocks.unpack_blocks(
        blocks.pack_blocks(df, ["shop"], "week", n_rows="count(*)"), "week"
    )
    assert_rows_equal(
        unpacked_df.filter("n_rows > 0"), df.groupBy("shop", "week").count()
    )


def test_concat_blocks_fills_missing_blocks_with_nulls(frame):
    df = frame("shop string, week int, price double", [("N", 33, 2.0), ("N", 1, 1.0)])
    concatenated_df = blocks.concat_blocks(
        blocks.pack_blocks(df, ["shop"], "week", p="max(price)"), ["shop"], 50
    )
    assert_rows_equal(
        concatenated_df, [("N", [{1: 1.0, 33: 2.0}.get(week) for week in range(50)])]
    )
