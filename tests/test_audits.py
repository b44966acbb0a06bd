"""Tests for the audits and master tables against hand-computed results."""

from datetime import date

from tests.support import PRICES_SCHEMA, assert_rows_equal, week_of
from tillroll.plans.audit import (
    feed_gaps,
    id_spellings,
    price_coverage,
    repairs,
    restatements,
)
from tillroll.plans.audit.input_quality import profile_days
from tillroll.plans.loading.master_tables import IDS, publish_masters

WEEK = week_of(1)


def test_reports_feed_gaps_only_for_active_stores(wide, frame):
    units = wide([("N", "TEA", [0, 1]), ("SHUT", "TEA", [1, 0])])
    reports = frame(
        "store_id string, d string", [("N", "d_5"), ("N", "d_5"), ("N", "D_6")]
    )
    gaps = feed_gaps.find_feed_gaps(units, reports, trading_days=1, feed_days=4)
    assert_rows_equal(gaps, [("N", 3, 4, 2), ("N", 6, 6, 1)])


def test_single_non_null_value_ends_null_run(wide):
    units = wide([("N", "TEA", [None] * 4), ("N", "JAM", [None, None, 0, None])])
    assert_rows_equal(feed_gaps.find_null_runs(units), [("N", 1, 2, 2), ("N", 4, 4, 1)])


def test_prefers_most_frequent_spelling_with_lexicographic_tiebreak(frame):
    ids = frame(
        "store_id string, item_id string",
        [("n", "TEA"), ("n", "tea "), ("N", "É"), ("S", "é")],
    )
    variants = id_spellings.find_spelling_variants(ids).select(
        "spelling", "n_rows", "preferred"
    )
    assert_rows_equal(
        variants, [("n", 2, "n"), ("N", 1, "n"), ("TEA", 1, "TEA"), ("tea ", 1, "TEA")]
    )


def test_classifies_unpriced_sales_by_reason(wide, frame, calendar):
    units = wide(
        [
            ("N", "TEA", [1] * 15),
            ("N", "JAM", [2] + [0] * 14),
            ("N", None, [0] * 14 + [3]),
        ]
    )
    prices = frame(
        PRICES_SCHEMA, [("N", "TEA", WEEK, 0.0), ("N", "TEA", WEEK + 1, None)]
    )
    assert_rows_equal(
        price_coverage.find_unpriced_sales(units, calendar, prices).select(
            "item_id", "reason", "units"
        ),
        [
            ("TEA", "price_null", 7),
            ("TEA", "week_missing", 1),
            ("JAM", "pair_unknown", 2),
            (None, "null_key", 3),
        ],
    )


def test_daily_profile_distinguishes_null_from_zero(wide):
    units = wide([("N", "TEA", [value, None]) for value in (None, -2, 0, 7, 7)])
    expected = [("d_1", 1, 1, 1, 2, -2, 7, 12), ("d_2", 5, 0, 0, 0, None, None, None)]
    assert_rows_equal(profile_days(units), expected)


def test_sums_duplicate_keys_before_comparing_restated_cells(wide):
    old = wide(
        [("N", "TEA", [1, None]), ("N", "TEA", [1, None]), ("N", "GONE", [None, 4])]
    )
    new = wide([("N", "TEA", [2, 0])])
    expected = [
        ("N", "TEA", "d_2", None, 0, "changed"),
        ("N", "GONE", "d_2", 4, None, "removed"),
    ]
    assert_rows_equal(restatements.changed_cells(old, new, n_days=2), expected)


def test_forward_fills_gap_only_if_any_later_valid_price_exists(frame, calendar):
    rows = [("N", item, WEEK, 2.0) for item in ("TEA", "JAM")]
    rows += [("n ", "TEA", week_of(1500), 9.0), ("N", "JAM", week_of(1500), 0.0)]
    repaired = repairs.repair_prices(
        frame(PRICES_SCHEMA, rows), calendar, last_week=WEEK + 1
    )
    assert_rows_equal(repaired, [*rows[:2], ("N", "TEA", WEEK + 1, 2.0)])


def test_resolves_master_table_attributes_independently(wide, calendar, tmp_path):
    rows = [
        ("N", "TEA", None, "D_2", "FOOD", [0, 1, 0]),
        ("N", "TEA", None, "D_1", "HOME", [-1, 0, 5]),
        (None, "TEA", "UP", None, "FOOD", [0, 0, None]),
    ]
    publish_masters(
        wide([("OLD", "OLD", None, None, None, [1])], IDS), calendar, str(tmp_path)
    )
    masters = publish_masters(wide(rows, IDS), calendar, str(tmp_path))
    sale_date_range = date(2019, 2, 3), date(2019, 2, 4)
    assert_rows_equal(masters["store"], [("N", None, 2, 0, *sale_date_range)])
    assert_rows_equal(masters["item"], [("TEA", "D_1", "FOOD", 3, 3, *sale_date_range)])
