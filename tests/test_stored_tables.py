"""Tests for incremental table loads: idempotency, out-of-order batches and resuming interrupted runs."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.support import PRICES_SCHEMA, assert_rows_equal, week_of
from tillroll.plans.loading.price_table import PriceTable
from tillroll.plans.loading.revenue_table import WeeklyRevenueTable
from tillroll.plans.loading.sales_history import SalesHistory
from tillroll.plans.loading.wide_table import publish_reported_days
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.tables import PRICE_CHANGES_SCHEMA, UNIT_REPORTS_SCHEMA

EARLY = datetime(2024, 5, 1, tzinfo=UTC)
LATE = datetime(2024, 5, 2, tzinfo=UTC)
WEEK = week_of(1)

CHANGES = [
    (1, "N", "TEA", WEEK, 2.0, "set", LATE, None),
    (2, "N", "TEA", WEEK, 3.0, "set", LATE, None),
    (3, "N", "JAM", WEEK, None, "remove", LATE, None),
    (4, "N", "JAM", WEEK, 4.0, "set", EARLY, None),
    (5, "N", "OIL", WEEK, 5.0, "set", EARLY, None),
    (6, "N", "OIL", WEEK, None, "set", LATE, None),
]


def list_data_files(table_dir: Path) -> set[Path]:
    return set(table_dir.rglob("*.parquet"))


@pytest.mark.parametrize(
    "batches", [[[1, 2, 3, 4, 5, 6]] * 2, [[2, 3, 6], [1, 4, 5, 6]]]
)
def test_price_merge_is_idempotent_and_order_independent(
    spark, frame, tmp_path, batches
):
    unchanged_rows = [(None, "TEA", WEEK, 1.0), ("N", "TEA", None, None)] * 2
    matched_rows = [
        ("N", "TEA", WEEK, 1.0),
        ("N", "TEA", WEEK, 1.5),
        ("N", "JAM", WEEK, 1.0),
    ]
    PriceTable(spark, str(tmp_path)).load(
        frame(PRICES_SCHEMA, unchanged_rows + matched_rows)
    )

    for change_ids in batches:
        table = PriceTable(spark, str(tmp_path))
        table.merge(
            frame(
                PRICE_CHANGES_SCHEMA, [row for row in CHANGES if row[0] in change_ids]
            )
        )

    upserted_rows = [("N", "TEA", WEEK, 3.0, 2), ("N", "OIL", WEEK, 5.0, 5)]
    assert_rows_equal(
        table.read(), [(*row, None) for row in unchanged_rows] + upserted_rows
    )
    assert_rows_equal(table.quarantine(), [(*CHANGES[5], "no_price")])


def test_refresh_recomputes_only_changed_weeks(wide, frame, calendar, tmp_path):
    table = WeeklyRevenueTable(wide([("N", "TEA", [1] * 14)]), calendar, str(tmp_path))
    table.rebuild(
        frame(PRICES_SCHEMA, [("N", "TEA", WEEK, 1.0), ("N", "TEA", WEEK + 1, 1.0)])
    )
    # Change the second week's price too, so that recomputing that week would fail the test.
    current_prices_df = frame(
        PRICES_SCHEMA, [("N", "TEA", WEEK, 3.0), ("N", "TEA", WEEK + 1, 99.0)]
    )

    for _ in range(2):
        assert table.refresh(
            current_prices_df, frame(PRICE_CHANGES_SCHEMA, CHANGES)
        ) == [WEEK]
        assert_rows_equal(table.read(), [("N", WEEK, 21.0), ("N", WEEK + 1, 7.0)])


def test_resumed_backfill_writes_only_incomplete_years(wide, calendar, tmp_path):
    history = SalesHistory(wide([("N", "TEA", [1] * 700)]), calendar, str(tmp_path))
    assert history.backfill(max_years=1) == [2019]
    committed_files = list_data_files(tmp_path)
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "sales_year=2020").mkdir()
    (tmp_path / "sales_year=2020" / "part-0.parquet").write_text("PAR1")
    assert history.read().count() == 333

    assert history.backfill() == [2020, 2021]
    history.write_years([2021])

    assert history.backfill() == []
    assert committed_files < list_data_files(tmp_path)
    assert_rows_equal(
        history.read().groupBy("sales_year").count(),
        [(2019, 333), (2020, 366), (2021, 1)],
    )


def test_upserting_reports_into_wide_table_is_idempotent(spark, wide, frame, tmp_path):
    calendar = SalesCalendar(
        frame("d string, wm_yr_wk int", [(f"d_{n}", 1) for n in range(1, 5)])
    )
    rows = [("N", "TEA", [1, None]), ("N", "TEA", [2, 2]), (None, "TEA", [3, 3])]
    wide(rows).write.parquet(f"{tmp_path}/old")
    reports = [
        (2, "N", "TEA", "d_1", 8, EARLY, LATE),
        (1, "N", "TEA", "d_1", 7, LATE, EARLY),
        (3, "N", "TEA", "d_4", -1, EARLY, EARLY),
        (4, "S", "TEA", "d_3", 6, EARLY, EARLY),
        (5, "N", "TEA", "d_5", 9, EARLY, EARLY),
        (6, None, "TEA", "d_1", 9, EARLY, EARLY),
    ]
    units_df = spark.read.parquet(f"{tmp_path}/old")

    for path in (f"{tmp_path}/once", f"{tmp_path}/twice"):
        units_df = publish_reported_days(
            units_df, frame(UNIT_REPORTS_SCHEMA, reports), calendar, path
        )
        assert units_df.columns == ["store_id", "item_id", "d_1", "d_2", "d_3", "d_4"]
        assert_rows_equal(
            units_df.drop("item_id"),
            [
                ("N", 7, None, 0, -1),
                ("N", 7, 2, 0, -1),
                (None, 3, 3, 0, 0),
                ("S", 0, 0, 6, 0),
            ],
        )
    quarantine_df = spark.read.parquet(f"{tmp_path}/once/quarantine")
    assert_rows_equal(
        quarantine_df.select("report_id", "status"),
        [(5, "unknown_day"), (6, "null_field")],
    )
