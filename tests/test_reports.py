"""Tests for the store and item reports: transformations, query plans and the publishing job."""

import contextlib
import subprocess
import sys
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import PRICES_SCHEMA, assert_rows_equal, get_physical_plan, week_of
from tillroll import cli, run
from tillroll.operators.revenue import (
    attach_week,
    filter_through_week,
    with_total_price,
)
from tillroll.plans.reports.job import (
    ITEMS_FOLDER,
    STORES_FOLDER,
    ReportFolders,
    run_report_job,
)
from tillroll.plans.reports.rankings import row_totals, top_items, top_stores
from tillroll.plans.reports.sale_lines import priced_sale_lines, prices_until_week
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.csv_files import read_csv
from tillroll.sources.datasets import CALENDAR_FILE, PRICES_FILE, SALES_FILE, CsvDataset
from tillroll.sources.tables import RetailTables

WEEK = week_of(1)

IDS = st.sampled_from(["A", "a", None])
UNIT_VALUES = st.sampled_from([1, 0, 7, -2, None])
UNIT_ROWS = st.tuples(IDS, IDS, st.lists(UNIT_VALUES, min_size=9, max_size=9))
PRICE_ROWS = st.tuples(
    IDS,
    IDS,
    st.sampled_from([WEEK, WEEK + 1, None]),
    st.sampled_from([0.1, 2.35, -1.0, 0.0, None]),
)

STORES_REPORT = "store_id,store_revenue,store_rank\nS,50000000.00,1\nN,4.50,2\n"
ITEMS_REPORT = (
    "store_id,item_id,sum_n_days_item_sales,item_rank\nN,JAM,4,1\nS,TEA,5,1\n"
)


@pytest.fixture
def csv_dir(tmp_path):
    files = {
        SALES_FILE: "d_2,item_id,d_3,store_id,d_1\n2,TEA,90,N,1\n4,JAM,0,N,0\n0,TEA,0,S,5\n",
        CALENDAR_FILE: "wm_yr_wk,weekday,d\n1,Sat,d_1\n1,Sun,d_2\n2,Mon,d_3\n",
        PRICES_FILE: "sell_price,wm_yr_wk,item_id,store_id\n1.5,1,TEA,N\n10000000,1,TEA,S\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    return tmp_path / "in"


def read_published_reports(output_dir: Path) -> list[list[str]]:
    report_dirs = (output_dir / STORES_FOLDER, output_dir / ITEMS_FOLDER)
    return [
        [path.read_text() for path in report_dir.rglob("*.csv")]
        for report_dir in report_dirs
    ]


def test_week_filter_is_inclusive_and_drops_null_weeks(frame):
    assert_rows_equal(
        filter_through_week(frame("week int", zip([1, 2, 3, None])), 2), [(1,), (2,)]
    )


def test_attach_week_keeps_unmatched_days_with_null_week(frame, calendar):
    sales_df = frame("units int, day string", [(1, "d_1"), (2, "D_1"), (3, None)])
    assert_rows_equal(
        attach_week(sales_df, calendar),
        [("d_1", 1, WEEK), ("D_1", 2, None), (None, 3, None)],
    )


def test_sale_lines_left_join_all_matching_prices(wide, frame, calendar):
    units_df = wide([("N", "TEA", [3]), ("N", "JAM", [4]), (None, "TEA", [5])])
    price_rows = [
        ("N", "TEA", WEEK, 1.5),
        ("N", "TEA", WEEK, -2.0),
        (None, "TEA", WEEK, 9.0),
    ]
    lines_df = with_total_price(
        priced_sale_lines(
            units_df, calendar, frame(PRICES_SCHEMA, price_rows), n_days=1
        )
    )
    assert_rows_equal(
        lines_df,
        [
            ("N", "TEA", WEEK, "d_1", 3, 1.5, 4.5),
            ("N", "TEA", WEEK, "d_1", 3, -2.0, -6.0),
            ("N", "JAM", WEEK, "d_1", 4, None, None),
            (None, "TEA", WEEK, "d_1", 5, None, None),
        ],
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=8)
@given(
    st.lists(UNIT_ROWS, min_size=6, max_size=12),
    st.lists(PRICE_ROWS, min_size=12, max_size=30),
)
def test_store_revenue_equals_sum_of_sale_lines(
    wide, frame, calendar, unit_rows, price_rows
):
    inputs = wide(unit_rows), calendar, frame(PRICES_SCHEMA, price_rows)
    lines_df = with_total_price(priced_sale_lines(*inputs, n_days=9))
    expected_df = lines_df.groupBy("store_id").agg(F.round(F.sum("total_price"), 2))
    assert_rows_equal(top_stores(*inputs, n_days=9).drop("store_rank"), expected_df)


def test_equal_revenues_tie_despite_floating_point_error(wide, frame, calendar):
    item_prices = [
        ("A", "TEA", 0.1),
        ("A", "JAM", 0.2),
        ("B", "TEA", 0.3),
        ("C", "TEA", -1.0),
    ]
    units_df = wide(
        [(store, item, [1]) for store, item, _ in item_prices]
        + [("UNPRICED", "TEA", [9])]
    )
    prices_df = frame(
        PRICES_SCHEMA,
        [(store, item, WEEK, price) for store, item, price in item_prices],
    )
    expected = [("A", 0.3, 1), ("B", 0.3, 1), ("C", -1.0, 3), ("UNPRICED", None, 4)]
    assert_rows_equal(
        top_stores(units_df, calendar, prices_df, n_days=1, n_stores=1), expected[:2]
    )
    assert_rows_equal(
        top_stores(units_df, calendar, prices_df, n_days=1, n_stores=4), expected
    )


def test_day_is_counted_once_per_matching_calendar_row(wide, frame):
    calendar = SalesCalendar(
        frame("d string, wm_yr_wk int", [("d_1", 1), ("d_1", 1), ("d_3", 1)])
    )
    units_df = wide([("N", "TEA", [1, 10, 100])])
    prices_df = frame(PRICES_SCHEMA, [("N", "TEA", 1, 1.0)])
    assert_rows_equal(
        top_stores(units_df, calendar, prices_df, n_days=3), [("N", 102.0, 1)]
    )


def test_top_items_includes_returns_and_ranks_rows_separately(wide):
    rows = [("N", "TEA", [9, -5]), ("N", "TEA", [2, 2]), ("N", "JAM", [3, 0])]
    rows += [("N", "OIL", [99, None]), (None, "OIL", [None, 1])]
    expected = [("N", "TEA", 4, 1), ("N", "TEA", 4, 1), (None, "OIL", None, 1)]
    assert_rows_equal(top_items(wide(rows), n_days=2, n_items=2), expected)


def test_row_totals_raises_only_when_final_total_overflows(wide):
    units_df = wide([("N", "TEA", [2**31 - 1, 1, -1])])
    assert_rows_equal(row_totals(units_df, 3), [("N", "TEA", 2**31 - 1)])
    assert_rows_equal(row_totals(units_df, 2, "bigint"), [("N", "TEA", 2**31)])
    with pytest.raises(Exception, match="units of N/TEA overflow int"):
        row_totals(units_df, 2).collect()


def test_store_report_prunes_day_columns_and_pushes_down_week_filter(spark, folders):
    tables = RetailTables(spark, folders["odd"])
    plan = get_physical_plan(
        top_stores(tables.units, tables.calendar, tables.prices, n_days=2)
    )
    assert "ReadSchema: struct<item_id:string,store_id:string,d_1:int,d_2:int>" in plan
    assert f"EqualTo(wm_yr_wk,{WEEK})" in plan
    assert "Broadcast" not in plan
    assert plan.count("Exchange hashpartitioning") == 3


def test_item_report_applies_group_limit_before_shuffle(spark, folders):
    post_shuffle, pre_shuffle = get_physical_plan(
        top_items(RetailTables(spark, folders["odd"]).units)
    ).split("Exchange")
    assert "WindowGroupLimit" in post_shuffle and "WindowGroupLimit" in pre_shuffle


def test_week_filter_is_pushed_down_to_price_scan(spark, folders):
    plan = get_physical_plan(prices_until_week(spark, folders["odd"]))
    assert f"LessThanOrEqual(wm_yr_wk,{week_of(100)})" in plan


def test_job_overwrites_only_stale_and_partial_reports(spark, csv_dir, tmp_path):
    for existing_file in (
        f"{STORES_FOLDER}/old.csv",
        f"{ITEMS_FOLDER}/_temporary/0/part.csv",
        "notes",
    ):
        (tmp_path / existing_file).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / existing_file).write_text("earlier")

    run_report_job(
        CsvDataset(spark, str(csv_dir)), ReportFolders(spark, str(tmp_path)), 2, 5, 1
    )

    assert read_published_reports(tmp_path) == [[STORES_REPORT], [ITEMS_REPORT]]
    assert (tmp_path / "notes").read_text() == "earlier"


@pytest.mark.parametrize(
    ("name", "text", "message"),
    [
        (SALES_FILE, "store_id,item_id,d_1\n", "lacks 1 column.*d_2"),
        (SALES_FILE, "store_id,item_id,d_1,d_2\nN,TEA,1,n/a\n", "MALFORMED_RECORD"),
        (SALES_FILE, "store_id,item_id,d_1,d_2\nN,TEA,1,2147483647\n", "overflow"),
        (
            SALES_FILE,
            "id,item_id,store_id,d_1,d_2,d_3\nx,OIL,N,7,1,000,1,1\n",
            "MALFORMED_RECORD",
        ),
        (
            SALES_FILE,
            "id,item_id,store_id,d_1,d_2,d_3\nx,JAM,N,90\n",
            "MALFORMED_RECORD",
        ),
        (PRICES_FILE, "store_id,item_id,wm_yr_wk,sell_price\nN,TEA\n", PRICES_FILE),
        (PRICES_FILE, "store_id,item_id,wm_yr_wk\n", "lacks 1 column.*sell_price"),
        (CALENDAR_FILE, "d,wm_yr_wk\nd_1,1\n", "d_2 is missing"),
    ],
)
def test_invalid_input_preserves_previous_reports(
    spark, csv_dir, tmp_path, name, text, message
):
    (csv_dir / name).write_text(text)
    for report_dir in (STORES_FOLDER, ITEMS_FOLDER):
        (tmp_path / report_dir).mkdir()
        (tmp_path / report_dir / "last.csv").write_text("earlier")

    with pytest.raises(Exception, match=message):
        run_report_job(
            CsvDataset(spark, str(csv_dir)), ReportFolders(spark, str(tmp_path)), 2
        )

    assert read_published_reports(tmp_path) == [["earlier"], ["earlier"]]


def test_cli_writes_both_reports_and_logs_paths_and_duration(csv_dir, tmp_path):
    options = ["--days=2", "--items=1"]
    command = [sys.executable, "-m", "tillroll", csv_dir, tmp_path.as_uri(), *options]
    process = subprocess.run(
        command,
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert process.returncode == 0, process.stderr
    assert read_published_reports(tmp_path) == [[STORES_REPORT], [ITEMS_REPORT]]
    assert str(csv_dir) in process.stderr and "Wrote both reports in" in process.stderr


def test_cli_produces_same_reports_from_parquet(spark, csv_dir, monkeypatch, tmp_path):
    files = {
        "daily_units": SALES_FILE,
        "sales_calendar": CALENDAR_FILE,
        "sell_prices": PRICES_FILE,
    }
    for table, name in files.items():
        read_csv(spark, str(csv_dir / name)).write.parquet(
            f"{tmp_path}/tables/{table}.parquet"
        )
    monkeypatch.setattr(
        cli, "command_session", lambda job: contextlib.nullcontext(spark)
    )

    cli.main(
        [f"{tmp_path}/tables", str(tmp_path), "--parquet", "--days=2", "--items=1"]
    )

    assert read_published_reports(tmp_path) == [[STORES_REPORT], [ITEMS_REPORT]]


def test_cli_requires_input_and_output_paths():
    with pytest.raises(SystemExit):
        cli.main(["dataset"])


def test_cli_releases_session_on_failure(spark, monkeypatch, tmp_path):
    released = []

    @contextlib.contextmanager
    def fake_command_session(job: str):
        try:
            yield spark
        finally:
            released.append(job)

    monkeypatch.setattr(cli, "command_session", fake_command_session)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        cli.main([str(tmp_path / "absent"), str(tmp_path / "out")])
    assert released


def test_runs_job_by_name(spark, folders, monkeypatch, tmp_path):
    monkeypatch.setattr(
        run, "command_session", lambda job: contextlib.nullcontext(spark)
    )
    run.main(["prices_until_week", folders["odd"], str(tmp_path / "out")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")),
        prices_until_week(spark, folders["odd"]),
    )
