"""Tests for importing a CSV dataset and running jobs on it. The malformed records are synthetic."""

import contextlib

import pytest

from tests.support import assert_rows_equal
from tillroll import run
from tillroll.plans.loading.dataset_import import import_dataset
from tillroll.plans.reports.rankings import early_and_overall_totals
from tillroll.sources.datasets import CALENDAR_FILE, PRICES_FILE, SALES_FILE, CsvDataset
from tillroll.sources.tables import RetailTables

FILES = {
    SALES_FILE: "d_2,note,item_id,d_10,store_id,d_1\n2,,TEA,-1,N,1\n2,,TEA,-1,N,1\n",
    CALENDAR_FILE: "wm_yr_wk,cal_date,d\n1,2019-02-02,d_1\n",
    PRICES_FILE: "sell_price,wm_yr_wk,item_id,store_id\n1.5,1,TEA,N\n",
}


@pytest.fixture
def csv_dir(tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in FILES.items():
        (tmp_path / "in" / name).write_text(text)
    return tmp_path / "in"


def test_import_is_idempotent_and_uses_canonical_column_order(spark, csv_dir, tmp_path):
    for _ in range(2):
        units = import_dataset(
            CsvDataset(spark, str(csv_dir)), f"{tmp_path}/tables"
        ).units
        assert units.columns == ["item_id", "store_id", "note", "d_1", "d_2", "d_10"]
        assert_rows_equal(units, [("TEA", "N", None, 1, 2, -1)] * 2)


@pytest.mark.parametrize(
    ("name", "record"),
    [
        (SALES_FILE, "2,,TEA,0,N"),
        (PRICES_FILE, "1,5,1,TEA,N"),
        (CALENDAR_FILE, "1,2019,d_2"),
    ],
)
def test_malformed_record_raises_with_file_name_and_leaves_tables_unchanged(
    spark, csv_dir, tmp_path, name, record
):
    dataset = CsvDataset(spark, str(csv_dir))
    path = f"{tmp_path}/tables"
    import_dataset(dataset, path)
    for file_name, text in FILES.items():
        (csv_dir / file_name).write_text(
            text + (record if file_name == name else text.split()[1])
        )

    with pytest.raises(Exception, match=name):
        import_dataset(dataset, path)

    tables = RetailTables(spark, path)
    assert (tables.units.count(), tables.prices.count(), tables.calendar.n_days) == (
        2,
        1,
        1,
    )


def test_cli_runs_job_by_name_on_csv_input(spark, csv_dir, monkeypatch, tmp_path):
    day_columns = [f"d_{day_no}" for day_no in range(1, 102)]
    (csv_dir / SALES_FILE).write_text(
        f"store_id,item_id,{','.join(day_columns)}\n" + f"N,TEA{',1' * 101}\n" * 2
    )
    monkeypatch.setattr(
        run, "command_session", lambda job: contextlib.nullcontext(spark)
    )
    for job in ("item_totals", "input_quality_report"):
        run.main([job, str(csv_dir), f"{tmp_path}/{job}", "--csv"])

    expected_totals = [("N", "TEA", 100, 101, 0)] * 2
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/item_totals"), expected_totals)
    assert_rows_equal(
        early_and_overall_totals(CsvDataset(spark, str(csv_dir)).table("daily_units")),
        expected_totals,
    )
    failed_checks = spark.read.parquet(f"{tmp_path}/input_quality_report").filter(
        "bad_rows > 0"
    )
    assert_rows_equal(failed_checks, [("daily_units", "repeated_key", 2, 2)])
