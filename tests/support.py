"""Shared test helpers for building small tables, querying DuckDB and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tillroll.sql_specs import with_shared_terms

FIRST_DATE = date(2019, 2, 2)
PRICES_SCHEMA = "store_id string, item_id string, week int, sell_price double"

with_sample_dataset = pytest.mark.parametrize("dataset", ["sf0.01"])


def parametrize_jobs(*jobs: str) -> pytest.MarkDecorator:
    """Parametrize a test to run against the ``result`` fixture of each given job."""
    return pytest.mark.parametrize("job", jobs)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def week_of(day_no: int) -> int:
    """Return the week code for a day number. Codes jump to the next year every 52 weeks."""
    year, week = divmod((day_no - 1) // 7, 52)
    return 11901 + 100 * year + week


def build_calendar_table(
    n_days: int, events: Mapping[int, str] | None = None
) -> pa.Table:
    days = range(1, n_days + 1)
    event_names = pa.array([(events or {}).get(day_no) for day_no in days], pa.string())
    return pa.table(
        {
            "d": [f"d_{day_no}" for day_no in days],
            "wm_yr_wk": pa.array(map(week_of, days), pa.int32()),
            "cal_date": [FIRST_DATE + timedelta(day_no - 1) for day_no in days],
            "event_name": event_names,
            "event_type": event_names,
        }
    )


def wide_table(
    rows: Sequence[tuple],
    ids: Sequence[str] = ("store_id", "item_id"),
    n_days: int | None = None,
) -> pa.Table:
    """Build a wide sales table from rows of ID values followed by a list of daily units."""
    columns = {
        name: pa.array([row[i] for row in rows], pa.string())
        for i, name in enumerate(ids)
    }
    for day_index in range(n_days or len(rows[0][-1])):
        columns[f"d_{day_index + 1}"] = pa.array(
            [row[-1][day_index] for row in rows], pa.int32()
        )
    return pa.table(columns)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).to_view(path.stem)
    return connection


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the shared SQL definitions, and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(with_shared_terms(query)).fetchall()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by a null-safe key that ignores floating-point noise."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])

    def sort_key(row: tuple) -> list:
        return [
            (0,) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
            for v in row
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert rows match in any order, counting duplicates. Floats use a 1e-9 relative tolerance."""

    def values_equal(a, b) -> bool:
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = actual_row == expected_row or all(
            values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
