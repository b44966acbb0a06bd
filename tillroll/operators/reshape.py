"""Reshaping of wide tables with one column per day into arrays and long format.

A wide table has id columns and day columns ``d_1 ... d_N``. Spark disables whole-stage codegen
for operators with over a hundred columns, so every job packs the days it needs into an array
immediately after the scan and operates on that array.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from tillroll.keys import STORE_ITEM_KEY
from tillroll.sources.scratch import checkpoint_to_parquet

DAY_COLUMN = re.compile(r"d_([0-9]+)", re.IGNORECASE)
DAYS_PER_CHUNK = 364

# A row's physical location in a Parquet table. Unlike the id columns, it distinguishes duplicates.
ROW_ID_COLUMNS = {
    "path_hash": "xxhash64(_metadata.file_path)",
    "name_hash": "hash(_metadata.file_name)",
    "row_index": "_metadata.row_index",
}


def day_label(day_no: int) -> str:
    return f"d_{day_no}"


def first_days(n_days: int) -> range:
    """Return the day numbers 1 to ``n_days``."""
    if n_days < 1:
        raise ValueError(f"The number of days must be at least 1, not {n_days}")
    return range(1, n_days + 1)


def all_days(wide: DataFrame) -> range:
    """Return the day numbers from 1 to the table's last day column."""
    day_numbers = [
        int(match[1]) for match in map(DAY_COLUMN.fullmatch, wide.columns) if match
    ]
    if not day_numbers:
        raise ValueError("The table has no day columns d_1, d_2, ...")
    return first_days(max(day_numbers))


def last_days(wide: DataFrame, n_days: int) -> range:
    """Return the table's last ``n_days`` day numbers. Raise ValueError if it has fewer."""
    days = all_days(wide)
    if len(days) < n_days:
        raise ValueError(
            f"This job needs {n_days} days of sales; the table has {len(days)}"
        )
    return days[-n_days:]


def id_columns(wide: DataFrame) -> list[str]:
    """Return the names of the non-day columns in schema order."""
    return [name for name in wide.columns if not DAY_COLUMN.fullmatch(name)]


def day_columns(wide: DataFrame, days: Sequence[int]) -> list[str]:
    """Return the column names for ``days``, validating that the columns exist and are numeric."""
    types = {field.name.lower(): field.dataType for field in wide.schema}
    names = [day_label(day_no) for day_no in days]
    if missing := [name for name in names if name not in types]:
        raise ValueError(
            f"{len(missing)} day column(s) are missing, from {missing[0]} on"
        )
    for name in names:
        if not isinstance(types[name], NumericType):
            raise TypeError(
                f"Day column {name} holds {types[name].simpleString()}, not numbers"
            )
    return names


def chunks(values: Sequence, size: int) -> list[Sequence]:
    return [values[start : start + size] for start in range(0, len(values), size)]


def select_days(
    wide: DataFrame, days: Sequence[int], keep: Sequence[str] = STORE_ITEM_KEY
) -> DataFrame:
    """Select the ``keep`` columns and the given days in wide format."""
    return wide.selectExpr(*_quote_identifiers(keep), *day_columns(wide, days))


def pack_days(
    wide: DataFrame, days: Sequence[int], keep: Sequence[str] = STORE_ITEM_KEY
) -> DataFrame:
    """Select the ``keep`` columns and pack each row's given days into the array ``cells``."""
    return wide.selectExpr(
        *_quote_identifiers(keep), _cells_array_sql(day_columns(wide, days))
    )


def day_chunks(
    wide: DataFrame, days: Sequence[int], keep: Sequence[str] = STORE_ITEM_KEY
) -> DataFrame:
    """Split each row into 52-week chunks: ``keep``, ``cells`` and their ``offset`` in ``days``.

    Each chunk scans only its own columns. With a columnar format each value is still read once,
    but a task buffers one year of columns instead of all years, which is several times faster.
    Persist row formats such as CSV first to avoid parsing them once per chunk.
    """
    return _build_day_chunks(wide, days, _quote_identifiers(keep))


def day_chunks_with_row_id(
    wide: DataFrame, days: Sequence[int], keep: Sequence[str] = STORE_ITEM_KEY
) -> DataFrame:
    """Return ``day_chunks`` with the ``ROW_ID_COLUMNS`` of each source row.

    A DataFrame not read directly from Parquet is checkpointed to Parquet first. This provides the
    row id metadata and avoids parsing a CSV file once per chunk.
    """
    row_id_exprs = [f"{sql} as {name}" for name, sql in ROW_ID_COLUMNS.items()]
    try:
        wide.selectExpr(*row_id_exprs)
    except AnalysisException:
        wide = checkpoint_to_parquet(select_days(wide, days, keep), "wide-rows")
    return _build_day_chunks(wide, days, [*_quote_identifiers(keep), *row_id_exprs])


def explode_days(
    wide: DataFrame, days: range, keep: Sequence[str] = STORE_ITEM_KEY
) -> DataFrame:
    """Unpivot each row to one row per day: ``keep``, ``day_no``, ``unit_sales``. Keeps nulls."""
    return (
        day_chunks(wide, days, keep)
        .selectExpr(
            *_quote_identifiers(keep),
            "offset",
            "posexplode_outer(cells) as (position, unit_sales)",
        )
        .selectExpr(
            *_quote_identifiers(keep),
            f"{days.start} + offset + position as day_no",
            "unit_sales",
        )
    )


def to_long(
    wide: DataFrame, days: range, keep: Sequence[str] | None = None
) -> DataFrame:
    """Like ``explode_days``, with the column name as ``day``. Keeps all id columns by default."""
    keep = id_columns(wide) if keep is None else keep
    return explode_days(wide, days, keep).selectExpr(
        *_quote_identifiers(keep),
        "concat_ws('_', 'd', string(day_no)) as day",
        "unit_sales",
    )


def filter_positive_sales(daily_sales: DataFrame) -> DataFrame:
    """Keep rows with positive units. Zeros, returns and nulls don't count as sales."""
    return daily_sales.filter(col("unit_sales") > 0)


def _build_day_chunks(
    wide: DataFrame, days: Sequence[int], keep_exprs: Sequence[str]
) -> DataFrame:
    # A scalar offset would be inlined into each chunk's generated code. An array is passed as data,
    # so all full chunks share one generated class.
    chunk_dfs = [
        wide.selectExpr(
            *keep_exprs,
            f"array({i * DAYS_PER_CHUNK}) as offsets",
            _cells_array_sql(names),
        )
        for i, names in enumerate(chunks(day_columns(wide, days), DAYS_PER_CHUNK))
    ]
    unioned = reduce(DataFrame.union, chunk_dfs)
    return unioned.selectExpr("* except (offsets)", "explode(offsets) as offset")


def _cells_array_sql(names: Sequence[str]) -> str:
    return f"array({', '.join(names)}) as cells"


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in names]
