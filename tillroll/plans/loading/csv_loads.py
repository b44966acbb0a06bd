"""Load price and sales CSV files from stores, resolving columns from each file's header.

Each line is joined to its file's header and validated independently, so a single large file
parallelizes as well as many small ones. A line's status is the first of ``bad_header``,
``bad_shape``, ``missing_key`` and ``bad_number`` that applies, otherwise ``ok``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, exists, expr, transform, when

from tillroll.functions.csv_text import (
    DECIMAL_PATTERN,
    UNIT_COUNT_PATTERN,
    WEEK_CODE_PATTERN,
)
from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.joins import join_skewed
from tillroll.sources.deliveries import (
    DeliveryStore,
    parse_data_lines,
    parse_header_lines,
)
from tillroll.sources.scratch import checkpoint, new_scratch_path
from tillroll.sources.tables import RetailTables

PRICE_HEADER = (*STORE_ITEM_KEY, "wm_yr_wk", "sell_price")
PRICE_FIELDS = "store_id string, item_id string, week int, sell_price double"
UNITS_FIELDS = "store_id string, item_id string, day string, unit_sales int"
DAY_COLUMN_PATTERN = r"\Ad_[0-9]++\z"


def load_price_files(lines: DataFrame, path: str) -> DeliveryStore:
    """Load price files into the typed table at ``path`` and quarantine invalid lines."""
    headers = _parse_headers(lines, PRICE_HEADER).drop("names")
    has_bad_number = ~col("wm_yr_wk").rlike(WEEK_CODE_PATTERN) | ~col(
        "sell_price"
    ).rlike(DECIMAL_PATTERN)
    status = _validation_status((*STORE_ITEM_KEY, "wm_yr_wk"), has_bad_number)
    parsed = _fields_by_name(lines, headers, PRICE_HEADER).withColumn("status", status)
    validated = checkpoint(parsed.select(*lines.columns, "status", *PRICE_HEADER))
    valid_rows = validated.filter("status = 'ok'").selectExpr(
        "file_name",
        "line_no",
        *STORE_ITEM_KEY,
        "int(wm_yr_wk) as week",
        "double(sell_price) as sell_price",
    )
    store = DeliveryStore(lines.sparkSession, path, PRICE_FIELDS)
    store.load(lines, valid_rows, rejected=validated.filter("status != 'ok'"))
    return store


def load_units_files(lines: DataFrame, path: str) -> DeliveryStore:
    """Unpivot wide sales files with varying day columns into a single long table at ``path``."""
    day_positions = transform(
        "names", lambda name, i: when(name.rlike(DAY_COLUMN_PATTERN), i)
    )
    headers = (
        _parse_headers(lines, STORE_ITEM_KEY)
        .filter(
            "size(array_distinct(array_compact(names))) = size(array_compact(names))"
        )
        .withColumn("day_positions", array_compact(day_positions))
    )
    has_bad_number = exists("cells", lambda cell: ~cell.rlike(UNIT_COUNT_PATTERN))
    parsed = (
        _fields_by_name(lines, headers, STORE_ITEM_KEY)
        .withColumn("days", expr("transform(day_positions, i -> names[i])"))
        .withColumn("cells", expr("transform(day_positions, i -> get(fields, i))"))
        .withColumn("status", _validation_status(STORE_ITEM_KEY, has_bad_number))
    )
    validated = checkpoint(
        parsed.select(*lines.columns, "status", *STORE_ITEM_KEY, "days", "cells")
    )
    valid_rows = (
        validated.filter("status = 'ok'")
        .selectExpr(
            "file_name",
            "line_no",
            *STORE_ITEM_KEY,
            "inline(arrays_zip(days, cells)) as (day, cell)",
        )
        .selectExpr("* except (cell)", "int(cell) as unit_sales")
    )
    store = DeliveryStore(lines.sparkSession, path, UNITS_FIELDS)
    store.load(lines, valid_rows, rejected=validated.filter("status != 'ok'"))
    return store


def _parse_headers(lines: DataFrame, required_columns: tuple[str, ...]) -> DataFrame:
    """Return each file's column ``names`` and the positions of the required columns.

    Files are included only if every required column appears exactly once in the header.
    """
    is_valid_header = " and ".join(
        f"size(filter(names, n -> n = '{name}')) = 1" for name in required_columns
    )
    return (
        parse_header_lines(lines)
        .selectExpr("file_name", "transform(header, name -> lower(name)) as names")
        .filter(is_valid_header)
        .selectExpr(
            "*",
            "size(names) as n_fields",
            *[
                f"int(array_position(names, '{name}')) - 1 as {name}_at"
                for name in required_columns
            ],
        )
    )


def _fields_by_name(
    lines: DataFrame, headers: DataFrame, required_columns: tuple[str, ...]
) -> DataFrame:
    with_headers = join_skewed(parse_data_lines(lines), headers, ["file_name"], "left")
    return with_headers.selectExpr(
        "*", *[f"get(fields, {name}_at) as {name}" for name in required_columns]
    )


def _validation_status(key_columns: tuple[str, ...], has_bad_number: Column) -> Column:
    return (
        when(expr("n_fields is null"), "bad_header")
        .when(expr("fields is null or size(fields) != n_fields"), "bad_shape")
        .when(
            expr(" or ".join(f"{name} is null" for name in key_columns)), "missing_key"
        )
        .when(has_bad_number, "bad_number")
        .otherwise("ok")
    )


def price_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered price files and return the load result for each line."""
    lines = RetailTables(spark, data_dir).read("price_csv_lines")
    return load_price_files(lines, new_scratch_path(spark, "price-files")).outcome()


def units_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered sales files and return one row per loaded cell or rejected line."""
    lines = RetailTables(spark, data_dir).read("units_csv_lines")
    return load_units_files(lines, new_scratch_path(spark, "units-files")).outcome()
