"""Tests for the CSV loaders against a character-by-character reference parser."""

import re
from collections import defaultdict

from tests.support import assert_rows_equal, query_duckdb, parametrize_jobs
from tillroll.functions.csv_text import split_line
from tillroll.plans.loading.csv_loads import load_price_files, load_units_files

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"

# Maps each parser state to its next state on (quote, comma, any other character).
STATE_TRANSITIONS = {
    "start": ("quoted", "start", "bare"),
    "bare": ("broken", "start", "bare"),
    "quoted": ("closed", "quoted", "quoted"),
    "closed": ("quoted", "start", "broken"),
}


def parse_fields(line: str) -> list[str | None] | None:
    fields, state = [""], "start"
    for character in line:
        previous_state = state
        state = STATE_TRANSITIONS[state]['",'.find(character)]
        if state == "broken":
            return None
        if state == "start":
            fields.append("")
        elif state == "bare" or (state == "quoted" and previous_state != "start"):
            fields[-1] += character
    return None if state == "quoted" else [field or None for field in fields]


def parse_csv_files(data_dir: str, table: str):
    """Return each file's name, header and parsed non-empty data lines keyed by line number."""
    files = defaultdict(dict)
    for name, line_no, text in query_duckdb(
        data_dir, f"FROM {table} WHERE line_text <> ''"
    ):
        files[name][line_no] = parse_fields(text)
    return [(name, lines.pop(1, None) or [], lines) for name, lines in files.items()]


def expected_status(columns, fields, header_is_valid, keys, patterns) -> str:
    if not header_is_valid:
        return "bad_header"
    if fields is None or len(fields) != len(columns):
        return "bad_shape"
    values = dict(zip(columns, fields))
    if any(values[key] is None for key in keys):
        return "missing_key"
    if any(
        values[name] and not re.fullmatch(p, values[name])
        for name, p in patterns.items()
    ):
        return "bad_number"
    return "ok"


@parametrize_jobs("price_csv_load")
def test_price_lines_are_loaded_or_rejected(result, data_dir):
    required_columns = ["store_id", "item_id", "wm_yr_wk", "sell_price"]
    patterns = {"wm_yr_wk": "[0-9]{1,9}", "sell_price": NUMBER_PATTERN}
    expected = []
    for file_name, header, lines in parse_csv_files(data_dir, "price_csv_lines"):
        columns = [name and name.lower() for name in header]
        header_is_valid = all(columns.count(name) == 1 for name in required_columns)
        for line_no, fields in lines.items():
            status = expected_status(
                columns, fields, header_is_valid, required_columns[:3], patterns
            )
            values = [None] * 4
            if status == "ok":
                store, item, week, price = (
                    fields[columns.index(name)] for name in required_columns
                )
                values = [store, item, int(week), price and float(price)]
            expected.append((file_name, line_no, status, *values))
    assert_rows_equal(result, expected)


@parametrize_jobs("units_csv_load")
def test_sales_lines_are_unpivoted_or_rejected(result, data_dir):
    keys = ["store_id", "item_id"]
    expected = []
    for file_name, header, lines in parse_csv_files(data_dir, "units_csv_lines"):
        columns = [name and name.lower() for name in header]
        day_columns = [name for name in columns if re.fullmatch("d_[0-9]+", name or "")]
        header_is_valid = all(
            columns.count(name) == 1 for name in [*keys, *filter(None, columns)]
        )
        for line_no, fields in lines.items():
            status = expected_status(
                columns,
                fields,
                header_is_valid,
                keys,
                dict.fromkeys(day_columns, "-?[0-9]{1,9}"),
            )
            unpivoted = [[None] * 4]
            if status == "ok":
                row = dict(zip(columns, fields))
                unpivoted = [
                    [*map(row.get, keys), day, row[day] and int(row[day])]
                    for day in day_columns
                ]
            expected += [(file_name, line_no, status, *values) for values in unpivoted]
    assert_rows_equal(result, expected)


@parametrize_jobs("csv_schema_inference")
def test_infers_narrowest_type_for_each_column(result, data_dir):
    def infer_type(values: list[str]) -> str:
        if not values or not all(
            re.fullmatch(NUMBER_PATTERN, value) for value in values
        ):
            return "string"
        for type_name, limit in (("int", 2**31), ("bigint", 2**63)):
            if all(
                "." not in value and -limit <= int(value) < limit for value in values
            ):
                return type_name
        return "double"

    expected = []
    for table in ("price_csv_lines", "units_csv_lines"):
        for file_name, header, lines in parse_csv_files(data_dir, table):
            rows = [
                fields
                for fields in lines.values()
                if fields and len(fields) == len(header)
            ]
            for index, name in enumerate(header):
                values = [row[index] for row in rows if row[index]]
                expected.append(
                    (table, file_name, index + 1, name, len(values), infer_type(values))
                )
    assert_rows_equal(result, expected)


def test_splits_very_long_lines_without_truncation(frame):
    # Synthetic lines; the second has an unterminated quote.
    lines = ['"' + 'a"",' * 50_000 + '",b', '"' + 'a"",' * 50_000, '"a",' * 20_000]
    parsed_df = frame("line string", zip(lines)).select(split_line("line"))
    assert [row[0] for row in parsed_df.collect()] == [
        parse_fields(line) for line in lines
    ]


def test_reloading_price_file_overwrites_its_loaded_and_quarantined_rows(
    frame, tmp_path
):
    header = "store_id,item_id,wm_yr_wk,sell_price"
    initial_lines = [
        ("a", 1, header),
        ("a", 2, "N,TEA,1,2.5"),
        ("a", 3, "N,JAM,1,free"),
    ]
    initial_lines += [("b", 1, header), ("b", 2, "S,TEA,1,3"), ("b", 3, "S,JAM")]
    load_price_files(frame(LINES_SCHEMA, initial_lines), str(tmp_path))

    reload_df = frame(LINES_SCHEMA, [("a", 1, header), ("a", 2, "N,JAM,1,4")])
    store = load_price_files(reload_df, str(tmp_path))

    assert_rows_equal(
        store.rows(), [("a", 2, "N", "JAM", 1, 4.0), ("b", 2, "S", "TEA", 1, 3.0)]
    )
    assert_rows_equal(store.quarantine(), [("b", 3, "S,JAM", "bad_shape")])


def test_reloading_header_only_sales_file_deletes_its_rows(frame, tmp_path):
    header = ("a", 1, "item_id,store_id,D_9")
    store = load_units_files(
        frame(LINES_SCHEMA, [header, ("a", 2, "TEA,N,-2")]), str(tmp_path)
    )
    assert_rows_equal(store.rows(), [("a", 2, "N", "TEA", "d_9", -2)])

    assert_rows_equal(
        load_units_files(frame(LINES_SCHEMA, [header]), str(tmp_path)).rows(), []
    )
