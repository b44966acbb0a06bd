"""A small retail dataset of edge cases. All data, including the malformed CSV, is synthetic."""

import itertools
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import build_calendar_table, week_of, wide_table

N_DAYS = 1913
CALENDAR_DAYS = 1969
INT_MAX = 2**31 - 1
ID_COLUMNS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")

# The last two sort differently by code point than by UTF-16 code unit.
STORES = [
    "N_1",
    "N_2",
    "S_1",
    "n_1",
    " N_1",
    "",
    None,
    'a,"b"\\\nc',
    "Ａ",
    "\U0001f600",
]
ITEMS = [
    "TEA",
    "JAM",
    "OIL",
    "SOAP",
    "RICE",
    "SALT",
    "tea ",
    "",
    None,
    'crème, 5" \\ ' * 20,
]
WEEKS = sorted({week_of(day_no) for day_no in range(1, CALENDAR_DAYS + 1)})
EVENTS = {
    1: "Opening",
    8: "Fair",
    15: "Fair",
    400: "Fair",
    700: "",
    1913: "fair",
    1950: "Late",
}

# Sales series that exercise boundary conditions.
EDGE_SERIES = {
    "NEVER": [0] * N_DAYS,
    "UNKNOWN": [None] * N_DAYS,
    "RETURNED": [-1] * N_DAYS,
    "CONSTANT": [12] * N_DAYS,
    "FIRST_DAY": [3] + [0] * (N_DAYS - 1),
    "LAST_DAY": [0] * (N_DAYS - 1) + [3],
    "ONE_YEAR": [0] * 28 + [1] + [0] * 364 + [1] + [0] * (N_DAYS - 394),
    "HUGE": [1] * 900 + [INT_MAX] * 3 + [0] * (N_DAYS - 903),
}


def tables(seed: int = 7) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    rows = _generate_sales_rows(rng, np.random.default_rng(seed))
    return {
        "daily_units": wide_table(rows, ID_COLUMNS),
        "restated_units": wide_table(
            _restate_sales_rows(rows, rng), ID_COLUMNS, n_days=100
        ),
        "sales_calendar": build_calendar_table(CALENDAR_DAYS, EVENTS),
        "sell_prices": _prices(rng),
        "unit_reports": _reports(rng),
        "price_changes": _generate_price_changes(rng),
        "price_csv_lines": _generate_csv_lines(
            ["store_id", "item_id", "wm_yr_wk", "sell_price"], rng
        ),
        "units_csv_lines": _generate_csv_lines(
            ["store_id", "item_id", "d_1914", "d_007"], rng
        ),
        "shelf_checks": _generate_shelf_checks(rng),
        "online_sales": _generate_online_sales(rng),
    }


def write(tables_by_name: dict[str, pa.Table], output_dir: Path) -> str:
    for name, table in tables_by_name.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_sales_rows(
    rng: random.Random, np_rng: np.random.Generator
) -> list[tuple]:
    def generate_series() -> list:
        units = np_rng.poisson(rng.choice([0.03, 0.5, 2, 15]), N_DAYS)
        units[: rng.choice([0, 0, 20, 300])] = 0
        units[rng.randrange(N_DAYS) :][:25] = 0
        units = units.tolist()
        for edge_value in rng.sample([None, -4, 400, 0, 0], 2):
            units[rng.choice([rng.randrange(100), rng.randrange(N_DAYS)])] = edge_value
        return units

    def build_row(store: str | None, item: str | None, units: list) -> tuple:
        dept, cat = rng.choice([("D_1", "FOOD")] * 3 + [("D_2", "HOME"), (None, None)])
        return (
            f"{item}_{store}",
            item,
            dept,
            cat,
            store,
            rng.choice([*"NNNNS", None]),
            units,
        )

    pairs = [pair for pair in itertools.product(STORES, ITEMS) if rng.random() < 0.6]
    rows = [
        build_row(store, item, generate_series()) for store, item in pairs + pairs[::9]
    ]
    rows += [build_row("EDGE", item, units) for item, units in EDGE_SERIES.items()] * 2
    shared_series = generate_series()
    shared_series[500:503] = [None] * 3
    rows += [
        build_row(store, item, shared_series)
        for store in ("TWIN_1", "TWIN_2")
        for item in ITEMS[:3]
    ]
    rows += [build_row("N_1", "TEA", generate_series())] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _restate_sales_rows(rows: list[tuple], rng: random.Random) -> list[tuple]:
    def perturb_series(units: list) -> list:
        return [
            rng.choice([None, 0, 5]) if rng.random() < 0.01 else value
            for value in units
        ]

    restated = [
        (*row[:-1], perturb_series(row[-1][:100]))
        for row in rows[5:]
        if row[4] != "N_2"
    ]
    return [
        *restated,
        restated[0],
        ("TEA_NEW", "TEA", "D_1", "FOOD", "NEW", "S", [1] * 100),
    ]


def _prices(rng: random.Random) -> pa.Table:
    def generate_weekly_prices() -> list[float]:
        levels = [rng.choice([1.0, 1.1, 0.99, 2.7, 3.0]) for _ in WEEKS]
        return [levels[week_index // 9] for week_index in range(len(WEEKS))]

    zone_prices = {
        (zone, item): generate_weekly_prices()
        for zone in range(3)
        for item in [*ITEMS, *EDGE_SERIES]
    }
    rows = [
        (store, item, week, price)
        for (store_index, store), item in itertools.product(enumerate(STORES), ITEMS)
        if store != "n_1" and rng.random() < 0.85
        for week, price in zip(WEEKS, zone_prices[store_index % 3, item])
        if rng.random() < 0.95 and (store != "S_1" or week % 100 not in (52, 1))
    ]
    for index in sorted(rng.sample(range(len(rows)), 400), reverse=True):
        store, item, week, price = rows[index]
        week = rng.choice([week] * 6 + [None, -3, 11800, 11999, INT_MAX])
        dirty_row = (
            store,
            item,
            week,
            rng.choice([price, None, 0.0, -price, round(100 * price, 2)]),
        )
        rows[index : index + 1] = rng.choice(
            [[dirty_row], [dirty_row, rows[index]], [dirty_row, dirty_row]]
        )
    clean_pairs = [
        *itertools.product(["TWIN_1", "TWIN_2"], ITEMS),
        *[("EDGE", i) for i in EDGE_SERIES],
    ]
    rows += [
        (store, item, *week_price)
        for store, item in clean_pairs
        for week_price in zip(WEEKS, zone_prices[0, item])
    ]
    rows += [("N_1", "TEA", WEEKS[3], 1.25)] * 500
    rng.shuffle(rows)
    types = {"wm_yr_wk": pa.int32(), "sell_price": pa.float64()}
    return _build_table(rows, ["store_id", "item_id", "wm_yr_wk", "sell_price"], types)


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample a timestamp from a coarse grid so that ties and exact one-week gaps are common."""
    start = rng.choice(
        [datetime(2024, 5, 1, tzinfo=UTC)] * 9 + [datetime.fromtimestamp(0, UTC)]
    )
    return start + timedelta(
        hours=84 * rng.randint(-3, 3), microseconds=rng.randint(-1, 1)
    )


def _reports(rng: random.Random) -> pa.Table:
    days = [1, 2, 364, 365, 1913, 1914, 1915, 1916, 1921, 1968, 1969]
    day_labels = [f"d_{day_no}" for day_no in days] + [
        "d_0",
        "d_1970",
        "D_1914",
        "d_01914",
        "",
        None,
    ]
    delays = [-90.5, 0, 3600, 3600.000001, 16 * 86400]
    rows = [
        (
            2**53 + report_no,
            rng.choice(["N_1", "N_1", "S_1", "NEW", "", None]),
            rng.choice(["TEA", "TEA", "JAM", "OIL", "UNLISTED", None]),
            rng.choice(day_labels),
            rng.choice([0, 1, 1, 2, 7, -1, None]),
            reported_at := _random_timestamp(rng),
            reported_at + timedelta(seconds=rng.choice(delays)),
        )
        for report_no in range(900)
    ]
    columns = [
        "report_id",
        "store_id",
        "item_id",
        "d",
        "unit_sales",
        "reported_at",
        "received_at",
    ]
    timestamp_type = pa.timestamp("us", "UTC")
    types = {"report_id": pa.int64(), "unit_sales": pa.int32()} | dict.fromkeys(
        columns[-2:], timestamp_type
    )
    return _build_table(_add_skewed_duplicates(rows, rng), columns, types)


def _generate_price_changes(rng: random.Random) -> pa.Table:
    rows = [
        (
            2**53 + change_no,
            rng.choice(["N_1", "N_1", "S_1", "NEW", "", None]),
            rng.choice(["TEA", "TEA", "JAM", "OIL", "UNLISTED", None]),
            rng.choice([WEEKS[0], WEEKS[3], week_of(1914), week_of(1914), 99999, None]),
            rng.choice([0.0, -1.0, 0.55, 1.1, 2.19, 2.2, None]),
            rng.choice(["set"] * 6 + ["remove", "remove", "SET", "", None]),
            _random_timestamp(rng),
            rng.choice([None, "", " padded ", "null", 'say "no",\r\nthen\\', "#\rå"]),
        )
        for change_no in range(400)
    ]
    types = {
        "change_id": pa.int64(),
        "store_id": pa.string(),
        "item_id": pa.string(),
        "wm_yr_wk": pa.int32(),
        "sell_price": pa.float64(),
        "change_kind": pa.string(),
        "changed_at": pa.timestamp("us", "UTC"),
        "remark": pa.string(),
    }
    return _build_table(_add_skewed_duplicates(rows, rng), list(types), types)


def _generate_shelf_checks(rng: random.Random) -> pa.Table:
    day_labels = [f"d_{day_no}" for day_no in range(0, N_DAYS, 40)] + ["D_40", None]
    states = ["stocked", "stocked", "empty", "EMPTY", None]
    rows = [
        (n, *map(rng.choice, (STORES, ITEMS, day_labels, states))) for n in range(3000)
    ]
    columns = ["check_id", "store_id", "item_id", "d", "shelf_state"]
    return _build_table(
        _add_skewed_duplicates(rows, rng), columns, {"check_id": pa.int64()}
    )


def _generate_online_sales(rng: random.Random) -> pa.Table:
    def maybe_corrupt(value, *edge_values):
        return value if rng.random() < 0.98 else rng.choice(edge_values)

    rows = [
        (
            store,
            maybe_corrupt(f"D_{n % 2}", None),
            item,
            maybe_corrupt(week, None, -3),
            maybe_corrupt(price, None, 0.0),
            maybe_corrupt(units, None, -1),
        )
        for store, (n, item), (week_no, week) in itertools.product(
            STORES[4:], enumerate(ITEMS), enumerate(WEEKS[:60])
        )
        for price in [2.0 if (week_no + n) % 7 else 1.5]
        for units in [round(rng.uniform(0, 80) / price**2)]
    ]
    columns = ["store_id", "dept_id", "item_id", "wm_yr_wk", "sell_price", "unit_sales"]
    types = {
        "wm_yr_wk": pa.int32(),
        "sell_price": pa.float64(),
        "unit_sales": pa.int32(),
    }
    return _build_table(_add_skewed_duplicates(rows, rng), columns, types)


def _generate_csv_lines(columns: list[str], rng: random.Random) -> pa.Table:
    headers = {
        "plain": columns,
        "reordered": [f'"{name.upper()}"' for name in reversed(columns)],
        "extra": [*columns, "remark", "", ""],
        "extra twice": [*columns, "remark", "REMARK"],
        "needed twice": [*columns, "Store_Id"],
        "ids only": columns[:2],
        "no item": [name for name in columns if name != "item_id"],
        "padded": [f" {name}" for name in columns],
        "broken": ['"', *columns],
        "blank": [""],
    }
    valid_values = ["1", "11901", '"7"', "007"]
    edge_values = [
        "",
        '""',
        "-3",
        "2.50",
        "2.",
        "+2",
        " 2",
        "n/a",
        '"3,49"',
        "1e3",
        "٣",
        '"1\n"',
    ]
    edge_values += [
        "2147483648",
        "9223372036854775808",
        "1234567890",
        '"a""b"',
        'a"b',
        '"a"b',
        '"a',
        "1,1",
    ]
    rows = [("header only", 1, ",".join(columns)), ("no header", 2, "1,1,1,1")]
    for file_name, header in headers.items():
        data_lines = [
            ",".join(rng.choice(valid_values * 20 + edge_values) for _ in header)
            for _ in range(80)
        ]
        file_lines = [
            ",".join(header),
            "",
            *data_lines,
            data_lines[0],
            ",".join(header),
        ]
        rows += [
            (file_name, line_no, text)
            for line_no, text in enumerate(file_lines, start=1)
        ]
    for index, value in enumerate(valid_values + edge_values):
        rows += [
            (f"value {index}", 1, ",".join(columns)),
            (f"value {index}", 2, f"1,1,1,{value}"),
        ]
    rng.shuffle(rows)
    return _build_table(
        rows, ["file_name", "line_no", "line_text"], {"line_no": pa.int64()}
    )


def _add_skewed_duplicates(rows: list[tuple], rng: random.Random) -> list[tuple]:
    """Duplicate every seventh row and repeat the first to make up about a third of the output."""
    skewed_rows = rows + rows[::7] + rows[:1] * (len(rows) // 2)
    rng.shuffle(skewed_rows)
    return skewed_rows


def _build_table(
    rows: list[tuple], columns: list[str], types: dict[str, pa.DataType]
) -> pa.Table:
    schema = pa.schema([(name, types.get(name, pa.string())) for name in columns])
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
