"""Sales by week, month, year or weekday, pre-aggregated within each row before any shuffle."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from tillroll.functions.literals import array_literal
from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators import blocks
from tillroll.operators.reshape import DAYS_PER_CHUNK, chunks, day_chunks
from tillroll.sources.calendar import DAYS_PER_WEEK, LABEL_TYPES, SalesCalendar


def label_schema(by: Sequence[str]) -> str:
    """Return the DDL schema string for the given calendar labels."""
    return ", ".join(f"{name} {LABEL_TYPES[name]}" for name in by)


def group_days(
    calendar: SalesCalendar, days: Sequence[int], by: Sequence[str]
) -> dict[tuple, list[int]]:
    """Group the positions in ``days`` by the values of the calendar labels ``by``."""
    positions = defaultdict(list)
    for position, day_no in enumerate(days):
        for entry in calendar.entries(day_no):
            positions[tuple(getattr(entry, name) for name in by)].append(position)
    return positions


def partial_period_sales(
    wide: DataFrame,
    calendar: SalesCalendar,
    days: Sequence[int],
    by: Sequence[str],
    keep: Sequence[str] = STORE_ITEM_KEY,
    *,
    net: bool = False,
) -> DataFrame:
    """Return partial sales sums per row: ``keep``, the labels ``by``, ``units`` and ``n_sales``.

    A sale is a day with positive units; with ``net``, returns are subtracted from the units. Each
    partial sum covers up to seven days with the same labels, so a longer period yields several
    rows. Rows that contribute nothing are dropped. Requires no shuffle or join.
    """
    layout = [
        [
            {**dict(zip(by, labels)), "positions": day_group}
            for labels, positions in group_days(calendar, chunk, by).items()
            for day_group in chunks(positions, DAYS_PER_WEEK)
        ]
        for chunk in chunks(days, DAYS_PER_CHUNK)
    ]
    day_groups = array_literal(
        layout, f"array<struct<{label_schema(by)}, positions array<int>>>"
    )
    clean_fn = "coalesce" if net else "greatest"
    # Unrolled because a higher-order function would exclude this step from whole-stage codegen.
    daily_units = [
        f"{clean_fn}(get(cells, get(positions, {i})), 0L)" for i in range(DAYS_PER_WEEK)
    ]
    return (
        day_chunks(wide, days, keep)
        .select(
            *keep,
            "cells",
            inline(day_groups[expr(f"int(offset div {DAYS_PER_CHUNK})")]),
        )
        .selectExpr(
            *keep,
            *by,
            " + ".join(daily_units) + " as units",
            " + ".join(f"int({units} > 0)" for units in daily_units) + " as n_sales",
        )
        .filter("units != 0 or n_sales > 0" if net else "units > 0")
    )


def pack_sales(partial_sales: DataFrame, by: Sequence[str], position: str) -> DataFrame:
    """Sum ``partial_period_sales`` into blocks of ``units`` and ``n_sales``; null if no sales."""
    return blocks.pack_blocks(
        partial_sales, by, position, units="sum(units)", n_sales="sum(n_sales)"
    )


def weekly_sales(
    wide: DataFrame,
    calendar: SalesCalendar,
    days: Sequence[int],
    position: str = "week",
) -> DataFrame:
    """Return sales blocks for each store and item, indexed by ``week`` or ``week_no``."""
    return pack_sales(
        partial_period_sales(wide, calendar, days, [position]), STORE_ITEM_KEY, position
    )
