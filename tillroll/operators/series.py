"""Daily sales time series, aggregated by store and item or by any other grouping key."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillroll.keys import STORE_ITEM_NOT_NULL, STORE_ITEM_KEY
from tillroll.operators.reshape import all_days, explode_days, day_chunks
from tillroll.operators.sizing import fits_in_task, estimate_bytes, spread

BLOCK_DAYS = 28


def sum_by_day(
    wide_df: DataFrame,
    days: Sequence[int],
    by: Sequence[str],
    *,
    net: bool = False,
    step: int = 1,
) -> DataFrame:
    """Return one row per group, with a ``units`` array of totals for every ``step`` days.

    By default only positive values are summed. With ``net``, all values are summed, and a day with
    only null values is null.

    Rows are summed in four-week blocks by a regular aggregation, so groups can be arbitrarily
    large: only the summed blocks are collected per group. Grouping by store and item yields about
    as many groups as rows, so those partitions are sized from a group count. Unless a group is too
    large for one task, the rows are shuffled only once, before being split into blocks.
    """
    if BLOCK_DAYS % step or len(days) % step:
        raise ValueError(
            f"A step of {step} days must divide both {BLOCK_DAYS} and {len(days)}"
        )
    cell_template = (
        "get(cells, start + {})" if net else "greatest(get(cells, start + {}), 0L)"
    )
    step_exprs = [
        " + ".join(cell_template.format(step_start + i) for i in range(step))
        + f" as from_{step_start}"
        for step_start in range(0, BLOCK_DAYS, step)
    ]
    sum_exprs = [f"sum(from_{step_start})" for step_start in range(0, BLOCK_DAYS, step)]
    ordered_units_sql = (
        "flatten(sort_array(collect_list(struct(position, block))).block)"
    )
    n_series, max_group_rows = (
        _group_sizes(wide_df, by) if set(STORE_ITEM_KEY) <= set(by) else (0, 0)
    )
    n_bytes = estimate_bytes(
        n_series * math.ceil(len(days) / BLOCK_DAYS), len(sum_exprs)
    )
    chunks = day_chunks(wide_df, days, by)
    if fits_in_task(estimate_bytes(max_group_rows, len(days))):
        # Each task holds its blocks twice, to sum and to collect them. No further shuffle is needed.
        chunks = spread(chunks, 2 * n_bytes, *by)
        n_bytes = 0
    block_starts = chunks.selectExpr(
        "*", f"explode(sequence(0, size(cells) - 1, {BLOCK_DAYS})) as start"
    )
    block_rows = block_starts.select(
        *by, expr("offset + start as position"), *map(expr, step_exprs)
    )
    block_totals = (
        spread(block_rows, n_bytes, *by, "position")
        .groupBy(*by, "position")
        .agg(expr(f"array({', '.join(sum_exprs)})").alias("block"))
    )
    return (
        spread(block_totals, n_bytes, *by)
        .groupBy(*by)
        .agg(expr(f"slice({ordered_units_sql}, 1, {len(days) // step})").alias("units"))
    )


def _group_sizes(wide_df: DataFrame, by: Sequence[str]) -> tuple[int, int]:
    """Return the number of groups and the row count of the largest group."""
    sizes = wide_df.groupBy(*by).agg(count("*").alias("n_rows"))
    return sizes.selectExpr("count(*)", "ifnull(max(n_rows), 0)").first()


def daily_series(wide_df: DataFrame, days: range | None = None) -> DataFrame:
    """``store_id, item_id, units``: the units sold on each day by every known store and item."""
    return sum_by_day(
        wide_df.filter(STORE_ITEM_NOT_NULL), days or all_days(wide_df), STORE_ITEM_KEY
    )


def selling_spans(wide_df: DataFrame, by: Sequence[str] = STORE_ITEM_KEY) -> DataFrame:
    """Return ``units`` sold and ``days_on_sale`` (first to last sale, inclusive) per non-null key."""
    return (
        explode_days(wide_df, all_days(wide_df), by)
        .dropna(subset=by)
        .filter("unit_sales > 0")
        .groupBy(*by)
        .agg(
            F.sum("unit_sales").alias("units"),
            (F.max("day_no") - F.min("day_no") + 1).alias("days_on_sale"),
        )
    )
