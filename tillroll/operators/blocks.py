"""Weekly metrics packed into blocks of sixteen weeks to reduce the rows shuffled and joined.

With one row per store, item and week, the key columns account for most of the bytes and all of the
hashing and sorting. A block stores the key once and each metric as a short array. Packing is a
regular aggregation with map-side combining, so a key may have any number of rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.joins import hint_sort_merge

SLOT_BITS = 4
SLOTS = 2**SLOT_BITS


def with_slot(df: DataFrame, position: str) -> DataFrame:
    """Add ``block`` and ``slot`` from the integer ``position``. Nulls get their own block."""
    return df.selectExpr(
        "*",
        f"shiftright({position}, {SLOT_BITS}) as block",
        f"coalesce({position} & {SLOTS - 1}, 0) as slot",
    )


def pack_blocks(
    df: DataFrame, by: Sequence[str], position: str, **metrics: str
) -> DataFrame:
    """Aggregate by ``by`` and ``position``, returning one row per ``by`` group and ``block``.

    Each metric is a SQL aggregate such as ``"sum(units)"`` and becomes an array with one slot per
    position in the block.
    """

    def per_slot_sql(aggregate: str) -> str:
        return ", ".join(
            f"{aggregate} filter (where slot = {slot})" for slot in range(SLOTS)
        )

    arrays = [
        expr(f"array({per_slot_sql(sql)}) as {name}") for name, sql in metrics.items()
    ]
    return with_slot(df, position).groupBy(*by, "block").agg(*arrays)


def join(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on store, item and block. Inputs packed by exactly these keys need no extra shuffle."""
    return left.join(hint_sort_merge(right), [*STORE_ITEM_KEY, "block"], how)


def unpack_blocks(blocks: DataFrame, position: str) -> DataFrame:
    """Explode blocks into one row per slot with its position and metrics, including empty slots."""
    metrics = _array_columns(blocks)
    return blocks.selectExpr(
        "*", f"explode(sequence(0, {SLOTS - 1})) as slot"
    ).selectExpr(
        f"* except (block, slot, {', '.join(metrics)})",
        f"block * {SLOTS} + slot as {position}",
        *[f"{name}[slot] as {name}" for name in metrics],
    )


def concat_blocks(blocks: DataFrame, by: Sequence[str], length: int) -> DataFrame:
    """Concatenate each group's blocks into one array per metric, for positions below ``length``.

    Missing blocks are filled with nulls. A group has one row per block, so its size is bounded.
    """
    block_ids = sequence(lit(0), lit(math.ceil(length / SLOTS) - 1))
    null_block = array_repeat(lit(None), SLOTS)

    def concat_metric(metric: str) -> Column:
        arrays = transform(block_ids, lambda i: coalesce(col(metric)[i], null_block))
        return F.slice(flatten(arrays), 1, length).alias(metric)

    metrics = _array_columns(blocks)
    block_maps = [
        map_from_entries(collect_list(struct("block", name))).alias(name)
        for name in metrics
    ]
    return (
        blocks.groupBy(*by).agg(*block_maps).select(*by, *map(concat_metric, metrics))
    )


def _array_columns(blocks: DataFrame) -> list[str]:
    return [
        field.name for field in blocks.schema if isinstance(field.dataType, ArrayType)
    ]
