"""Join helpers for tables that scale with the size of the retail chain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a large table for a sort-merge join, which spills instead of running out of memory.

    Spark estimates table size from file size, and weekly prices compress to about one byte per row.
    Without the hint it would broadcast ten million rows. Leave the other side of the join unhinted.
    """
    return df.hint("merge")


def prepare_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to rows with skewed keys.

    Adaptive query execution (AQE) broadcasts the aggregate if it is small, and otherwise splits the
    hot key's rows over many tasks. AQE can't split a join that reuses the aggregate's partitioning,
    so that partitioning is discarded here.
    """
    return aggregated.hint("rebalance")


def join_skewed(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to ``lookup`` in a way that lets Spark split hot keys.

    AQE won't split a hot key if upstream or downstream operators could share the join's
    partitioning. Adding a derived column to the join key prevents that without changing the result.
    """
    sides = [side.withColumn("_key_hash", F.hash(*on)) for side in (rows, lookup)]
    return sides[0].join(sides[1], [*on, "_key_hash"], how).drop("_key_hash")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null keys treated as equal. Supports inner, left, semi and anti joins."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
