"""Top-scoring items that a store doesn't carry, computed without a store-item cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillroll.operators.numbering import replicate_rows
from tillroll.operators.ranking import first_n, with_preceding_total


def top_missing_items(
    store_items: DataFrame,
    catalogue: DataFrame,
    score: str,
    n: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` ``catalogue`` items by ``score`` that each store doesn't carry.

    ``store_items`` has one row per ``by`` group, store and item, and ``catalogue`` one per group
    and item. Both are read several times, so they should be checkpointed. Adds ``gap_rank``.

    Items with equal scores form a level. If a store carries items from k levels, it is missing at
    least n of the top k + n levels entirely, so lower levels can be pruned. The cost is therefore
    linear in the size of ``store_items`` plus the size of the result.
    """
    level_keys = [*by, score]
    store_keys = [*by, "store_id"]
    level_counts = catalogue.groupBy(*level_keys).agg(
        count("*").alias("n_items"), lit(1).alias("one")
    )
    levels = with_preceding_total(level_counts, score, "one", by).selectExpr(
        *level_keys, "n_items", "total_above as level_no"
    )
    carried_counts = (
        store_items.select(*store_keys, "item_id")
        .join(catalogue, [*by, "item_id"])
        .groupBy(*store_keys, score)
        .agg(count("*").alias("n_held"))
    )
    level_limits = carried_counts.groupBy(*store_keys).agg(
        (count("*") + n).alias("reach")
    )
    levels_with_gaps = (
        replicate_rows(level_limits, "reach", "level_no")
        .join(levels, [*by, "level_no"])
        .join(carried_counts, [*store_keys, score], "left")
        .withColumn("n_missing", expr("n_items - coalesce(n_held, 0)"))
        .filter("n_missing > 0")
    )
    cumulative_missing = F.sum("n_missing").over(
        Window.partitionBy(*store_keys).orderBy("level_no")
    )
    return (
        first_n(levels_with_gaps, ["level_no"], n, "open_no", by=store_keys)
        .select(
            *store_keys,
            score,
            (cumulative_missing - col("n_missing") + 1).alias("gap_rank")
        )
        .filter(col("gap_rank") <= n)
        .withColumn("gap_rank", col("gap_rank").cast("int"))
        .join(catalogue, level_keys)
        .join(store_items, [*store_keys, "item_id"], "left_anti")
    )
