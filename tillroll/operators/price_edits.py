"""Validation, deduplication and merging of the price change log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillroll.keys import STORE_ITEM_KEY, PRICE_KEY
from tillroll.operators.joins import prepare_skew_join

REJECTION_REASON_SQL = """case
    when store_id is null or item_id is null or wm_yr_wk is null then 'null_key'
    when change_kind is null or change_kind not in ('set', 'remove') then 'unknown_kind'
    when change_kind = 'set' and sell_price is null then 'no_price'
end"""


def valid_changes(changes: DataFrame) -> DataFrame:
    """``store_id, item_id, week, sell_price, change_id, changed_at``; a removal has no price."""
    return changes.filter(f"({REJECTION_REASON_SQL}) is null").selectExpr(
        *STORE_ITEM_KEY,
        "wm_yr_wk as week",
        "if(change_kind = 'set', sell_price, null) as sell_price",
        "change_id",
        "changed_at",
    )


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return invalid changes with their original columns and a rejection ``reason``."""
    return changes.withColumn("reason", expr(REJECTION_REASON_SQL)).filter(
        "reason is not null"
    )


def latest_changes(valid_edits: DataFrame) -> DataFrame:
    """Return the latest change per store, item and week, breaking ties by highest ``change_id``."""
    return (
        valid_edits.groupBy(*PRICE_KEY)
        .agg(expr("max(struct(changed_at, change_id, sell_price))").alias("last"))
        .select(*PRICE_KEY, "last.sell_price", "last.change_id", "last.changed_at")
    )


def unedited_prices(prices: DataFrame, valid_edits: DataFrame) -> DataFrame:
    """Return the price rows with no edit for their store, item and week."""
    edited_keys = prepare_skew_join(
        valid_edits.select(*PRICE_KEY).distinct()
    ).withColumn("edited", lit(True))
    # Avoid an anti join: Spark would push it below the shuffle a caller uses to size its tasks.
    return (
        prices.join(edited_keys, list(PRICE_KEY), "left")
        .filter("edited is null")
        .drop("edited")
    )


def apply_price_edits(prices: DataFrame, valid_edits: DataFrame) -> DataFrame:
    """Apply each key's latest edit as an upsert or delete, replacing all rows for that key."""
    upserts = latest_changes(valid_edits).filter("sell_price is not null")
    return unedited_prices(prices, valid_edits).unionByName(
        upserts.select(*PRICE_KEY, "sell_price")
    )
