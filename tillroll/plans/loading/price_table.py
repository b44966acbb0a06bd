"""Persisted price table with upserts from the price change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright

from tillroll.keys import STORE_ITEM_KEY, PRICE_KEY
from tillroll.operators.blocks import SLOT_BITS
from tillroll.operators.price_edits import (
    rejected_changes,
    unedited_prices,
    valid_changes,
    latest_changes,
)
from tillroll.operators.sizing import estimate_bytes, spread
from tillroll.session import run_concurrently
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.sliced_table import SlicedTable, collect_distinct_slices
from tillroll.sources.tables import PRICE_CHANGES_SCHEMA, RetailTables

STORED_SCHEMA = """store_id string, item_id string, week int, sell_price double,
    change_id bigint, changed_at timestamp"""


class PriceTable:
    """A price table whose merges are idempotent and independent of change order and batching.

    Each changed key retains its latest change, as a tombstone if the price was deleted. A
    late-arriving older change is therefore ignored, just as it would be within the same batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._stored = SlicedTable(
            spark, f"{path}/prices", STORED_SCHEMA, slice_by="week"
        )
        rejected_schema = f"{PRICE_CHANGES_SCHEMA}, reason string"
        self._rejected = SlicedTable(spark, f"{path}/quarantine", rejected_schema)

    def load(self, prices: DataFrame) -> None:
        """Overwrite the table with a full price snapshot."""
        null_change_cols = (
            "bigint(null) as change_id",
            "timestamp(null) as changed_at",
        )
        # Each task sorts its output. Co-locate an item's adjacent weeks for better compression.
        partitioned = spread(
            prices,
            estimate_bytes(prices.count()),
            *STORE_ITEM_KEY,
            shiftright("week", SLOT_BITS),
        )
        self._stored.replace(
            partitioned.selectExpr(*PRICE_KEY, "sell_price", *null_change_cols)
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert valid changes, rewriting only the affected weeks, and quarantine invalid ones."""
        run_concurrently(
            self._spark,
            [
                lambda: self._apply(valid_changes(changes)),
                lambda: self._rejected.add_new(rejected_changes(changes), "change_id"),
            ],
        )

    def read(self) -> DataFrame:
        """Return the current prices with the ``change_id`` that set each one, if any."""
        current_prices = self._stored.read().filter(
            "change_id is null or sell_price is not null"
        )
        return current_prices.drop("changed_at")

    def quarantine(self) -> DataFrame:
        """Return the deduplicated invalid changes with their rejection ``reason``."""
        return self._rejected.read()

    def _apply(self, changes: DataFrame) -> None:
        weeks = collect_distinct_slices(changes, "week")
        existing = self._stored.read(weeks)
        latest = latest_changes(
            existing.filter("change_id is not null").unionByName(changes)
        )
        base_prices = existing.filter("change_id is null")
        unchanged = unedited_prices(
            spread(base_prices, estimate_bytes(existing.count()), *PRICE_KEY), changes
        )
        self._stored.replace(unchanged.unionByName(latest), weeks)


def price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price table, upsert all price changes, and return the result."""
    tables = RetailTables(spark, data_dir)
    table = PriceTable(spark, new_scratch_path(spark, "price-table"))
    table.load(tables.prices)
    table.merge(tables.price_changes)
    return table.read()
