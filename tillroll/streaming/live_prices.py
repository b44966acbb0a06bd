"""Monitor the price edit feed for suspicious price jumps and sales that need repricing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, unix_micros

from tillroll.functions.instants import MICROS_PER_HOUR, to_epoch_period, to_epoch_day
from tillroll.keys import STORE_ITEM_NOT_NULL, STORE_ITEM_KEY, PRICE_KEY
from tillroll.operators.as_of import with_previous
from tillroll.operators.joins import prepare_skew_join
from tillroll.operators.price_edits import valid_changes
from tillroll.operators.unit_reports import valid_reports
from tillroll.session import persisted, run_concurrently
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.sliced_table import SlicedTable
from tillroll.sources.tables import RetailTables
from tillroll.streaming.feeds import PRICE_CHANGES, UNIT_REPORTS, replay

# A price entry. The field order makes entries sort chronologically.
PRICE_ENTRY_TYPE = "struct<changed_at timestamp, change_id bigint, sell_price double>"


class PriceJumpAlerts:
    """Flags prices at least ``factor`` times higher or lower than the store-item's previous entry.

    Each entry is stored with a link to its predecessor, sliced by day. A late-arriving edit can
    only move a link to a later predecessor, so links and alerts are append-only, and the row with
    the latest predecessor is an entry's current version. A row that is not a jump retracts the
    alert.

    A batch reads the slices from its earliest day onward, plus the latest entry per store-item. Any
    older predecessor is either that latest entry or referenced by a link in those slices.
    """

    feeds = (PRICE_CHANGES,)
    compact_every = 16

    def __init__(self, spark: SparkSession, path: str, factor: float = 2.0):
        entry_schema = f"store_id string, item_id string, entry {PRICE_ENTRY_TYPE}"
        link_schema = f"{entry_schema}, previous {PRICE_ENTRY_TYPE}, day int, link_id array<bigint>"
        self._last = SlicedTable(spark, f"{path}/last-entries", entry_schema)
        self._links = SlicedTable(spark, f"{path}/links", link_schema, slice_by="day")
        self._alerts = SlicedTable(spark, f"{path}/alerts", link_schema, slice_by="day")
        price = col("entry.sell_price")
        previous_price = col("previous.sell_price")
        self._is_jump = (price >= factor * previous_price) | (
            factor * price <= previous_price
        )

    def apply(self, changes: DataFrame) -> None:
        price_updates = changes.filter(
            f"{STORE_ITEM_NOT_NULL} and change_kind = 'set' and sell_price > 0"
        )
        (first_day,) = price_updates.agg(F.min(to_epoch_day("changed_at"))).first()
        if first_day is None:
            return
        new_entries = price_updates.selectExpr(
            *STORE_ITEM_KEY, "(changed_at, change_id, sell_price) as entry"
        )
        links = self._links_since(first_day, new_entries)
        alerted_entries = self._alerts.read(self._alerts.slices_from(first_day)).select(
            "entry"
        )
        alert_updates = links.join(alerted_entries, "entry", "left_semi")
        self._alerts.add_new(
            links.filter(self._is_jump).unionByName(alert_updates), "link_id"
        )
        self._links.add_new(links, "link_id")
        # Update this table last: after compaction, earlier entries exist only in the links table.
        if self._last.version % self.compact_every:
            self._last.add_new(_get_latest_entries(new_entries), "entry")
        else:
            self._last.replace(
                _get_latest_entries(new_entries.union(self._last.read()))
            )

    def read(self) -> DataFrame:
        current_links = (
            self._alerts.read()
            .groupBy(*STORE_ITEM_KEY, "entry")
            .agg(F.max("previous").alias("previous"))
        )
        return current_links.filter(self._is_jump).selectExpr(
            "entry.change_id",
            *STORE_ITEM_KEY,
            "entry.sell_price",
            "previous.change_id as previous_change_id",
            "previous.sell_price as previous_price",
        )

    def _links_since(self, first_day: int, new_entries: DataFrame) -> DataFrame:
        """Recompute all links from ``first_day`` onward for the store-items in ``new_entries``."""
        recent_links = self._links.read(self._links.slices_from(first_day))
        linked_entries = recent_links.selectExpr(
            *STORE_ITEM_KEY, "explode(array_compact(array(entry, previous))) as entry"
        )
        affected_keys = prepare_skew_join(
            new_entries.select(*STORE_ITEM_KEY).distinct()
        )
        history = linked_entries.union(self._last.read()).join(
            affected_keys, list(STORE_ITEM_KEY), "left_semi"
        )
        return (
            with_previous(
                history.union(new_entries).distinct(),
                STORE_ITEM_KEY,
                ["entry"],
                "entry",
            )
            .withColumn("day", to_epoch_day("entry.changed_at"))
            .withColumn("link_id", array("entry.change_id", "previous.change_id"))
            .filter(col("day") >= first_day)
        )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*STORE_ITEM_KEY).agg(F.max("entry").alias("entry"))


def join_sales_to_price_edits(
    sales: DataFrame, edits: DataFrame, within_hours: int = 168
) -> DataFrame:
    """Join each sale to edits of its price made up to ``within_hours`` after it was reported.

    This range join uses time buckets of that length. A report can only match edits in the same or
    the next bucket, so adding the bucket to the join key limits the candidates for a frequently
    edited price to those close in time.
    """
    bucket_micros = within_hours * MICROS_PER_HOUR
    report_bucket = to_epoch_period("reported_at", bucket_micros)
    return (
        sales.withColumn("span", explode(array(report_bucket, report_bucket + 1)))
        .join(
            edits.withColumn("span", to_epoch_period("changed_at", bucket_micros)),
            [*PRICE_KEY, "span"],
        )
        .filter(
            (unix_micros("changed_at") - unix_micros("reported_at")).between(
                1, bucket_micros
            )
        )
        .selectExpr(
            "report_id",
            "change_id",
            *PRICE_KEY,
            "unit_sales",
            "sell_price as new_price",
        )
    )


class RepricingMatches:
    """Stores each ``join_sales_to_price_edits`` match once, whichever side arrives first."""

    feeds = (UNIT_REPORTS, PRICE_CHANGES)

    def __init__(self, spark: SparkSession, path: str, calendar: SalesCalendar):
        key_schema = "store_id string, item_id string, week int"
        sale_schema = (
            f"report_id bigint, {key_schema}, unit_sales int, reported_at timestamp"
        )
        edit_schema = (
            f"change_id bigint, {key_schema}, sell_price double, changed_at timestamp"
        )
        match_schema = f"report_id bigint, change_id bigint, {key_schema}, unit_sales int, new_price double"
        self._calendar = calendar
        self._sales = SlicedTable(spark, f"{path}/sales", sale_schema, slice_by="week")
        self._edits = SlicedTable(spark, f"{path}/edits", edit_schema, slice_by="week")
        self._matches = SlicedTable(
            spark, f"{path}/matches", match_schema, slice_by="week"
        )

    def apply(self, reports: DataFrame, changes: DataFrame) -> None:
        sales = valid_reports(reports, self._calendar).filter("unit_sales > 0")
        edits = valid_changes(changes)
        sale_weeks, edit_weeks = run_concurrently(
            reports.sparkSession,
            [
                partial(self._sales.add_new, sales, "report_id"),
                partial(self._edits.add_new, edits, "change_id"),
            ],
        )
        new_sale_matches = join_sales_to_price_edits(
            sales.distinct(), self._edits.read(sale_weeks)
        )
        new_edit_matches = join_sales_to_price_edits(
            self._sales.read(edit_weeks), edits.distinct()
        )
        with persisted(new_sale_matches.union(new_edit_matches)) as matches:
            self._matches.add_new(matches, "report_id", "change_id")

    def read(self) -> DataFrame:
        return self._matches.read()


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the price edits and return those that at least doubled or halved a price."""
    job = PriceJumpAlerts(spark, new_scratch_path(spark, "price-jumps"))
    return replay(spark, job, RetailTables(spark, data_dir))


def stream_reports_to_reprice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds and return the reported sales whose price was edited within a week."""
    tables = RetailTables(spark, data_dir)
    job = RepricingMatches(spark, new_scratch_path(spark, "repricing"), tables.calendar)
    return replay(spark, job, tables)
