"""Tests for streaming jobs with out-of-order batches, duplicates and failure recovery."""

from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from tests.support import PRICES_SCHEMA, assert_rows_equal, query_duckdb, week_of
from tillroll.sources.tables import (
    PRICE_CHANGES_SCHEMA,
    UNIT_REPORTS_SCHEMA,
    RetailTables,
)
from tillroll.sql_specs import find_spec_files
from tillroll.streaming.feeds import StreamingJob, start
from tillroll.streaming.ingest import FeedLateness, ReportIngest
from tillroll.streaming.live_prices import PriceJumpAlerts, RepricingMatches
from tillroll.streaming.live_sales import LatestUnits, LiveTopItems, LiveTopStores

# Job name -> (job class, tables passed to its constructor after the output path).
STREAMING_JOBS = {
    "stream_report_ingest": (ReportIngest, ["calendar"]),
    "stream_feed_lateness": (FeedLateness, []),
    "stream_latest_units": (LatestUnits, ["calendar"]),
    "stream_top_stores": (LiveTopStores, ["calendar", "prices"]),
    "stream_top_items": (LiveTopItems, ["calendar"]),
    "stream_price_jumps": (PriceJumpAlerts, []),
    "stream_reports_to_reprice": (RepricingMatches, ["calendar"]),
}


class FailAfterWriteJob:
    """Job wrapper that fails after writing a micro-batch, before Spark commits it."""

    def __init__(self, job: StreamingJob):
        self.feeds = job.feeds
        self._job = job

    def apply(self, *batches) -> None:
        self._job.apply(*batches)
        raise RuntimeError("stopped")


def write_shuffled_feeds(job: StreamingJob, data_dir: str, input_dir: Path) -> None:
    """Split each feed into two files, with duplicates and event times mixed across them."""
    for feed in job.feeds:
        events = pq.read_table(f"{data_dir}/{feed.name}.parquet")
        (input_dir / feed.name).mkdir()
        for i, half in enumerate(
            [events[: len(events) // 2], events[len(events) // 2 :]]
        ):
            pq.write_table(half, input_dir / feed.name / f"{i}.parquet")


def run_stream_to_completion(spark, folder: Path, job: StreamingJob) -> None:
    start(
        spark, job, str(folder), f"{folder}/progress", max_files_per_batch=1
    ).awaitTermination()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_batch_replay_after_failure_is_idempotent(spark, folders, tmp_path, name):
    job_class, inputs = STREAMING_JOBS[name]
    tables = RetailTables(spark, folders["odd"])
    make_job = partial(
        job_class, spark, f"{tmp_path}/out", *[getattr(tables, t) for t in inputs]
    )
    write_shuffled_feeds(job_class, folders["odd"], tmp_path)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream_to_completion(spark, tmp_path, FailAfterWriteJob(make_job()))
    assert not make_job().read().isEmpty()

    run_stream_to_completion(spark, tmp_path, make_job())

    assert_rows_equal(
        make_job().read(),
        query_duckdb(folders["odd"], find_spec_files()[name].read_text()),
    )


def test_recovers_from_partial_batch_write_without_data_loss(spark, folders, tmp_path):
    tables = RetailTables(spark, folders["odd"])
    make_job = partial(LiveTopStores, spark, str(tmp_path), tables.calendar)
    failing_prices = tables.prices.withColumn(
        "sell_price", raise_error("stopped").cast("double")
    )
    with pytest.raises(Exception, match="stopped"):
        make_job(failing_prices).apply(tables.unit_reports)
    assert make_job(tables.prices).read().isEmpty()

    make_job(tables.prices).apply(tables.unit_reports)

    expected = query_duckdb(
        folders["odd"], find_spec_files()["stream_top_stores"].read_text()
    )
    assert_rows_equal(make_job(tables.prices).read(), expected)


def report(report_id: int, store: str, item: str, units: int, hour: int) -> tuple:
    sent_at = datetime(2024, 5, 1, hour, tzinfo=UTC)
    return report_id, store, item, "d_1", units, sent_at, sent_at


def test_top_items_applies_corrections_and_ignores_stale_reports(
    spark, frame, calendar, tmp_path
):
    job = LiveTopItems(spark, str(tmp_path), calendar, n_items=1)
    top_item_after_batch = [
        ("TEA", [report(1, "N", "TEA", 9, hour=2), report(2, "N", "JAM", 5, hour=2)]),
        ("JAM", [report(3, "N", "TEA", 1, hour=3)]),
        ("JAM", [report(4, "N", "TEA", 99, hour=1)]),
    ]
    for top_item, batch in top_item_after_batch:
        job.apply(frame(UNIT_REPORTS_SCHEMA, batch))
        assert_rows_equal(job.read().select("item_id"), [(top_item,)])


def test_top_stores_drops_store_when_only_sale_is_retracted(
    spark, frame, calendar, tmp_path
):
    prices = frame(PRICES_SCHEMA, [(store, "TEA", week_of(1), 2.0) for store in "NS"])
    job = LiveTopStores(spark, str(tmp_path), calendar, prices)
    sales = [report(1, "N", "TEA", 9, hour=1), report(2, "S", "TEA", 5, hour=1)]
    job.apply(frame(UNIT_REPORTS_SCHEMA, sales))
    job.apply(frame(UNIT_REPORTS_SCHEMA, [report(3, "N", "TEA", 0, hour=2)]))
    assert_rows_equal(job.read(), [("S", 10.0, 1)])


def make_price_change(day: int, price: float, item: str = "TEA") -> tuple:
    change_id = day if item == "TEA" else -day
    return (
        change_id,
        "N",
        item,
        None,
        price,
        "set",
        datetime(2024, 5, day, tzinfo=UTC),
        None,
    )


def test_in_order_batch_does_not_read_or_rewrite_history(spark, frame, tmp_path):
    job = PriceJumpAlerts(spark, str(tmp_path))
    job.apply(
        frame(
            PRICE_CHANGES_SCHEMA,
            [
                make_price_change(1, 1.0),
                make_price_change(2, 1.0, "JAM"),
                make_price_change(3, 5.0, "JAM"),
            ],
        )
    )
    history = {
        path: path.read_bytes()
        for name in ("links", "alerts")
        for path in (tmp_path / name).rglob("*.parquet")
    }
    for path in history:
        path.write_text("Damaged on purpose, so that reading it fails.")

    job.apply(frame(PRICE_CHANGES_SCHEMA, [make_price_change(20, 2.0)]))

    new_alert_files = set((tmp_path / "alerts").rglob("*.parquet")) - history.keys()
    assert sum(pq.read_metadata(path).num_rows for path in new_alert_files) == 1
    for path, content in history.items():
        path.write_bytes(content)
    assert_rows_equal(
        job.read(), [(-3, "N", "JAM", 5.0, -2, 1.0), (20, "N", "TEA", 2.0, 1, 1.0)]
    )


def test_out_of_order_price_changes_are_linked_by_event_time(spark, frame, tmp_path):
    job = PriceJumpAlerts(spark, str(tmp_path))
    job.compact_every = 2
    for day, price in [
        (5, 4.0),
        (20, 1.0),
        (25, 1.0),
        (1, 1.0),
        (12, 1.5),
        (9, 3.0),
        (20, 1.0),
    ]:
        job.apply(frame(PRICE_CHANGES_SCHEMA, [make_price_change(day, price)]))
    assert_rows_equal(
        job.read().select("change_id", "previous_change_id"), [(5, 1), (12, 9)]
    )


def test_late_intermediate_price_change_retracts_alert(spark, frame, tmp_path):
    job = PriceJumpAlerts(spark, str(tmp_path))
    job.apply(
        frame(
            PRICE_CHANGES_SCHEMA, [make_price_change(1, 1.0), make_price_change(3, 2.0)]
        )
    )
    assert_rows_equal(job.read(), [(3, "N", "TEA", 2.0, 1, 1.0)])
    job.apply(frame(PRICE_CHANGES_SCHEMA, [make_price_change(2, 1.5)]))
    assert_rows_equal(job.read(), [])
