"""Ingest the sales report feed and monitor its latency."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros

from tillroll.functions.instants import (
    MICROS_PER_SECOND,
    to_epoch_day,
    truncate_to_utc_hour,
)
from tillroll.operators.unit_reports import with_report_status
from tillroll.session import run_concurrently
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.sliced_table import SlicedTable
from tillroll.sources.tables import RetailTables
from tillroll.streaming.feeds import UNIT_REPORTS, replay


class ReportIngest:
    """Ingests each report exactly once, routing invalid reports to a quarantine table."""

    feeds = (UNIT_REPORTS,)

    def __init__(self, spark: SparkSession, path: str, calendar: SalesCalendar):
        schema = """report_id bigint, store_id string, item_id string, day string, week int,
            unit_sales int, reported_at timestamp, status string, sent_on int"""
        self._calendar = calendar
        self.accepted = SlicedTable(
            spark, f"{path}/reports", schema, slice_by="sent_on"
        )
        self.quarantine = SlicedTable(
            spark, f"{path}/quarantine", schema, slice_by="sent_on"
        )

    def apply(self, reports: DataFrame) -> None:
        dated_reports = reports.withColumn("sent_on", to_epoch_day("reported_at"))
        validated = with_report_status(dated_reports, self._calendar)
        run_concurrently(
            reports.sparkSession,
            [
                partial(
                    self.accepted.add_new,
                    validated.filter("status = 'ok'"),
                    "report_id",
                ),
                partial(
                    self.quarantine.add_new,
                    validated.filter("status != 'ok'"),
                    "report_id",
                ),
            ],
        )

    def read(self) -> DataFrame:
        return self.accepted.read().union(self.quarantine.read()).drop("sent_on")


class FeedLateness:
    """Tracks report count, late report count and maximum delay per store and UTC hour sent."""

    feeds = (UNIT_REPORTS,)

    def __init__(self, spark: SparkSession, path: str, late_after_seconds: int = 3600):
        key_schema = "store_id string, hour_start timestamp, sent_on int"
        delay_schema = f"{key_schema}, report_id bigint, delay_seconds double"
        stats_schema = (
            f"{key_schema}, n_reports bigint, n_late bigint, max_delay_seconds double"
        )
        self._late_after_seconds = late_after_seconds
        self._delays = SlicedTable(
            spark, f"{path}/delays", delay_schema, slice_by="sent_on"
        )
        self._hours = SlicedTable(
            spark, f"{path}/hours", stats_schema, slice_by="sent_on"
        )

    def apply(self, reports: DataFrame) -> None:
        delay_micros = unix_micros("received_at") - unix_micros("reported_at")
        delays = reports.withColumns(
            {
                "hour_start": truncate_to_utc_hour("reported_at"),
                "sent_on": to_epoch_day("reported_at"),
                "delay_seconds": delay_micros / MICROS_PER_SECOND,
            }
        )
        affected_days = self._delays.add_new(delays, "report_id")
        hourly_stats = (
            self._delays.read(affected_days)
            .groupBy("store_id", "hour_start", "sent_on")
            .agg(
                count("*").alias("n_reports"),
                count_if(col("delay_seconds") > self._late_after_seconds).alias(
                    "n_late"
                ),
                F.max("delay_seconds").alias("max_delay_seconds"),
            )
        )
        self._hours.replace(hourly_stats, affected_days)

    def read(self) -> DataFrame:
        return self._hours.read().drop("sent_on")


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the report feed and return both accepted and quarantined reports."""
    tables = RetailTables(spark, data_dir)
    job = ReportIngest(spark, new_scratch_path(spark, "ingest"), tables.calendar)
    return replay(spark, job, tables)


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the report feed and return hourly lateness metrics per store."""
    tables = RetailTables(spark, data_dir)
    return replay(
        spark, FeedLateness(spark, new_scratch_path(spark, "lateness")), tables
    )
