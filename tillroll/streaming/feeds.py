"""Run streaming jobs over feeds: directories that continuously receive Parquet files.

Late rows must never be dropped, so watermarks cannot be used to evict state from Spark's state
store. Jobs keep their state in tables sliced by day or week instead, and each micro-batch reads
only the affected slices. A job first stores the batch's rows, deduplicated by id, then derives its
results from the stored data. Batch processing is therefore idempotent, which gives exactly-once
semantics when Spark retries an incomplete batch.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import run_concurrently
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import (
    PRICE_CHANGES_SCHEMA,
    UNIT_REPORTS_SCHEMA,
    RetailTables,
)


class Feed(NamedTuple):
    """A feed's name, schema and arrival timestamp column."""

    name: str
    schema: str
    arrival: str


UNIT_REPORTS = Feed("unit_reports", UNIT_REPORTS_SCHEMA, "received_at")
PRICE_CHANGES = Feed("price_changes", PRICE_CHANGES_SCHEMA, "changed_at")


class StreamingJob(Protocol):
    """Incrementally updates stored results from one or more feeds."""

    feeds: Sequence[Feed]

    def apply(self, *batches: DataFrame) -> None:
        """Process one micro-batch from each feed."""

    def read(self) -> DataFrame:
        """Return the current results."""


def start(
    spark: SparkSession,
    job: StreamingJob,
    input_dir: str,
    checkpoint_path: str,
    *,
    interval: str | None = None,
    max_files_per_batch: int = 1000,
) -> StreamingQuery:
    """Stream each ``input_dir/<feed name>`` into a job, resuming from ``checkpoint_path``.

    With a trigger ``interval``, such as "1 minute", the query runs until stopped. Otherwise it
    processes the available files and terminates.
    """
    streams = [
        spark.readStream.schema(feed.schema)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(f"{input_dir}/{feed.name}")
        .select(struct("*").alias(feed.name))
        for feed in job.feeds
    ]
    # Union the feeds into one stream so that they share micro-batches and a checkpoint.
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        job.apply(
            *[
                batch.filter(isnotnull(name)).select(f"{name}.*")
                for name in batch.columns
            ]
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = combined.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).start()


def replay(
    spark: SparkSession, job: StreamingJob, tables: RetailTables, n_runs: int = 2
) -> DataFrame:
    """Replay archived logs through a job in arrival order and return its final results.

    The logs are split into ``n_runs`` equal time windows. The query terminates after each window
    and restarts from its checkpoint for the next.
    """
    replay_dir = new_scratch_path(spark, "replay")
    logs = {
        feed.name: tables.read(feed.name).withColumn(
            "arrival", unix_micros(feed.arrival)
        )
        for feed in job.feeds
    }
    arrivals = reduce(DataFrame.union, [log.select("arrival") for log in logs.values()])
    min_arrival, max_arrival = (
        arrivals.agg(F.min("arrival"), F.max("arrival")).fillna(0).first()
    )
    window_micros = (max_arrival - min_arrival) // n_runs + 1

    def write_window(name: str, window_start: int) -> None:
        window_df = logs[name].filter(
            col("arrival").between(window_start, window_start + window_micros - 1)
        )
        window_df.drop("arrival").write.parquet(
            f"{replay_dir}/inbox/{name}", mode="append"
        )

    for window_start in range(
        min_arrival, min_arrival + n_runs * window_micros, window_micros
    ):
        run_concurrently(
            spark, [partial(write_window, name, window_start) for name in logs]
        )
        start(
            spark, job, f"{replay_dir}/inbox", f"{replay_dir}/progress"
        ).awaitTermination()
    return job.read()
