"""Partition sizing based on estimated in-memory row size.

Spark sizes partitions by compressed bytes, and daily units and weekly prices compress 10-100x.
Without repartitioning, a task that sorts or collects them can need gigabytes as the table grows.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.session import get_shuffle_partitions

TASK_BYTES = 64 * 2**20
# Approximate size of a row of ids in a sort or hash table, and of each additional numeric value.
ROW_BYTES = 96
NUMBER_BYTES = 8


def estimate_bytes(n_rows: int, values_per_row: int = 0) -> int:
    """Estimate the in-memory size of ``n_rows`` rows with ``values_per_row`` numeric values each."""
    return n_rows * (ROW_BYTES + NUMBER_BYTES * values_per_row)


def fits_in_task(n_bytes: int) -> bool:
    return n_bytes <= TASK_BYTES


def required_partitions(spark: SparkSession, n_bytes: int) -> int:
    """Return the number of partitions needed to hold ``n_bytes``.

    This is at least the session's shuffle partition count, since a join would reshuffle with fewer.
    """
    return max(math.ceil(n_bytes / TASK_BYTES), get_shuffle_partitions(spark))


def spread(df: DataFrame, n_bytes: int, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` for downstream steps that hold a total of ``n_bytes`` in memory.

    The DataFrame is returned unchanged if it fits in one task per core.
    """
    spark = df.sparkSession
    if n_bytes <= TASK_BYTES * spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(required_partitions(spark, n_bytes), *keys)
