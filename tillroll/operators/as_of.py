"""As-of lookups that avoid sorting a key's entire history in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, spark_partition_id

from tillroll.sources.scratch import checkpoint


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], event_column: str
) -> DataFrame:
    """Add ``previous``: the last non-null event among the key's preceding rows in ``order``.

    ``event_column`` must be a struct that sorts in that same order. Keys must not be null.

    Rows are range-partitioned by ``keys`` and ``order`` into partitions of similar size, so a hot
    key is spread over many tasks even if its rows share a timestamp. Each partition is sorted
    independently and falls back to the last event from the preceding partitions.
    """
    ranged = df.repartitionByRange(*keys, *order)
    partitioned = checkpoint(ranged.withColumn("stretch", spark_partition_id()))
    boundary_events = (
        partitioned.groupBy(*keys, "stretch")
        .agg(F.max(event_column).alias(event_column))
        .select(
            *keys,
            "stretch",
            _previous_event(event_column, keys, ["stretch"]).alias("handed_over")
        )
        .filter("handed_over is not null")
    )
    # Only a partition's first key can start in an earlier partition, so the broadcast table has
    # at most one row per partition.
    return (
        partitioned.withColumn(
            "previous", _previous_event(event_column, [*keys, "stretch"], order)
        )
        .join(broadcast(boundary_events), [*keys, "stretch"], "left")
        .select(*df.columns, coalesce("previous", "handed_over").alias("previous"))
    )


def _previous_event(
    event_column: str, by: Sequence[str], order: Sequence[str]
) -> Column:
    preceding = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(event_column).over(preceding)
