"""Row numbering and replication without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id

from tillroll.functions.literals import array_literal
from tillroll.session import get_shuffle_partitions
from tillroll.sources.scratch import checkpoint

COPIES_PER_TASK = 64
NUMBERING_BUCKETS = 1024


def replicate_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Replicate each row ``count_column`` times (at least once), with a 0-based ``index_column``.

    Large counts are split into index ranges, which are repartitioned before being exploded.
    """
    low_count = df.filter(col(count_column) <= COPIES_PER_TASK).withColumn(
        "start", lit(0)
    )
    high_count = (
        df.filter(col(count_column) > COPIES_PER_TASK)
        .withColumn(
            "start",
            expr(f"explode(sequence(0, {count_column} - 1, {COPIES_PER_TASK}))"),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "start")
    )
    copy_index = expr(
        f"explode(sequence(start, least(start + {COPIES_PER_TASK}, {count_column}) - 1))"
    )
    return (
        low_count.union(high_count).withColumn(index_column, copy_index).drop("start")
    )


def with_row_key(df: DataFrame, unique_column: str, key_column: str) -> DataFrame:
    """Add a unique 32-bit surrogate key that doesn't depend on the partitioning."""
    bucket = pmod(F.hash(unique_column), NUMBERING_BUCKETS)
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(unique_column))
    return df.withColumn(key_column, row_number * NUMBERING_BUCKETS + bucket)


def with_row_index(df: DataFrame, order: Sequence[str], index_column: str) -> DataFrame:
    """Add a 0-based global row index in ``order``. Only one count per partition is collected."""
    partitioned = checkpoint(
        df.repartitionByRange(*order).withColumn("task", spark_partition_id())
    )
    sizes = dict(partitioned.groupBy("task").count().collect())
    offsets = [
        0,
        *accumulate(
            sizes.get(partition, 0) for partition in range(max(sizes, default=0))
        ),
    ]
    local_index = F.row_number().over(Window.partitionBy("task").orderBy(*order)) - 1
    return partitioned.withColumn(
        index_column, array_literal(offsets, "bigint")[col("task")] + local_index
    ).drop("task")
