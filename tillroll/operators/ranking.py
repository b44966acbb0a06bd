"""Rankings with SQL ``RANK`` semantics: ties share a rank and leave a gap. Nulls rank last."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc_nulls_last, expr, lit, rank

from tillroll.operators.joins import null_safe_join
from tillroll.sources.scratch import checkpoint

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# Buckets are 0.4% wide, so at most about 22,000 cover all 64-bit values.
BUCKETS_PER_LOG_UNIT = 256


def top_n(
    df: DataFrame, metric: str, n: int, rank_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows per group by ``metric``. Ties can yield more than ``n`` rows.

    Spark keeps only each partition's top rows before the shuffle, so a large group costs no more
    than many small ones. This applies only up to the window group limit threshold; for larger
    ``n``, all rows are ranked with ``rank_all``.
    """
    if n > int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        ranked = rank_all(df, metric, rank_column, by)
    else:
        window = Window.partitionBy(*by).orderBy(desc_nulls_last(metric))
        ranked = df.withColumn(rank_column, rank().over(window))
    return ranked.filter(col(rank_column) <= n)


def first_n(
    df: DataFrame,
    order: Sequence[Column | str],
    n: int,
    number_column: str,
    by: Sequence[str],
) -> DataFrame:
    """Return the first ``n`` rows per group, numbered from 1. ``order`` should break all ties."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(number_column, row_number).filter(col(number_column) <= n)


def rank_all(
    df: DataFrame, metric: str, rank_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank every row within its group without sorting the whole group in a single task."""
    checkpointed = checkpoint(df)
    value_counts = checkpointed.groupBy(*by, metric).agg(count("*").alias("n_rows"))
    ranks = with_preceding_total(value_counts, metric, "n_rows", by).select(
        *by, metric, (col("total_above") + 1).cast("int").alias(rank_column)
    )
    return null_safe_join(checkpointed, ranks, [*by, metric])


def with_preceding_total(
    df: DataFrame, metric: str, weight: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a running total in parallel. ``df`` has one row per group and metric value.

    Adds ``total_above``, the sum of ``weight`` over the group's higher values, and ``group_total``.
    Values are split into narrow logarithmic buckets. Each bucket is sorted independently; only the
    bucket totals, whose count is bounded regardless of data size, are sorted together.
    """
    bucket = expr(
        f"floor(signum({metric}) * log1p(abs({metric})) * {BUCKETS_PER_LOG_UNIT})"
    )
    bucketed = df.withColumn("band", bucket)
    bucket_totals = (
        bucketed.groupBy(*by, "band")
        .agg(F.sum(weight).alias(weight))
        .select(
            *by,
            "band",
            _sum_preceding(weight, "band", by).alias("above_band"),
            F.sum(weight).over(Window.partitionBy(*by)).alias("group_total"),
        )
    )
    return (
        null_safe_join(bucketed, bucket_totals, [*by, "band"])
        .withColumn(
            "total_above",
            col("above_band") + _sum_preceding(weight, metric, [*by, "band"]),
        )
        .drop("band", "above_band")
    )


def _sum_preceding(weight: str, order: str, by: Sequence[str]) -> Column:
    window = Window.partitionBy(*by).orderBy(desc_nulls_last(order))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(weight).over(preceding), lit(0))
