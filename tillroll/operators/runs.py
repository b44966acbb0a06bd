"""Runs of consecutive days or weeks (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number


def consecutive_runs(df: DataFrame, by: Sequence[str], position_col: str) -> DataFrame:
    """Return ``by``, ``run_start``, ``run_end`` and ``run_length`` for each maximal run of positions.

    Positions must be unique within a group, so the calendar bounds each window partition's size.
    """
    window = Window.partitionBy(*by).orderBy(position_col)
    return (
        df.withColumn("run", col(position_col) - row_number().over(window))
        .groupBy(*by, "run")
        .agg(
            F.min(position_col).alias("run_start"), F.max(position_col).alias("run_end")
        )
        .selectExpr(
            *by, "run_start", "run_end", "run_end - run_start + 1 as run_length"
        )
    )
