"""Comparison of two tables of any size as multisets of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the tables; empty if the tables are equal.

    Each row appears once, with ``side`` (``left_only`` or ``right_only``) and ``n_rows``, the
    difference in counts. Row order is ignored and nulls compare equal. Column names, order and
    types must match. Both tables are read once, and duplicates are counted before the shuffle.
    """
    if left.dtypes != right.dtypes:
        raise ValueError(
            f"The tables' columns differ: {left.dtypes} and {right.dtypes}"
        )
    signed = left.withColumn("surplus", lit(1)).union(
        right.withColumn("surplus", lit(-1))
    )
    return (
        signed.groupBy(left.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
        .selectExpr(
            "* except (surplus)",
            "if(surplus > 0, 'left_only', 'right_only') as side",
            "abs(surplus) as n_rows",
        )
    )
