"""Embed small lookup tables in a query plan as literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, from_json, inline, lit


def array_literal(values: list, element_type: str) -> Column:
    """Build a single array literal from a list, avoiding ``F.lit``'s JVM call per element."""
    return from_json(lit(json.dumps(values, default=str)), f"array<{element_type}>")


def create_lookup_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from in-memory rows, with a broadcast join hint."""
    single_row_df = spark.range(1, numPartitions=1)
    return broadcast(
        single_row_df.select(inline(array_literal(rows, f"struct<{schema}>")))
    )


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Build an integer ``IN`` predicate that can be pushed down to the scan."""
    in_list = ", ".join(f"{value:d}" for value in sorted(values))
    return expr(f"{column} in ({in_list})") if in_list else lit(False)
