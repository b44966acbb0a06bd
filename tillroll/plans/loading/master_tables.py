"""Store and item master tables, derived from the ids in the wide sales table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, min_by, struct, when

from tillroll.functions import arrays
from tillroll.operators.reshape import all_days, day_chunks
from tillroll.session import run_concurrently
from tillroll.sources.calendar import SalesCalendar
from tillroll.sources.scratch import checkpoint, new_scratch_path
from tillroll.sources.sliced_table import SlicedTable
from tillroll.sources.tables import RetailTables

ATTRIBUTES = {"store": ("state_id",), "item": ("dept_id", "cat_id")}
IDS = ("store_id", "item_id", "state_id", "dept_id", "cat_id")


def publish_masters(
    units: DataFrame, calendar: SalesCalendar, path: str
) -> dict[str, DataFrame]:
    """Overwrite the ``store`` and ``item`` tables under ``path`` and read both back.

    Each attribute is set to its most frequent value per id, with ties broken by the smallest value.
    ``n_differing`` counts the rows where a selected value is missing or differs.
    """
    combinations = checkpoint(_id_combinations(units))

    def publish(entity: str) -> DataFrame:
        master = _build_master_table(
            combinations, calendar, f"{entity}_id", ATTRIBUTES[entity]
        )
        table = SlicedTable(
            units.sparkSession, f"{path}/{entity}", master.schema.toDDL()
        )
        table.replace(master)
        return table.read()

    tables = run_concurrently(
        units.sparkSession, [partial(publish, entity) for entity in ATTRIBUTES]
    )
    return dict(zip(ATTRIBUTES, tables))


def _id_combinations(units: DataFrame) -> DataFrame:
    """Return the row count and the first and last sale day for each combination of ids."""
    return (
        day_chunks(units, all_days(units), IDS)
        .withColumn("days", arrays.selling_days("cells"))
        .groupBy(*IDS)
        .agg(
            expr("count_if(offset = 0) as n_rows"),
            expr("min(offset + array_min(days)) as first_day"),
            expr("max(offset + array_max(days)) as last_day"),
        )
    )


def _build_master_table(
    combinations: DataFrame,
    calendar: SalesCalendar,
    key: str,
    attributes: Sequence[str],
) -> DataFrame:
    aggregations = [
        F.sum("n_rows").alias("n_rows"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    variants = (
        combinations.dropna(subset=key).groupBy(key, *attributes).agg(*aggregations)
    )
    resolved = variants.withColumn("given", array(*attributes)).drop(*attributes)
    for name in attributes:
        value_counts = (
            variants.dropna(subset=name)
            .groupBy(key, name)
            .agg(F.sum("n_rows").alias("votes"))
        )
        modes = value_counts.groupBy(key).agg(
            min_by(name, struct(-col("votes"), name)).alias(name)
        )
        resolved = resolved.join(modes, key, "left")
    n_differing = F.sum(
        when(col("given") == array(*attributes), 0).otherwise(col("n_rows"))
    )
    return (
        resolved.groupBy(key, *attributes)
        .agg(*aggregations, n_differing.alias("n_differing"))
        .withColumns(
            {
                f"{prefix}_sale": calendar.date_of(f"{prefix}_day")
                for prefix in ("first", "last")
            }
        )
        .drop("first_day", "last_day")
    )


def store_item_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the store and item master tables and return their union."""
    tables = RetailTables(spark, data_dir)
    masters = publish_masters(
        tables.units, tables.calendar, new_scratch_path(spark, "masters")
    )
    stores, items = (
        master.withColumnRenamed(f"{entity}_id", "entity_id").withColumn(
            "entity", lit(entity)
        )
        for entity, master in masters.items()
    )
    return stores.unionByName(items, allowMissingColumns=True).select(
        "entity",
        "entity_id",
        *IDS[2:],
        "n_rows",
        "n_differing",
        "first_sale",
        "last_sale",
    )
