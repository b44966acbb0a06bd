"""Import a CSV dataset into typed tables for all downstream jobs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, inline, isnull, lit

from tillroll.functions.literals import array_literal
from tillroll.operators.reshape import DAYS_PER_CHUNK, chunks
from tillroll.session import run_concurrently
from tillroll.sources.datasets import TABLE_FILES, CsvDataset, export_dataset
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import RetailTables

# The SQL expression summed into a column's control total, by data type.
CONTROL_VALUES = {
    "int": "value",
    "double": "rint(100 * value)",
    "date": "unix_date(value)",
    "string": "length(value)",
}


def stage_tables(dataset: CsvDataset) -> str:
    """Parse and validate all tables, write them to a new staging directory, and return its path."""
    staging_dir = new_scratch_path(dataset.spark, "landed-tables")

    def stage_table(name: str) -> None:
        dataset.table(name).write.parquet(f"{staging_dir}/{name}.parquet")

    run_concurrently(
        dataset.spark, [partial(stage_table, name) for name in TABLE_FILES]
    )
    return staging_dir


def import_dataset(dataset: CsvDataset, path: str) -> RetailTables:
    """Overwrite the three tables in ``path``.

    All tables are staged first, so invalid input leaves the existing tables unchanged.
    """
    staged = RetailTables(dataset.spark, stage_tables(dataset))

    def publish(name: str) -> None:
        staged.read(name).write.parquet(f"{path}/{name}.parquet", mode="overwrite")

    run_concurrently(dataset.spark, [partial(publish, name) for name in TABLE_FILES])
    return RetailTables(dataset.spark, path)


def control_totals(table: DataFrame) -> DataFrame:
    """Return ``column_name, n_rows, n_null, control_total`` to reconcile a table with its source.

    Columns of the same type are scanned together as an array, at most ``DAYS_PER_CHUNK`` at a time.
    """
    column_groups = [
        (dtype, names)
        for dtype in CONTROL_VALUES
        for names in chunks(
            [name for name, column_type in table.dtypes if column_type == dtype],
            DAYS_PER_CHUNK,
        )
    ]
    unpivoted_groups = [
        table.selectExpr(f"array({', '.join(f'`{name}`' for name in names)}) as cells")
        .selectExpr(
            f"{group_no} as group_no", "posexplode_outer(cells) as (place, value)"
        )
        .withColumn("value", expr(CONTROL_VALUES[dtype]).cast("bigint"))
        for group_no, (dtype, names) in enumerate(column_groups)
    ]
    totals = (
        reduce(DataFrame.union, unpivoted_groups)
        .groupBy("group_no", "place")
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("value")).alias("n_null"),
            F.sum("value").alias("control_total"),
        )
    )
    columns = [
        {"group_no": group_no, "place": position, "column_name": name}
        for group_no, (_, names) in enumerate(column_groups)
        for position, name in enumerate(names)
    ]
    column_array = array_literal(
        columns, "struct<group_no int, place int, column_name string>"
    )
    column_lookup = table.sparkSession.range(1, numPartitions=1).select(
        inline(column_array)
    )
    return (
        column_lookup.join(totals, ["group_no", "place"], "left")
        .drop("group_no", "place")
        .fillna(0)
    )


def csv_dataset_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables as CSV, reimport them, and return control totals for the imported columns."""
    scratch_dir = new_scratch_path(spark, "import")
    tables = import_dataset(
        export_dataset(spark, data_dir, f"{scratch_dir}/csv"), f"{scratch_dir}/tables"
    )
    totals = [
        control_totals(tables.read(name)).select(lit(name).alias("table_name"), "*")
        for name in TABLE_FILES
    ]
    return reduce(DataFrame.union, totals)
