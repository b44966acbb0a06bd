"""Schema inference for delivered CSV files, and lossless CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillroll.functions.csv_text import DECIMAL_PATTERN, INTEGER_PATTERN
from tillroll.operators.joins import join_skewed
from tillroll.sources.csv_files import read_csv, write_csv
from tillroll.sources.deliveries import parse_data_lines, parse_header_lines
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import RetailTables

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
WIDENING_TYPES = ["int", "bigint", "double", "string"]


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    Compare the results across files to detect schema drift. Malformed lines are skipped, and
    columns with no values default to string.
    """
    headers = parse_header_lines(lines)
    value = col("value")
    is_integer = value.rlike(INTEGER_PATTERN)
    type_rank = (
        when(value.isNull(), None)
        .when(
            is_integer & value.try_cast("int").isNotNull(), WIDENING_TYPES.index("int")
        )
        .when(
            is_integer & value.try_cast("bigint").isNotNull(),
            WIDENING_TYPES.index("bigint"),
        )
        .when(value.rlike(DECIMAL_PATTERN), WIDENING_TYPES.index("double"))
        .otherwise(WIDENING_TYPES.index("string"))
    )
    field_counts = headers.selectExpr("file_name", "size(header) as n_fields")
    column_stats = (
        join_skewed(parse_data_lines(lines), field_counts, ["file_name"])
        .selectExpr(
            "*", "posexplode(if(size(fields) = n_fields, fields, null)) as (i, value)"
        )
        .groupBy("file_name", "i")
        .agg(count(value).alias("n_values"), F.max(type_rank).alias("width"))
    )
    return (
        headers.selectExpr("file_name", "posexplode(header) as (i, column_name)")
        .join(column_stats, ["file_name", "i"], "left")
        .fillna({"n_values": 0, "width": WIDENING_TYPES.index("string")})
        .select(
            "file_name",
            (col("i") + 1).alias("column_no"),
            "column_name",
            "n_values",
            lit(WIDENING_TYPES)[col("width")].alias("inferred_type"),
        )
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of all delivered price and sales files."""
    tables = RetailTables(spark, data_dir)
    price_schemas, units_schemas = (
        infer_file_schemas(tables.read(name)).select(
            lit(name).alias("source_table"), "*"
        )
        for name in ("price_csv_lines", "units_csv_lines")
    )
    return price_schemas.union(units_schemas)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price changes as CSV, overwrite them with a second write, and read them back."""
    changes = RetailTables(spark, data_dir).price_changes
    path = new_scratch_path(spark, "price-edits-csv")
    write_csv(changes, path)
    write_csv(changes, path)
    return read_csv(spark, path, changes.schema, multiline=True)
