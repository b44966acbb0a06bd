"""Lossless reading and writing of CSV files and directories with a header row."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, lit
from pyspark.sql.types import StringType, StructField, StructType

# Escape quotes by doubling them, preserve whitespace, and keep microsecond timestamp precision.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(frame: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files written in parallel. Empty input still writes a header."""
    frame.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_single_csv(frame: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Overwrite a directory with one CSV file. A single task writes it, so use for small reports."""
    single_partition_df = frame.repartition(1)
    write_csv(
        (
            single_partition_df.sortWithinPartitions(*order)
            if order
            else single_partition_df
        ),
        path,
    )


def has_line_breaks(frame: DataFrame) -> bool:
    """Return whether any string contains a line break, so reading the CSV requires ``multiline``.

    Scans only the string columns. Using ``observe`` during the write is far slower on wide tables.
    """
    string_cols = [
        frame[name] for name, data_type in frame.dtypes if data_type == "string"
    ]
    conditions = [column.contains(char) for column in string_cols for char in "\n\r"]
    return not frame.filter(reduce(operator.or_, conditions, lit(False))).isEmpty()


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the lowercased column names of a CSV file or directory."""
    return [
        name.lower() for name in spark.read.options(**CSV_OPTIONS).csv(path).columns
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or directory. Empty fields are read as null.

    Columns in ``schema`` are matched by header name, ignoring case and order; others are dropped.
    A missing column, wrong field count, type mismatch or part file with a different header raises
    an error that names the file. Without ``schema``, all columns are returned and Spark infers
    their types in an extra pass.

    ``multiline`` allows line breaks inside quoted fields. This makes files non-splittable, so
    large inputs should be supplied as many files.
    """
    # With column pruning, the parser stops at the last requested field and never checks the count.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=multiline, mode="FAILFAST", columnPruning=False
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)

    requested_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    requested_fields = {field.name.lower(): field for field in requested_schema}
    header_fields = {
        name: StructField(name, StringType()) for name in read_csv_header(spark, path)
    }
    if missing := [name for name in requested_fields if name not in header_fields]:
        raise ValueError(
            f"{path} lacks {len(missing)} column(s): {', '.join(missing[:10])}"
        )
    file_schema = StructType(list((header_fields | requested_fields).values()))
    df = reader.csv(path, schema=file_schema, enforceSchema=False)
    # Block predicate pushdown: the parser doesn't validate records rejected by a pushed filter.
    df = df.filter(input_file_name() != "")
    return df.selectExpr(*[f"`{name}`" for name in requested_schema.names])
