"""Parsing and storage of delivered CSV files, given as ``file_name, line_no, line_text`` rows."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.functions.csv_text import split_line
from tillroll.operators.joins import join_skewed
from tillroll.session import run_concurrently
from tillroll.sources.sliced_table import SlicedTable

LINE_FIELDS = "file_name string, line_no bigint"
QUARANTINE_FIELDS = "line_text string, status string"


def parse_header_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and a ``header`` array for each file whose first line can be parsed."""
    return (
        lines.filter("line_no = 1 and line_text != ''")
        .select("file_name", split_line("line_text").alias("header"))
        .filter("header is not null")
    )


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Parse non-empty lines after the header into ``fields`` (null if quoting is malformed)."""
    data_lines = lines.filter("line_no > 1 and line_text != ''")
    return data_lines.withColumn("fields", split_line("line_text"))


class DeliveryStore:
    """Stores loaded rows and quarantined lines. Reloading a file replaces all of its records.

    Each load writes only its own rows, then commits both tables atomically by updating a manifest
    that maps file names to load IDs. Readers see only the rows from each file's current load.
    """

    def __init__(self, spark: SparkSession, path: str, value_schema: str):
        self._spark = spark
        self._path = path
        self._fields = {"rows": value_schema, "quarantine": QUARANTINE_FIELDS}
        self._register = SlicedTable(
            spark, f"{path}/files", "file_name string, load_id string"
        )

    def load(
        self, lines: DataFrame, valid_rows: DataFrame, rejected: DataFrame
    ) -> None:
        """Replace all records for the files in ``lines`` with ``valid_rows`` and ``rejected``."""
        load_id = f"load-{uuid.uuid4().hex}"
        quarantine = rejected.select("file_name", "line_no", "line_text", "status")
        writes = [
            partial(df.write.parquet, f"{self._path}/{table}/load_id={load_id}")
            for table, df in (("rows", valid_rows), ("quarantine", quarantine))
        ]
        run_concurrently(self._spark, writes)
        loaded_files = lines.select("file_name").distinct()
        unchanged_files = self._register.read().join(
            loaded_files, "file_name", "left_anti"
        )
        self._register.replace(
            unchanged_files.union(loaded_files.withColumn("load_id", lit(load_id)))
        )

    def rows(self) -> DataFrame:
        return self._current("rows")

    def quarantine(self) -> DataFrame:
        """Return rejected lines as ``file_name, line_no, line_text``, with the reason in ``status``."""
        return self._current("quarantine")

    def outcome(self) -> DataFrame:
        """Union loaded and rejected rows with a ``status``. Rejected rows have null value columns."""
        loaded_rows = self.rows().selectExpr(
            "file_name", "line_no", "'ok' as status", "* except (file_name, line_no)"
        )
        return loaded_rows.unionByName(
            self.quarantine().drop("line_text"), allowMissingColumns=True
        )

    def _current(self, table: str) -> DataFrame:
        reader = self._spark.read.schema(
            f"{LINE_FIELDS}, {self._fields[table]}, load_id string"
        )
        all_loads = reader.parquet(f"{self._path}/{table}")
        current_rows = join_skewed(
            all_loads, self._register.read(), ["file_name", "load_id"], "semi"
        )
        return current_rows.drop("load_id")
