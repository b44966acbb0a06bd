"""Detection of ids that differ only in case or leading and trailing spaces.

These variants are ranked separately and fail to join to their prices.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, translate, trim

from tillroll.keys import STORE_ITEM_KEY
from tillroll.operators.joins import prepare_skew_join
from tillroll.sources.tables import RetailTables


def normal_form(column: str) -> Column:
    """Normalise an id by trimming spaces and uppercasing a-z. Non-ASCII letters are unchanged."""
    return translate(trim(column), ascii_lowercase, ascii_uppercase)


def find_spelling_variants(*tables: DataFrame) -> DataFrame:
    """List all variants of store and item ids with multiple spellings, and the ``preferred`` one.

    The preferred spelling is the most frequent across all tables. Ties go to the one that sorts first.
    """
    ids = reduce(DataFrame.union, [table.select(*STORE_ITEM_KEY) for table in tables])
    spellings = (
        ids.groupBy(*STORE_ITEM_KEY)
        .count()
        .unpivot("count", list(STORE_ITEM_KEY), "id_column", "spelling")
        .filter("spelling is not null")
        .groupBy("id_column", "spelling")
        .agg(F.sum("count").alias("n_rows"))
        .withColumn("normal_form", normal_form("spelling"))
    )
    inconsistent_ids = (
        spellings.groupBy("id_column", "normal_form")
        .agg(
            count("*").alias("n_spellings"),
            expr("min(struct(-n_rows, spelling)).spelling").alias("preferred"),
        )
        .filter("n_spellings > 1")
    )
    return spellings.join(
        prepare_skew_join(inconsistent_ids), ["id_column", "normal_form"]
    ).select("id_column", "spelling", "normal_form", "n_rows", "preferred")


def id_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report id spelling variants across the sales and price tables."""
    tables = RetailTables(spark, data_dir)
    return find_spelling_variants(tables.units, tables.prices)
