"""Helpers shared by all operators to normalise, deduplicate and edit a document table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    ifnull,
    inline,
    length,
    lit,
    max_by,
    struct,
    to_json,
    transform,
    when,
)

from tillroll.sources.scratch import checkpoint_to_parquet


def documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text`` with one row per document, replacing null text with an empty string.

    Rows with a null ``doc_id`` are dropped. For duplicate IDs, the row with the greatest text is
    kept. Other columns are ignored.
    """
    df = docs.select(col("doc_id").cast("long"), ifnull("text", lit("")).alias("text"))
    return deduplicate_by_key(df.toDF("doc_id", "text"), "doc_id", greatest="text")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` as ``documents`` does, but keep all columns unchanged."""
    return deduplicate_by_key(
        docs, "doc_id", greatest=struct("text", to_json(struct("*")))
    )


def apply_text_edits(docs: DataFrame, edits: DataFrame, new_text: Column) -> DataFrame:
    """Apply ``deduplicate_documents``, then update the text of each ``doc_id`` in ``edits``.

    ``new_text`` is an expression over ``text`` and the columns of ``edits``. If it is null or
    blank, the document is dropped. ``n_chars``, if present, is recomputed from the new text. The
    join shuffles no text as long as the edits are small enough for Spark to broadcast.
    """

    def update_row(text: Column) -> Column:
        row = col("row").withField("text", text)
        if "n_chars" not in docs.columns:
            return row
        return row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )

    df = deduplicate_documents(docs).select(
        col("doc_id").cast("long"), struct("*").alias("row")
    )
    df = df.join(edits.withColumn("is_edited", lit(True)), "doc_id", "left")
    # Wrap the new text in an array so it is evaluated once. A row filter would evaluate it again.
    edited = transform(
        F.filter(array(new_text), lambda text: text.rlike(r"\S")), update_row
    )
    output_rows = when(col("is_edited"), edited).otherwise(array("row"))
    return df.withColumn("text", col("row.text")).select(inline(output_rows))


def deduplicate_by_key(df: DataFrame, key: str, greatest: Column | str) -> DataFrame:
    """Return the row with the maximum value of ``greatest`` for each non-null key.

    Keys are counted first, so only rows with duplicate keys are compared. As long as those keys
    are few enough for Spark to broadcast, no other rows are shuffled.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = checkpoint_to_parquet(duplicate_keys, "repeated-keys")
    join_condition = df[key] == duplicate_keys[key]
    duplicates = df.join(duplicate_keys, join_condition, "semi").groupBy(key)
    deduplicated = duplicates.agg(max_by(struct("*"), greatest).alias("row")).select(
        "row.*"
    )
    return df.join(duplicate_keys, join_condition, "anti").union(deduplicated)
