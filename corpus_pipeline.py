"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is checkpointed as Parquet in
the shared directory, so losing an executor never requires recomputing more than one stage.

All stages except the last pass their input columns through, regardless of column names or nulls.
Rows with a null ``doc_id`` are dropped, and rows are deduplicated by ``doc_id``, keeping the
lexicographically greatest text. Null text is treated as empty and remains null. Empty input
produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillroll.llm.corpus import deduplicate_documents
from tillroll.llm.decontamination import decontaminate, find_contamination
from tillroll.llm.line_dedup import without_repeated_lines
from tillroll.llm.packing import build_training_sequences
from tillroll.llm.quality import without_low_quality
from tillroll.llm.queries import (
    MIN_SCORE,
    build_packed_pieces,
    train_quality_model,
    read_table,
)
from tillroll.llm.simhash import cluster_near_duplicates
from tillroll.session import command_session
from tillroll.sources.scratch import checkpoint_to_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return without_low_quality(docs, model, MIN_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, and drop documents with no lines left."""
    return without_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each cluster. Null and blank texts form a single cluster."""
    duplicates = (
        cluster_near_duplicates(docs).filter("doc_id != component_id").alias("copies")
    )
    join_condition = expr("docs.doc_id = copies.doc_id")
    return (
        deduplicate_documents(docs)
        .alias("docs")
        .join(duplicates, join_condition, "anti")
    )


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the remaining ones."""
    return decontaminate(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a sequence."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_filter", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output", help="folder for the packed pieces; it must not exist yet"
    )
    parser.add_argument(
        "--sequences", action="store_true", help="write whole sequences instead"
    )
    args = parser.parse_args(argv)
    with command_session("corpus pipeline") as spark:
        pieces = run(spark, args.corpus)
        result = build_training_sequences(pieces) if args.sequences else pieces
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
