"""Queries that run each operator on a corpus directory with production parameters.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` Parquet
tables. Where an operator returns texts or spans, these queries summarise them as counts and
digests. Each classifier holds out one fold of documents from training and flags it in the output
so that accuracy can be evaluated.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillroll.llm.decontamination import find_contamination
from tillroll.llm.language_id import fit_language_model, identify_languages
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.nearest_neighbours import build_index, find_nearest_neighbours
from tillroll.llm.packing import pack_documents
from tillroll.llm.pii import build_training_examples, detect_pii, fit_pii_model
from tillroll.llm.pii_candidates import PII_KINDS
from tillroll.llm.quality import QualityModel, fit_quality_model, score_quality
from tillroll.llm.simhash import cluster_near_duplicates
from tillroll.llm.spans import total_length
from tillroll.llm.substring_dedup import remove_repeated_substrings
from tillroll.llm.toxicity import fit_toxicity, score_toxicity
from tillroll.llm.training import assign_fold

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
# Decision threshold: classifiers predict label 1 at or above this score.
MIN_SCORE = 0.3
QUERY_SAMPLE_INTERVAL = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack 1,024-token sequences using the tokenizer in ``$TOKENIZER_DIR`` and add checksums."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a model to predict ``labels.quality`` using four of five folds."""
    return fit_quality_model(
        docs, _select_training_labels(labels, "quality", assign_fold(5) == 0)
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the ``lang`` labels of four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    predictions = identify_languages(
        docs, fit_language_model(docs, _select_training_labels(docs, "lang", held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return _select_predictions(score_quality(docs, model), assign_fold(5) == 0)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its base spans."""
    docs = read_table(spark, data_dir, "documents")
    findings = detect_pii(docs, fit_pii_model(build_training_examples(docs)))
    base_spans = F.filter("spans", lambda span: span.is_base)
    counts = [
        size(base_spans) - size(array_remove(base_spans.kind, kind))
        for kind in PII_KINDS
    ]

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return findings.select(
        "doc_id",
        *[
            count.cast("long").alias(f"n_{kind}")
            for kind, count in zip(PII_KINDS, counts)
        ],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages."""
    tables = [read_table(spark, data_dir, name) for name in ("documents", "benchmark")]
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", size("removed_lines").alias("n_removed"), "text"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and return per-document removal statistics."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and spans, training on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(4) == 2
    labels = _select_training_labels(
        read_table(spark, data_dir, "labels"), "toxic", held_out
    )
    return _select_predictions(
        score_toxicity(docs, fit_toxicity(docs, labels)), held_out
    )


def _select_training_labels(
    df: DataFrame, label_col: str, held_out: Column
) -> DataFrame:
    return df.filter(~held_out).select("doc_id", col(label_col).alias("label"))


def _select_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= MIN_SCORE).cast("int").alias("predicted")
    other_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *other_cols
    )
