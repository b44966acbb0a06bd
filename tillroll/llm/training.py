"""Shared classifier utilities: fold assignment, stratified sampling and probability calibration."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from tillroll.llm.corpus import documents
from tillroll.sources.scratch import checkpoint_to_parquet

MAX_LABELS = 256


class SampleLimit(NamedTuple):
    """Maximum sample size per label. Documents are never truncated to fit."""

    n_documents: int = 2000
    n_bytes: int = 1 << 22


def assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold deterministically by hashing its ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit
) -> DataFrame:
    """Return ``doc_id, label, weight, text`` for a reproducible random sample stratified by label.

    ``labels`` has ``doc_id, label``. Null labels are ignored, and a document with several labels
    gets the greatest. Texts are deduplicated within each label. A label's weights sum to its
    document count before sampling.
    """
    docs = documents(docs)
    labels = labels.groupBy("doc_id").agg(F.max("label").alias("label")).dropna()
    labels = checkpoint_to_parquet(
        labels.join(docs.select("doc_id"), "doc_id", "semi"), "labels"
    )
    label_counts = checkpoint_to_parquet(
        labels.groupBy("label").count(), "label-totals"
    )
    if label_counts.count() > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels")

    # Downsample first so each window partition holds a few thousand ids, however large the label.
    sample_key = pmod(xxhash64("doc_id"), 2**53) / 2**53
    candidates = labels.join(broadcast(label_counts), "label").withColumn(
        "draw", sample_key
    )
    candidates = candidates.filter(
        col("draw") * col("count") < 2 * sample_limit.n_documents + 20
    )
    window_spec = Window.partitionBy("label").orderBy("draw", "doc_id")
    sampled = candidates.withColumn("place", row_number().over(window_spec))
    sampled = sampled.filter(col("place") <= sample_limit.n_documents)

    n_bytes = octet_length("text")
    texts = docs.join(broadcast(sampled), "doc_id").filter(
        n_bytes <= sample_limit.n_bytes
    )
    texts = texts.groupBy("label", "count", "text").agg(
        F.min("doc_id").alias("doc_id"), F.min("draw").alias("draw")
    )
    texts = texts.withColumn("used", F.sum(n_bytes).over(window_spec)).filter(
        col("used") <= sample_limit.n_bytes
    )
    weight = col("count") / count("*").over(Window.partitionBy("label"))
    return texts.select("doc_id", "label", weight.alias("weight"), "text")


class Calibration(NamedTuple):
    """A logistic mapping from raw scores to the probability of label 1 (Platt scaling)."""

    slopes: np.ndarray
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid((scores * self.slopes).sum(axis=1) + self.intercept)

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit to rows of scores using Newton's method. Empty input gives a constant 0.5 model."""
        if not len(labels):
            return cls(np.zeros(scores.shape[1]), 0.0)
        n_positive = labels.sum()
        # Platt's smoothed targets avoid 0 and 1, so separable scores still give a finite slope.
        targets = np.where(
            labels,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        weights = weights / weights.mean()
        mean = scores.mean(axis=0)
        std = scores.std(axis=0) + 1e-6
        design = np.column_stack([(scores - mean) / std, np.ones(len(labels))])
        ridge = 0.01 * np.eye(design.shape[1])
        coefs = np.zeros(design.shape[1])
        for _ in range(100):
            probs = sigmoid(design @ coefs)
            hessian = design.T * (weights * probs * (1 - probs)) @ design + ridge
            step = np.linalg.solve(
                hessian, design.T @ (weights * (targets - probs)) - ridge @ coefs
            )
            coefs += step / max(1, np.abs(step).max())
            if np.abs(step).max() < 1e-9:
                break
        return cls(coefs[:-1] / std, coefs[-1] - coefs[:-1] @ (mean / std))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
