"""Score text quality by comparing compression with dictionaries trained on good and bad text."""

import zlib
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillroll.llm.batches import (
    limit_arrow_batch_size,
    release_memory,
    make_struct_array,
)
from tillroll.llm.corpus import documents, deduplicate_documents
from tillroll.llm.training import Calibration, SampleLimit, labelled_sample

COMPRESSION_LEVEL = 3
# Compress in blocks; otherwise back-references within a long text would outweigh the dictionary.
BLOCK_BYTES = 512
# Sample at most this many evenly spaced blocks per text so long texts don't dominate a dictionary.
BLOCKS_PER_TEXT = 4
# Short dictionary segments capture stylistic patterns rather than whole sentences.
SEGMENT_BYTES = 16
CALIBRATION_FOLDS = 5
# Smoothing term added to the text length to down-weight savings on very short texts.
LENGTH_PRIOR = 64


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    calibration: Calibration


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    dictionary_bytes: int = 1 << 15,
    sample_limit: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Train both zstandard dictionaries and fit the calibration on a bounded sample.

    ``labels`` has ``doc_id, label``, with 1 for good and 0 for bad; other labels are ignored. A
    dictionary overfits its training texts, so the calibration uses out-of-fold scores.
    """
    sample = labelled_sample(docs, labels.filter(col("label").isin(0, 1)), sample_limit)
    sample = sample.toArrow().sort_by("doc_id")
    texts = sample["text"].cast(pa.binary()).to_numpy()
    is_good = sample["label"].to_numpy() == 1

    def train_dictionaries(train_mask: np.ndarray | bool) -> list[bytes]:
        return [
            _train_dictionary(texts[train_mask & class_mask], dictionary_bytes)
            for class_mask in (is_good, ~is_good)
        ]

    folds = is_good.argsort(kind="stable").argsort() % CALIBRATION_FOLDS
    scores = np.zeros((len(texts), 2))
    for fold in np.unique(folds):
        scores[folds == fold] = compression_scores(
            texts[folds == fold], *train_dictionaries(folds != fold)
        )
    calibration = Calibration.fit(scores, is_good, sample["weight"].to_numpy())
    return QualityModel(*train_dictionaries(True), calibration)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each document's quality, returning ``doc_id, score, size_difference``.

    ``score`` is the probability that the text is good. Null or empty text has a score and size
    difference of 0. A model trained without labels scores all other texts 0.5.

    Long texts are not truncated. Duplicate ``doc_id`` values keep the text that sorts last, and
    null ids are dropped. Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return (
        documents(docs)
        .withColumn("quality", _build_quality_column(model))
        .select("doc_id", "quality.*")
    )


def without_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep documents scoring at least ``min_score`` in ``score_quality``, with all columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return deduplicate_documents(docs).filter(
        _build_quality_column(model).score >= min_score
    )


def _build_quality_column(model: QualityModel) -> Column:
    @arrow_udf("score double, size_difference double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.cast(pa.binary()).fill_null(b"").to_pylist()
            scores = compression_scores(texts, model.good, model.bad)
            probs = model.calibration(scores) * list(map(bool, texts))
            yield make_struct_array(score=probs, size_difference=scores[:, 0])
        release_memory()

    return score_batches("text")


def compression_scores(
    texts: Sequence[bytes], good_dict: bytes, bad_dict: bytes
) -> np.ndarray:
    """Compute two length-normalised compression features for each text.

    The first is the main signal: the bytes saved by the good dictionary relative to the bad one.
    The second is the smaller of the two savings over the raw text. It tells the calibration why a
    difference is near zero: the text may be too short to classify, or repetitive enough to
    compress well without a dictionary.
    """
    good_sizes = _compressed_sizes(texts, good_dict)
    bad_sizes = _compressed_sizes(texts, bad_dict)
    lengths = np.array([len(text) for text in texts])
    savings = np.column_stack(
        [bad_sizes - good_sizes, lengths - np.maximum(good_sizes, bad_sizes)]
    )
    return savings / (lengths + LENGTH_PRIOR)[:, None]


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(len(compress(block)) for block in _split_blocks(text)) for text in texts]
    )


def _split_blocks(text: bytes) -> list[bytes]:
    """Split the text into the fewest near-equal blocks of at most ``BLOCK_BYTES``."""
    n_blocks = -(-len(text) // BLOCK_BYTES)
    return [
        text[i * len(text) // n_blocks : (i + 1) * len(text) // n_blocks]
        for i in range(n_blocks)
    ]


def _train_dictionary(texts: Sequence[bytes], n_bytes: int) -> bytes:
    """Train a dictionary, falling back to the concatenated texts if there is too little data."""
    sampled = (
        text_blocks[:: len(text_blocks) // BLOCKS_PER_TEXT + 1]
        for text_blocks in map(_split_blocks, texts)
    )
    # Shuffle by hash, since the trainer picks one segment from each contiguous range of its input.
    blocks = sorted(chain.from_iterable(sampled), key=zlib.crc32)
    try:
        dictionary = zstandard.train_dictionary(
            n_bytes, blocks, k=SEGMENT_BYTES, d=6, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b"\n".join(texts)
    return dictionary.as_bytes()
