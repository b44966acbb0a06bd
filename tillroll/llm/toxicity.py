"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

The CRF is trained on token-level tags. When only document labels are available, tags are derived
from ``select_toxic_cues``, which picks a small set of words and stems that explain the toxic labels.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set

from tillroll.llm.anchors import HASH_MULTIPLIER, WORD_BYTES, read_packed_words
from tillroll.llm.batches import (
    Columns,
    distinct_pairs,
    flatten_bytes,
    group_values_by_row,
    map_text_batches,
    run_lengths,
    run_starts,
    make_struct_array,
)
from tillroll.llm.corpus import documents
from tillroll.llm.crf import N_WEIGHTS, SequenceBatch, Crf, fit_crf
from tillroll.llm.training import Calibration, SampleLimit, labelled_sample
from tillroll.llm.words import TokenizedTexts, split_words

STEM_BYTES = range(4, WORD_BYTES + 1)
TRAINING_BATCH_BYTES = 1 << 17
MIN_CUE_PRECISION = 0.5
# Approximate number of false-positive cues tolerated among features with the same frequency.
CHANCE_CUES = 3
MAX_VOTES_PER_DOCUMENT = 3
SHARE_PER_CUE = 0.1
# Greedy selection stops when the best marginal gain, measured in documents, falls below this.
MIN_CUE_GAIN = 0.1

SCORES_SCHEMA = "doc_id long, score double, spans array<struct<start: int, end: int, chance: double>>"


class ToxicityModel(NamedTuple):
    crf: Crf
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans: DataFrame | None = None,
    sample_limit: SampleLimit = SampleLimit(),
) -> ToxicityModel:
    """Tag the tokens of a size-limited sample, fit the CRF, and calibrate its document scores.

    ``labels`` has ``doc_id, label``, with 1 for toxic and 0 for clean; other labels are ignored.
    ``spans`` has annotated byte ranges as ``doc_id, start, end``, and words starting within them
    are tagged. If it is omitted, words in toxic documents are tagged when they match a cue.
    """
    sample = labelled_sample(docs, labels.filter(col("label").isin(0, 1)), sample_limit)
    if spans is not None:
        annotations = collect_set(array("start", "end")).alias("marked")
        spans_by_doc = (
            spans.dropna(subset=["start", "end"]).groupBy("doc_id").agg(annotations)
        )
        sample = sample.join(spans_by_doc, "doc_id", "left")
    sample = sample.toArrow().sort_by("doc_id")
    texts = sample["text"].combine_chunks()
    weights = sample["weight"].to_numpy()
    words = split_words(texts)
    is_toxic = sample["label"].to_numpy() == 1
    if spans is None:
        has_cue = np.isin(
            word_features(words.vocabulary), select_toxic_cues(words, is_toxic, weights)
        )
        tags = has_cue.any(axis=1)[words.ids] & is_toxic[words.rows]
    else:
        tags = _tags_from_spans(words, sample["marked"].to_pylist())

    n_batches = min(texts.nbytes // TRAINING_BATCH_BYTES + 1, len(texts))
    batches = [
        (
            _build_chains(split_words(texts[i::n_batches])),
            tags[words.rows % n_batches == i],
        )
        for i in range(n_batches)
    ]
    crf = fit_crf(batches)
    raw_scores = _soft_toxic_counts(words, crf.marginals(_build_chains(words)))
    return ToxicityModel(crf, Calibration.fit(raw_scores, is_toxic, weights))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_chance: float = 0.5
) -> DataFrame:
    """Return ``doc_id, score, spans`` per document, where ``score`` is the toxicity probability.

    ``spans`` holds the byte ranges of consecutive words with a toxicity probability of at least
    ``min_chance``, each with its maximum probability. Null texts and texts without words score 0.
    A model trained without labels scores all other texts 0.5. Long texts are not truncated.
    Duplicate ``doc_id`` rows are reduced to the one with the greatest text, and null ids are
    dropped. Other columns are ignored, and empty input returns no rows.
    """
    return map_text_batches(
        documents(docs),
        partial(_score_batch, model=model, min_chance=min_chance),
        SCORES_SCHEMA,
    )


def word_features(vocabulary: pa.Array) -> np.ndarray:
    """Return 64-bit hashes of each word's four- to eight-byte prefixes and of the whole word."""
    data, offsets = flatten_bytes(pc.utf8_lower(vocabulary.cast(pa.large_string())))
    starts, lengths = offsets[:-1], np.diff(offsets)
    packed = read_packed_words(data, WORD_BYTES)

    def read_bytes(offset: np.ndarray | int, n_bytes: int) -> np.ndarray:
        return packed[starts + offset] << (
            64 - 8 * np.minimum(lengths, n_bytes)
        ).astype(np.uint64)

    def mix_hash(values: np.ndarray) -> np.ndarray:
        return (values ^ values >> 29) * HASH_MULTIPLIER

    last_offset = np.maximum(lengths - WORD_BYTES, 0)
    word_hashes = mix_hash(lengths.astype(np.uint64))
    for offset in (0, last_offset // 2, last_offset):
        word_hashes = mix_hash(word_hashes ^ read_bytes(offset, WORD_BYTES))
    return mix_hash(
        np.column_stack(
            [*[mix_hash(read_bytes(0, n)) + n for n in STEM_BYTES], word_hashes]
        )
    )


def _tags_from_spans(
    words: TokenizedTexts, annotations: list[list[list[int]] | None]
) -> np.ndarray:
    tags = np.zeros(len(words.ids), bool)
    for (doc_start, doc_end), spans in zip(pairwise(words.offsets), annotations):
        for start, end in doc_start + words.byte_starts[doc_start:doc_end].searchsorted(
            spans or []
        ):
            tags[start:end] = True
    return tags


def select_toxic_cues(
    words: TokenizedTexts, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Greedily select the candidate features that best explain the toxic documents.

    Each word matching a cue explains a fraction of its document's residual. The diminishing
    returns prevent all the rare words of a heavily duplicated toxic document from becoming cues.
    """
    word_ids, rows = distinct_pairs(words.ids, words.rows)
    candidates = []
    for column in word_features(words.vocabulary).T:
        features, feature_ids = np.unique(column, return_inverse=True)
        pairs, counts = np.unique(
            feature_ids[word_ids] << 32 | rows, return_counts=True
        )
        feature_ids, pair_rows = np.divmod(pairs, 1 << 32)
        scores = _score_cues(
            feature_ids, counts, is_toxic[pair_rows], weights[pair_rows]
        )[feature_ids]
        keep = (scores > 0) & is_toxic[pair_rows]
        candidates.append(
            [features[feature_ids[keep]], pair_rows[keep], counts[keep], scores[keep]]
        )
    features, rows, counts, scores = map(np.concatenate, zip(*candidates))
    features, feature_ids = np.unique(features, return_inverse=True)

    cues, residuals = [], np.ones(len(is_toxic))
    decay = (1 - SHARE_PER_CUE) ** counts
    while len(features):
        gains = np.bincount(feature_ids, scores * residuals[rows] * (1 - decay))
        gains[cues] = 0
        if gains.max() < MIN_CUE_GAIN:
            break
        cues.append(gains.argmax())
        is_selected = feature_ids == cues[-1]
        residuals[rows[is_selected]] *= decay[is_selected]
    return features[cues]


def _score_cues(
    feature_ids: np.ndarray,
    counts: np.ndarray,
    is_toxic: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return each feature's precision cubed, or zero if it is low or not statistically significant.

    The inputs have one entry per (feature, document) pair. ``counts`` is the number of distinct
    words in the document that have the feature.
    """
    votes = np.minimum(counts, MAX_VOTES_PER_DOCUMENT)
    weighted_votes = votes * weights
    precision = np.bincount(feature_ids, weighted_votes * is_toxic) / np.bincount(
        feature_ids, weighted_votes
    )
    n_votes = np.bincount(feature_ids, votes).astype(int)
    rate = (np.bincount(feature_ids, votes * is_toxic) / n_votes).clip(1e-9, 1 - 1e-9)
    base_rate = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    kl_divergence = rate * np.log(rate / base_rate) + (1 - rate) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    # Correct for multiple testing: the more features share a frequency, the higher the threshold.
    is_significant = n_votes * kl_divergence > np.log(
        np.bincount(n_votes)[n_votes] / CHANCE_CUES
    )
    return precision**3 * (is_significant & (precision >= MIN_CUE_PRECISION))


def _build_chains(words: TokenizedTexts) -> SequenceBatch:
    features = (word_features(words.vocabulary) >> 32) % N_WEIGHTS
    return SequenceBatch(features.astype(np.int32), words.ids, words.offsets)


def _soft_toxic_counts(words: TokenizedTexts, probs: np.ndarray) -> np.ndarray:
    """Return log1p of each text's soft toxic token count. Squaring suppresses low probabilities."""
    return np.log1p(np.bincount(words.rows, probs**2, len(words.offsets) - 1))[:, None]


def _score_batch(
    batch: pa.RecordBatch, model: ToxicityModel, min_chance: float
) -> Columns:
    words = split_words(batch["text"])
    probs = model.crf.marginals(_build_chains(words))
    tagged = (probs >= min_chance).nonzero()[0]
    run_offsets = run_starts(words.rows[tagged], tagged - np.arange(len(tagged)))
    first = tagged[run_offsets]
    last = tagged[run_offsets + run_lengths(run_offsets, len(tagged)) - 1]
    max_probs = np.maximum.reduceat(probs[tagged], run_offsets)
    spans = make_struct_array(
        start=words.byte_starts[first], end=words.byte_ends[last], chance=max_probs
    )
    return {
        "doc_id": batch["doc_id"],
        "score": model.calibration(_soft_toxic_counts(words, probs))
        * (np.diff(words.offsets) > 0),
        "spans": group_values_by_row(words.rows[first], len(batch), spans),
    }
