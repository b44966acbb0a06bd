"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

High-recall patterns generate candidate spans (``pii_candidates``). Base spans, which match a strict
pattern and pass validation, are always accepted. Boosted trees score the remaining candidates on
format and context, and each calibrated probability is compared with a per-kind threshold.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillroll.llm.batches import Columns, map_text_batches, lengths_to_offsets
from tillroll.llm.boosting import Tree, fit_trees, predict_log_odds
from tillroll.llm.corpus import documents
from tillroll.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
    features,
)
from tillroll.llm.pii_examples import Example, generate_synthetic_examples
from tillroll.llm.training import Calibration, SampleLimit, labelled_sample

# Every Nth example is held out from training and used for calibration.
CALIBRATION_INTERVAL = 4
CANDIDATE_BATCH_SIZE = 1 << 14

FINDINGS_SCHEMA = """doc_id long, redacted string,
    spans array<struct<kind: string, start: int, end: int, chance: double, is_base: boolean>>"""


class PiiModel(NamedTuple):
    trees: list[Tree]
    calibration: Calibration
    thresholds: list[float]

    def chances(self, feature_rows: Iterator[list[int]]) -> Iterator[float]:
        """Yield the calibrated PII probability for each candidate's feature vector."""
        while batch := list(islice(feature_rows, CANDIDATE_BATCH_SIZE)):
            yield from self.calibration(
                predict_log_odds(self.trees, np.array(batch))[:, None]
            ).tolist()


def build_training_examples(
    docs: DataFrame, n_examples: int = 12000, n_documents: int = 200
) -> list[Example]:
    """Build labelled examples from synthetic values and words from up to ``n_documents`` texts."""
    dummy_labels = docs.select("doc_id", lit(0).alias("label"))
    sample = (
        labelled_sample(docs, dummy_labels, SampleLimit(n_documents))
        .toArrow()
        .sort_by("doc_id")
    )
    words = pc.list_flatten(pc.utf8_split_whitespace(sample["text"]))
    words = words.filter(pc.match_substring_regex(words, r"^[^0-9@]{1,20}$"))
    return generate_synthetic_examples(words.to_pylist(), n_examples)


def fit_pii_model(
    examples: Sequence[Example], false_negative_cost: float = 2.0
) -> PiiModel:
    """Train a classifier to predict which candidates exactly match a ground-truth span.

    Each kind gets the threshold that minimises the error cost on held-out examples. A false
    negative costs ``false_negative_cost`` times as much as a false positive.
    """
    candidates = [
        (i, span)
        for i, (text, _) in enumerate(examples)
        for span in find_candidate_spans(text)
    ]
    if not candidates:
        raise ValueError("The examples hold no candidates to learn from")
    feature_rows = np.array([features(span, examples[i][0]) for i, span in candidates])
    is_pii = np.array([span in examples[i][1] for i, span in candidates])
    kinds = np.array([span.kind for _, span in candidates])
    held_out = np.array([i % CALIBRATION_INTERVAL == 0 for i, _ in candidates])

    trees = fit_trees(feature_rows[~held_out], is_pii[~held_out])
    scores = predict_log_odds(trees, feature_rows[held_out])[:, None]
    is_pii, kinds = is_pii[held_out], kinds[held_out]
    calibration = Calibration.fit(scores, is_pii, np.ones(len(scores)))

    # Sort so that ties resolve to the threshold closest to the Bayes-optimal one.
    thresholds = np.array(
        sorted(
            np.arange(1, 20) / 20, key=lambda t: abs(t - 1 / (1 + false_negative_cost))
        )
    )
    predicted = calibration(scores) >= thresholds[:, None]
    costs = np.where(is_pii, false_negative_cost * ~predicted, predicted)
    best_indices = [
        costs[:, kinds == kind].sum(axis=1).argmin() for kind in range(len(PII_KINDS))
    ]
    return PiiModel(trees, calibration, thresholds[best_indices].tolist())


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Detect and redact PII, returning ``doc_id, redacted, spans`` for each document.

    ``spans`` holds ``kind, start, end, chance, is_base`` with code point offsets, sorted by start
    and then kind. All base spans are included, even if they overlap. Model predictions are added
    in descending order of probability, skipping any that overlap a selected span. ``redacted``
    replaces each span with a tag such as ``[EMAIL]``.

    Null or empty text has no spans. Long texts are not truncated. Duplicate ``doc_id`` values keep
    the text that sorts last, and null ids are dropped. Other columns are ignored, and empty input
    returns no rows.
    """
    return map_text_batches(
        documents(docs), partial(_detect_batch, model=model), FINDINGS_SCHEMA
    )


def _detect_batch(batch: pa.RecordBatch, model: PiiModel) -> Columns:
    lines_by_doc = pc.split_pattern(batch["text"], "\n")
    lines, rows = lines_by_doc.flatten(), lines_by_doc.value_parent_indices().to_numpy()
    starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    starts = starts[:-1] - starts[lines_by_doc.offsets.to_numpy()[rows]]
    match_indices = pc.indices_nonzero(
        pc.match_substring_regex(lines, PREFILTER_PATTERN)
    ).to_numpy()

    lines = lines.take(match_indices).to_pylist()
    candidates = [find_candidate_spans(line) for line in lines]
    feature_rows = (
        features(span, line) for line, spans in zip(lines, candidates) for span in spans
    )
    probs = model.chances(feature_rows)
    findings: list[list[tuple]] = [[] for _ in range(len(batch))]
    for row, start, line, spans in zip(
        rows[match_indices], starts[match_indices].tolist(), lines, candidates
    ):
        findings[row] += [
            (PII_KINDS[span.kind], start + span.start, start + span.end, prob, is_base)
            for span, prob, is_base in _select_spans(
                line, dict(zip(spans, probs)), model.thresholds
            )
        ]
    redacted = list(map(_redact, batch["text"].to_pylist(), findings))
    return {"doc_id": batch["doc_id"], "redacted": redacted, "spans": findings}


def _select_spans(
    line: str, probs: dict[Span, float], thresholds: list[float]
) -> list[tuple[Span, float, bool]]:
    base_spans = set(find_base_spans(line))
    selected, covered = [], bytearray(len(line))
    for span in sorted(probs, key=lambda span: (span not in base_spans, -probs[span])):
        start, kind, end = span
        if span in base_spans or (
            probs[span] >= thresholds[kind] and not any(covered[start:end])
        ):
            selected.append((span, probs[span], span in base_spans))
            covered[start:end] = b"\1" * (end - start)
    return sorted(selected)


def _redact(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
