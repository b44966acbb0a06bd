"""Test rule-based PII detection against reference regexes, and boosted trees on unseen examples.

All addresses and numbers in this file are synthetic test data.
"""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.odd_corpus import EDGE_CASE_TEXTS, generate_text, deterministic_settings
from tests.support import assert_rows_equal
from tillroll.llm.boosting import fit_trees, predict_log_odds
from tillroll.llm.pii import build_training_examples, detect_pii, fit_pii_model
from tillroll.llm.pii_candidates import PII_KINDS, find_base_spans
from tillroll.llm.pii_examples import generate_synthetic_examples
from tillroll.llm.queries import personal_data

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]
FRAGMENTS = [
    *"@.+- (a1é٣\n",
    "1.",
    "000255.",
    "256.",
    "a@b.c",
    "4242 4242",
    "4242",
    "+1 ",
    "555",
]


def reference_base_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in reversed(value) if c.isdigit()]
        passes_luhn = (
            sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits))
            % 10
            == 0
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and passes_luhn
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, m)
        for kind, pattern in enumerate(PATTERNS)
        for m in re.finditer(pattern, text)
    ]
    return sorted(
        (m.start(), kind, m.end())
        for kind, m in matches
        if is_valid(PII_KINDS[kind], m[0])
    )


@pytest.fixture(scope="module")
def model(odd_docs):
    return fit_pii_model(build_training_examples(odd_docs))


@settings(deterministic_settings, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert find_base_spans(text) == reference_base_spans(text)


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(1).integers(0, 100, (3000, 4))
    labels = (features[:, 0] > 30) ^ (features[:, 2] > 55)
    trees = fit_trees(features[:2000], labels[:2000], n_trees=15, depth=3)
    assert (
        np.mean((predict_log_odds(trees, features[2000:]) > 0) == labels[2000:]) > 0.99
    )


def test_redacts_nonstandard_formats_without_false_positives(corpus, model):
    redactions = {
        "😀\nwrite to jo [at] example [dot] org today": "😀\nwrite to [EMAIL] today",
        "é a.b@example.com, 192.0.2.1\n+1 (202) 555-0143.": "é [EMAIL], [IP]\n[PHONE].",
        "ring (202) 555-0143 or 2001:db8::8a2e:7334": "ring [PHONE] or [IP]",
        "mistyped as 4242 4242 4242 4241 twice": "mistyped as [CARD] twice",
        "phone: 2025550143 about order 2025550143": "phone: [PHONE] about order 2025550143",
    }
    non_pii_texts = [
        "on 2021-03-14 at 12:30:45",
        "isbn 978-3-161-48410-1",
        "1 250 000 people",
        "see it at example.com",
    ]
    result = detect_pii(corpus([*redactions, *non_pii_texts]), model)
    assert_rows_equal(
        result.drop("spans"), enumerate([*redactions.values(), *non_pii_texts])
    )


def test_model_improves_recall_over_base_rules_on_unseen_examples(corpus, model):
    texts, true_spans = zip(
        *generate_synthetic_examples(
            generate_text(5, 500, "south").split(), 1500, seed=1
        )
    )
    expected = {(i, *span) for i, spans in enumerate(true_spans) for span in spans}
    rows = detect_pii(corpus(texts), model).collect()
    detected = {
        (r.doc_id, s.start, PII_KINDS.index(s.kind), s.end): s.is_base
        for r in rows
        for s in r.spans
    }
    model_spans = {span for span, is_base in detected.items() if not is_base}
    assert detected.keys() - model_spans == {
        (i, *span)
        for i, text in enumerate(texts)
        for span in reference_base_spans(text)
    }
    assert (
        len(expected & detected.keys())
        > 0.92 * len(expected)
        > 2 * len(expected - model_spans)
    )
    assert len(expected & model_spans) > 0.95 * len(model_spans)


def test_long_repetitive_inputs_take_linear_time(corpus, model):
    texts = ["a" * 300_000 + "@", "1" * 300_000 + ".1.1.1", "1 " * 3000, "a@" * 50_000]
    result = detect_pii(corpus(texts), model).selectExpr(
        "exists(spans, span -> span.is_base)"
    )
    assert_rows_equal(result, [(False,)] * 4)


def test_handles_edge_case_documents(odd_docs, model):
    assert_rows_equal(
        detect_pii(odd_docs, model), [(*row, []) for row in EDGE_CASE_TEXTS.items()]
    )
    empty_df = odd_docs.limit(0)
    assert detect_pii(
        empty_df, fit_pii_model(build_training_examples(empty_df, n_examples=200))
    ).isEmpty()


def test_report_matches_reference_on_sample_corpus(spark, sample_dir, sample):
    rows_by_id = {row.doc_id: row for row in personal_data(spark, sample_dir).collect()}
    n_model_spans = 0
    for doc_id, text in sample("documents", "text").items():
        row, base_spans = rows_by_id.pop(doc_id), reference_base_spans(text)
        formatted_spans = [
            f"{PII_KINDS[kind]}:{start}:{end}" for start, kind, end in base_spans
        ]
        assert row[1:5] == tuple(
            sum(span[1] == kind for span in base_spans) for kind in range(4)
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        card_spans = {
            f"card:{m.start()}:{m.end()}" for m in re.finditer(r"\b[0-9]{16}\b", text)
        }
        assert set(row.spans.split(",")) - {""} == {*formatted_spans, *card_spans}
        n_model_spans += len(card_spans - set(formatted_spans))
    assert n_model_spans > 0 and not rows_by_id
