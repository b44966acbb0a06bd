"""Test code lengths against a reference PPM coder, and language ID on held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.odd_corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    deterministic_settings,
)
from tests.support import assert_rows_equal
from tillroll.llm.batches import flatten_bytes
from tillroll.llm.language_id import fit_language_model, identify_languages
from tillroll.llm.ppm import ContextTree, extract_ngrams
from tillroll.llm.queries import language_id


def build_ngrams(texts: list[bytes], order: int) -> np.ndarray:
    return extract_ngrams(*flatten_bytes(pa.array(texts, pa.binary())), order)


def build_context_tree(texts: list[bytes], order: int) -> ContextTree:
    return ContextTree(
        *np.unique(build_ngrams(texts, order), return_counts=True), order
    )


def reference_code_length(training: list[bytes], text: bytes, order: int) -> float:
    training, text, bits = (
        [b"\xff" * order + t for t in training],
        b"\xff" * order + text,
        0.0,
    )
    for pos in range(order, len(text)):
        excluded = set()
        for length in range(order, -1, -1):
            context = text[pos - length : pos]
            counts = Counter(
                t[i]
                for t in training
                for i in range(order, len(t))
                if t[i - length : i] == context
            )
            if counts:
                total = sum(
                    n for byte, n in counts.items() if byte not in excluded
                ) + len(counts)
                bits -= math.log2((counts[text[pos]] or len(counts)) / total)
            if text[pos] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(corpus, labels):
    languages = [*SYLLABLES] * 5
    texts = [
        generate_text(seed, 80, language) for seed, language in enumerate(languages)
    ]
    return fit_language_model(
        corpus([*texts, "unlabelled", None]),
        labels([*languages, None, "north"], "string"),
    )


@deterministic_settings
@given(
    st.lists(st.text("abc", max_size=30)),
    st.text("abcé\0", max_size=20),
    st.integers(0, 6),
)
def test_code_lengths_match_reference_coder(training, text, order):
    training, text = [t.encode() for t in training], text.encode()
    bits = (
        build_context_tree(training, order)
        .code_lengths(build_ngrams([text], order))
        .sum()
    )
    assert bits == pytest.approx(reference_code_length(training, text, order))


@pytest.mark.parametrize("context", [b"abr", b"xbr", b"xyz", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(context):
    bits = build_context_tree([b"abracadabra", b"brim"], 3).code_lengths(
        int.from_bytes(context) << 8 | np.arange(256)
    )
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_prediction_uses_full_text_and_ignores_case_and_punctuation(corpus, model):
    texts = [
        generate_text(50, 300, "east") + " " + generate_text(51, 3000, "south"),
        generate_text(52, 6, "east").upper(),
        generate_text(53, 6, "north").replace(" ", "### 123 "),
    ]
    result = identify_languages(corpus(texts), model).filter("score between 0.99 and 1")
    assert_rows_equal(
        result.select("doc_id", "lang_pred"), enumerate(["south", "east", "north"])
    )


def test_ties_are_broken_alphabetically(corpus, labels):
    tied_model = fit_language_model(
        corpus(["same text"] * 2), labels(["b", "a"], "string")
    )
    assert_rows_equal(
        identify_languages(corpus(["text"]), tied_model).drop("bits"), [(0, "a", 0.5)]
    )


def test_handles_edge_case_documents(odd_docs, labels, model):
    rows_by_id = {
        row.doc_id: row for row in identify_languages(odd_docs, model).collect()
    }
    assert rows_by_id.keys() == EDGE_CASE_TEXTS.keys()
    assert {
        i for i, row in rows_by_id.items() if (row.lang_pred, row.score) == ("und", 0)
    } == {1, 2, 3}
    assert rows_by_id[2**63 - 1].lang_pred == "north"
    assert identify_languages(odd_docs.limit(0), model).isEmpty()
    untrained_result = identify_languages(
        odd_docs, fit_language_model(odd_docs, labels([None], "string"))
    )
    assert_rows_equal(untrained_result.select("lang_pred").distinct(), [("und",)])


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir, sample):
    rows = language_id(spark, sample_dir).collect()
    languages = sample("documents", "lang")
    assert {r.doc_id: r.held_out for r in rows} == {
        i: zlib.crc32(b"%d" % i) % 5 == 0 for i in languages
    }
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
