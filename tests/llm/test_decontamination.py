"""Test the FM-index against a linear scan, and contamination against an n-gram lookup table."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.odd_corpus import (
    EDGE_CASE_TEXTS,
    SHARED_TEXT,
    generate_text,
    deterministic_settings,
)
from tests.support import assert_rows_equal
from tillroll.llm.decontamination import decontaminate, find_contamination
from tillroll.llm.fm_index import NO_SYMBOL, FmIndex, build_suffix_array
from tillroll.llm.queries import benchmark_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text: str) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower()))


def expected_rows(texts: dict[int, str], items, window: int) -> list[tuple]:
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text or "") if item_id is not None else ()
        for start in range(max(len(words) - window + 1, bool(words))):
            ids_by_ngram[words[start : start + window]].add(str(item_id))
    rows = []
    ngram_lengths = set(map(len, ids_by_ngram))
    for doc_id, text in texts.items():
        words = split_words(text)
        hits = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if ids := ids_by_ngram.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    matched_ids |= ids
        rows.append(
            (
                doc_id,
                len(words),
                len(hits),
                sorted(matched_ids),
                0 < len(hits) >= len(words) / 20,
            )
        )
    return rows


@deterministic_settings
@given(
    st.lists(st.integers(1, 4), max_size=200),
    st.lists(st.integers(1, 5), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(text, pattern):
    index = FmIndex(np.array(text), n_symbols=6, sample_rate=5)
    (first_row,), (n_rows,) = index.search(np.array([[NO_SYMBOL, *pattern]]))
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + n_rows))) == expected


def test_suffix_array_handles_symbols_too_wide_to_pack():
    text = [*random.Random(1).choices([1, 2**25, 2**25 + 1], k=60), 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(61), key=lambda start: text[start:]
    )


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 20, 1 << 20), (300, 200)]
)
def test_matches_are_exact_for_any_shard_and_block_size(
    corpus, frame, shard_bytes, block_bytes
):
    rng = random.Random(2)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "b", "é", "É", "c1"]) + rng.choice(" ,_\n")
            for _ in range(n_words)
        )

    texts = [make_text(rng.randint(0, 90))[:-1] for _ in range(60)]
    items = [(i % 17, make_text(rng.randint(3, 9))) for i in range(25)]
    report = find_contamination(
        corpus(texts), frame(BENCHMARK_SCHEMA, items), 5, 5, shard_bytes, block_bytes
    )
    assert_rows_equal(
        report.drop("spans"), expected_rows(dict(enumerate(texts)), items, 5)
    )


def test_drops_documents_at_five_percent_overlap_and_removes_spans_below_it(
    corpus, frame
):
    docs = corpus(
        [f"{generate_text(1, n_words)} Two, WORDS é" for n_words in (37, 38)]
        + ["two", "words"]
    )
    report = find_contamination(docs, frame(BENCHMARK_SCHEMA, [(1, "two words")]))
    assert_rows_equal(
        decontaminate(docs, report),
        [(1, f"{generate_text(1, 38)}  é"), (2, "two"), (3, "words")],
    )


def test_items_sharing_a_template_are_not_repeated_per_window(corpus, frame):
    template = generate_text(5, 212)
    benchmark = frame(BENCHMARK_SCHEMA, [(i, f"{template} q{i}") for i in range(1000)])
    report = find_contamination(corpus([f"{template} q7"] * 600 + ["clean"]), benchmark)
    assert_rows_equal(
        report.selectExpr("n_hit", "size(items)"), [(213, 1000)] * 600 + [(0, 0)]
    )


def test_handles_edge_case_documents_and_benchmark_items(odd_docs, frame):
    items = [
        (10, SHARED_TEXT),
        (10, SHARED_TEXT),
        (9, SHARED_TEXT[:150]),
        (8, None),
        (7, "?!"),
        (None, "the"),
        (6, "12"),
    ]
    benchmark = frame(BENCHMARK_SCHEMA, items).selectExpr("*", "1 as doc_id")
    assert_rows_equal(
        find_contamination(odd_docs, benchmark).drop("spans"),
        expected_rows(EDGE_CASE_TEXTS, items, 13),
    )
    assert_rows_equal(
        find_contamination(odd_docs, benchmark.limit(0)).drop("spans"),
        expected_rows(EDGE_CASE_TEXTS, [], 13),
    )
    assert find_contamination(odd_docs.limit(0), benchmark).isEmpty()


def test_report_matches_reference_on_sample_corpus(spark, sample_dir, sample):
    rows = expected_rows(
        sample("documents", "text"), sample("benchmark", "text").items(), 13
    )
    expected = [
        (
            *counts,
            len(items),
            hashlib.sha256(",".join(items).encode()).hexdigest(),
            contaminated,
        )
        for *counts, items, contaminated in rows
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_contamination(spark, sample_dir), expected)
