"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.odd_corpus import EDGE_CASE_TEXTS, deterministic_settings
from tests.support import assert_rows_equal
from tillroll.llm.anchors import find_anchor_runs
from tillroll.llm.batches import flatten_bytes, concat_ranges
from tillroll.llm.queries import substring_dedup
from tillroll.llm.substring_dedup import remove_repeated_substrings
from tillroll.llm.suffix_array import build_lyndon_groups, build_suffix_arrays

FRAGMENTS = [b"a", b"ab", b"b", b"\0", b"\xff"]
repetitive_bytes = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map(b"".join)


def expected_rows(texts: dict[int, str], window: int) -> list[tuple]:
    rows, seen = [], set()
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return rows


@deterministic_settings
@given(st.lists(repetitive_bytes, min_size=1, max_size=6))
def test_suffix_arrays_match_naive_sort_per_text(texts):
    data, offsets = flatten_bytes(pa.array(texts))
    expected = [
        offset + start
        for offset, text in zip(offsets, texts)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


@deterministic_settings
@given(repetitive_bytes)
def test_groups_match_sorted_lyndon_prefixes(text):
    symbols = [byte + 1 for byte in text] + [0]
    groups, previous_smaller = build_lyndon_groups(
        np.array(symbols), np.array([0, len(symbols)])
    )
    prefixes = []
    for i in range(len(text)):
        smaller_suffixes = [j for j in range(len(symbols)) if symbols[j:] < symbols[i:]]
        assert previous_smaller[i] == max(
            (j for j in smaller_suffixes if j < i), default=-1
        )
        prefixes.append(symbols[i : min(j for j in smaller_suffixes if j > i)])
    assert groups[:-1].tolist() == [
        1 + sorted(prefixes).index(prefix) for prefix in prefixes
    ]


def test_anchor_selection_is_shift_invariant():
    passage = random.Random(1).randbytes(70_000)
    data, offsets = flatten_bytes(pa.array([passage, b"shifted" + passage]))
    starts, n_windows, anchors = find_anchor_runs(data, offsets, 100, 47)
    anchor_offsets = anchors.repeat(n_windows) - concat_ranges(starts, n_windows)
    assert np.array_equal(anchor_offsets[:69_901], anchor_offsets[-69_901:])
    assert 0 <= anchor_offsets.min() and anchor_offsets.max() < 47
    assert len(starts) < len(data) / 25


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(3, 50), (24, 100), (100, 300), (100, 8192)]
)
def test_deduplication_is_exact_regardless_of_shard_size(corpus, window, shard_bytes):
    rng = random.Random(window)
    parts = [
        "".join(rng.choices("abcé", k=rng.randint(1, 2 * window))) for _ in range(12)
    ]
    parts += ["x" * (window + 5), "xy" * window, *"abcdefgh"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(150)]
    actual = remove_repeated_substrings(corpus(texts), window, shard_bytes)
    assert_rows_equal(actual, expected_rows(dict(enumerate(texts)), window))


def test_ignores_matches_spanning_documents_or_shorter_than_window(corpus):
    actual = remove_repeated_substrings(
        corpus(["abcde", "fghij", "cdefgh", "-abcde-bcde"]), 5
    )
    assert_rows_equal(
        actual.select("doc_id", "kept"),
        enumerate([b"abcde", b"fghij", b"cdefgh", b"--bcde"]),
    )


def test_long_single_byte_run_keeps_only_first_byte(corpus):
    actual = remove_repeated_substrings(corpus(["a" * 400_000]))
    assert_rows_equal(actual, [(0, 400_000, [{"start": 1, "end": 400_000}], b"a")])


def test_handles_edge_case_documents(odd_docs):
    assert_rows_equal(
        remove_repeated_substrings(odd_docs), expected_rows(EDGE_CASE_TEXTS, 100)
    )
    assert remove_repeated_substrings(odd_docs.limit(0)).isEmpty()


def test_report_matches_reference_on_sample_corpus(spark, sample_dir, sample):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in expected_rows(
            sample("documents", "text"), 100
        )
    ]
    assert_rows_equal(substring_dedup(spark, sample_dir), expected)
