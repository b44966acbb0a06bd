"""Test token IDs against the reference tokenizer, and check packing bounds and round trips."""

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.odd_corpus import EDGE_CASE_TEXTS, generate_text, deterministic_settings
from tests.support import assert_rows_equal
from tillroll.llm import tokens
from tillroll.llm.bins import best_fit_decreasing, improve_packing, pack_bins
from tillroll.llm.packing import pack_documents, build_training_sequences
from tillroll.llm.queries import TOKENIZER_FILE, sequence_packing

END_ID = 2
FRAGMENTS = [
    *" \n\t\r.,'<|1aZé×ß\x85\xa0 　中😀\0",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return tokens.Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


def expected_pieces(texts: dict[int, str], max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    pieces = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID], "<u4"
        )
        for piece_index, end in enumerate(range(len(ids), 0, -max_tokens)[::-1]):
            start = max(end - max_tokens, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def get_sequence_lengths(pieces: pa.Table) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in (
        pieces.sort_by("offset").select(["sequence_id", "offset", "length"]).to_pylist()
    ):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


@deterministic_settings
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 50)
    encoder, tokenizer = encoders
    for text in (generate_text(seed, 40) for seed in range(6)):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("bins", "capacity"),
    [
        pytest.param([[6], [3], [1]], 10, id="moves"),
        pytest.param([[5, 4], [3, 3, 3], [2]], 10, id="one for one"),
        pytest.param([[51, 30], [26, 23, 23, 23], [24]], 100, id="two for one"),
    ],
)
def test_moves_and_swaps_eliminate_a_bin(bins, capacity):
    sizes = [size for items in bins for size in items]
    indices = iter(range(len(sizes)))
    improved = improve_packing(
        [[next(indices) for _ in items] for items in bins], sizes, capacity
    )
    bin_loads = [sum(sizes[item] for item in items) for items in improved]
    assert bin_loads == [capacity] * (sum(sizes) // capacity)


def test_local_search_closes_a_third_of_best_fit_gap_on_hard_instance():
    sizes = random.Random(1).choices(range(200, 500), k=1500)
    n_best_fit = len(best_fit_decreasing(sizes, 1024))
    assert (
        n_best_fit - len(pack_bins(sizes, 1024)) > (n_best_fit - sum(sizes) / 1024) / 3
    )


@deterministic_settings
@given(st.lists(st.integers(1, 30), max_size=25))
def test_local_search_stops_at_lower_bound_or_local_optimum(sizes):
    bins = pack_bins(sizes, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    bins = [[sizes[item] for item in items] for items in bins]
    assert all(0 < sum(items) <= 30 for items in bins)
    if len(bins) > -(-sum(sizes) // 30):
        for target, source in permutations(
            [items for items in bins if sum(items) < 30], 2
        ):
            for n_removed, n_added in ((0, 1), (1, 1), (1, 2), (2, 1)):
                load_deltas = {
                    sum(b) - sum(a)
                    for a in combinations(target, n_removed)
                    for b in combinations(source, n_added)
                }
                assert not any(
                    max(sum(source), sum(target)) < sum(target) + delta <= 30
                    for delta in load_deltas
                )


def test_edge_case_documents_round_trip_across_shards(odd_docs):
    def pack_to_arrow(docs) -> pa.Table:
        return pack_documents(
            docs, get_tokenizer_path(), END_ID, 64, shard_bytes=50_000
        ).toArrow()

    pieces = pack_to_arrow(odd_docs)
    assert_rows_equal(pieces.select(range(5)), expected_pieces(EDGE_CASE_TEXTS, 64))
    assert max(get_sequence_lengths(pieces)) == 64
    assert_rows_equal(pack_to_arrow(odd_docs.repartition(2)), pieces)
    assert len(pack_to_arrow(odd_docs.limit(0))) == 0


def test_splits_only_documents_over_token_limit(corpus):
    pieces = pack_documents(
        corpus([" a" * n for n in (7, 8, 15)]), get_tokenizer_path(), END_ID, 8
    )
    assert_rows_equal(
        pieces.select("doc_id", "start", "length"),
        [(0, 0, 8), (1, 0, 1), (1, 1, 8), (2, 0, 8), (2, 8, 8)],
    )


def test_sequences_concatenate_arbitrary_bytes_in_offset_order(frame):
    def to_bytes(*token_ids: int) -> bytes:
        return np.array(token_ids, "<u4").tobytes()

    pieces = frame(
        "sequence_id long, offset long, doc_id long, ids binary",
        [
            (7, 2, 1, to_bytes(0xC3, 2)),
            (7, 0, 9, to_bytes(0xFFFE, 2)),
            (8, 0, 4, to_bytes(2)),
        ],
    )
    assert_rows_equal(
        build_training_sequences(pieces),
        [(7, to_bytes(0xFFFE, 2, 0xC3, 2), [9, 1], [0, 2]), (8, to_bytes(2), [4], [0])],
    )
    assert build_training_sequences(pieces.limit(0)).isEmpty()


def test_packing_efficiency_on_sample_corpus(spark, sample_dir, sample):
    pieces = sequence_packing(spark, sample_dir).toArrow()
    expected = expected_pieces(sample("documents", "text"), 1024)
    assert_rows_equal(
        pieces.select(range(5)), [(*piece, zlib.crc32(ids)) for *piece, ids in expected]
    )
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 1024 and np.mean(lengths) > 0.99 * 1024
