"""Tests for SimHash clustering against a brute-force all-pairs fingerprint comparison."""

import random
import re
from itertools import combinations_with_replacement

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.odd_corpus import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal
from tillroll.llm import simhash
from tillroll.llm.queries import simhash_dedup
from tillroll.llm.simhash import (
    build_chain_keys,
    cluster_fingerprints,
    cluster_near_duplicates,
    find_viable_chains,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    ids = np.array(list(fingerprints))
    bits = np.array(list(fingerprints.values()), np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    while (
        ids != (min_neighbor_ids := np.where(adjacency, ids, ids.max()).min(axis=1))
    ).any():
        ids = min_neighbor_ids
    return dict(zip(fingerprints, ids.tolist()))


@pytest.mark.parametrize("max_distance", range(8))
@pytest.mark.parametrize("n_fingerprints", [10, 10**5, 10**7, 10**11])
def test_blocking_keys_and_chain_filter_have_no_false_negatives(
    max_distance, n_fingerprints
):
    segment_combos = combinations_with_replacement(range(8), max_distance)
    differences = [
        sum(1 << 8 * segment + i for i, segment in enumerate(s)) for s in segment_combos
    ]
    differences = np.array(differences, np.uint64)
    matched = set()
    for first_segment, mask in build_chain_keys(max_distance, n_fingerprints):
        viable = find_viable_chains(
            differences >> 8 * first_segment
            | differences << (64 - 8 * first_segment) % 64,
            max_distance,
        )
        matched |= set(viable[differences[viable].view(np.int64) & mask == 0])
    assert len(matched) == len(differences)


def test_chain_filter_prunes_random_collisions_and_key_width_grows_with_corpus_size():
    random_differences = (
        np.random.default_rng(1).integers(0, 2**56, 10**5, np.uint64) << 8
    )
    assert len(find_viable_chains(random_differences, 4)) == 0
    key_widths = [
        (build_chain_keys(4, n)[0][1] % 2**64).bit_count()
        for n in (10, 10**5, 10**7, 10**11)
    ]
    assert key_widths == [8, 16, 24, 32]


@pytest.mark.parametrize(("max_distance", "tile_size"), [(4, 512), (4, 7), (2, 20)])
def test_clustering_is_transitive_across_tiles(frame, max_distance, tile_size):
    rng = random.Random(tile_size)
    bits = [rng.getrandbits(64) for _ in range(5)]
    while len(bits) < 400:
        bits.append(
            rng.choice(bits)
            ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6)))
        )
    fingerprints = dict(zip(rng.sample(range(400), 400), bits))
    df = frame("doc_id long, fingerprint long", zip(fingerprints, map(signed, bits)))
    actual = cluster_fingerprints(df, max_distance, tile_size).drop("fingerprint")
    assert_rows_equal(actual, reference_components(fingerprints, max_distance).items())


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(frame, monkeypatch):
    row_counts = []
    original_map_groups = simhash.map_groups

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(simhash, "map_groups", map_groups_spy)
    fingerprints = [
        sum((i >> bit & 1) << 5 * bit for bit in range(12)) for i in range(4096)
    ]
    df = frame("doc_id long, fingerprint long", enumerate(fingerprints))
    assert_rows_equal(
        cluster_fingerprints(df, 4, 64).select("component_id").distinct(), [(0,)]
    )
    assert row_counts == [8 * 4096, 0]


def test_handles_edge_case_documents(odd_docs):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    components = reference_components(fingerprints, 4)
    assert (components[2], components[3], components[4]) == (1, 1, -(2**63))
    assert_rows_equal(
        cluster_near_duplicates(odd_docs),
        [(i, signed(fingerprints[i]), components[i]) for i in fingerprints],
    )
    assert cluster_near_duplicates(odd_docs.limit(0)).isEmpty()


def test_report_matches_reference_on_sample_corpus(spark, sample_dir, sample):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in sample("documents", "text").items()
    }
    expected = [
        (i, f"{fingerprints[i]:016x}", component)
        for i, component in reference_components(fingerprints, 4).items()
    ]
    assert_rows_equal(simhash_dedup(spark, sample_dir), expected)
