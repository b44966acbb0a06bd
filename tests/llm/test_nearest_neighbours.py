"""Test one-bit quantisation error bounds, and nearest neighbours against brute-force search."""

import math

import numpy as np
import pytest

from tests.support import assert_rows_equal, to_sorted_rows
from tillroll.llm.nearest_neighbours import (
    DistanceEstimator,
    build_index,
    find_nearest_neighbours,
    quantise,
)
from tillroll.llm.queries import find_embedding_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours, vectors: np.ndarray, query_ids: range) -> float:
    """Validate ranks and scores, then return recall@10."""
    rows, n_hits = to_sorted_rows(neighbours), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    for i, query_id in enumerate(query_ids):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, _, ids, scores = zip(*rows[10 * i : 10 * i + 10])
        assert np.allclose(scores, distances[list(ids)], rtol=1e-12)
        assert list(zip(scores, ids)) == sorted(zip(scores, ids))
        n_hits += len(set(ids) & set(distances.argsort(kind="stable")[:10]))
    return n_hits / len(rows)


def test_estimates_are_unbiased_and_bounds_prune_most_vectors():
    query, *candidates = np.random.default_rng(1).normal(size=(20_001, 128))
    estimates, deviations = DistanceEstimator(*quantise(np.array(candidates)))(query)
    exact = np.square(candidates - query).sum(axis=1)
    errors = (estimates - exact) / deviations
    assert abs(errors.mean()) < 0.03 and np.mean(errors > 2.5) < 0.01
    assert np.mean(estimates - 2.5 * deviations <= np.sort(exact)[9]) < 0.1


@pytest.mark.parametrize(("n_dimensions", "tile_values"), [(64, 1 << 20), (13, 700)])
def test_recall_on_clustered_vectors_across_tiles(frame, n_dimensions, tile_values):
    rng = np.random.default_rng(n_dimensions)
    vectors = (
        50
        + rng.normal(0, 3, (6, n_dimensions)).repeat(250, axis=0)
        + rng.normal(size=(1500, n_dimensions))
    )
    vectors[::3] = vectors[0]
    df = frame(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    neighbours = find_nearest_neighbours(
        build_index(df), df.filter("vec_id % 20 = 0"), tile_values=tile_values
    )
    assert compute_recall(neighbours, vectors, range(0, 1500, 20)) >= 0.98


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(frame):
    valid_rows = [
        (0, [1, 1]),
        (3, [1, 2]),
        (2, [2, 1]),
        (2, [2, 1]),
        (1, [-9, 9]),
        (1, [4, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 1, 1],
    ]
    df = frame(
        VECTORS_SCHEMA, [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1, 1])]
    )
    df = df.selectExpr("*", "'extra' as code", "'extra' as shard", "'extra' as score")
    neighbours = find_nearest_neighbours(
        build_index(df), df.filter("vec_id not in (1, 2, 3)")
    )
    assert_rows_equal(neighbours, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, 5.0)])


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_empty_or_single_vector_input(frame, vectors):
    df = frame(VECTORS_SCHEMA, vectors)
    assert find_nearest_neighbours(build_index(df), df).isEmpty()


def test_recall_on_sample_embeddings(spark, sample_dir, sample):
    vectors = np.array(
        [vector for _, vector in sorted(sample("embeddings", "embedding").items())]
    )
    neighbours = find_embedding_neighbours(spark, sample_dir)
    assert compute_recall(neighbours, vectors, range(0, len(vectors), 100)) >= 0.95
