"""Tests for generic operators against reference implementations on small edge-case inputs."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_rows_equal, to_sorted_rows
from tillroll.functions.matrices import (
    Entries,
    column_agreements,
    column_products,
    spanning_forest_mask,
)
from tillroll.operators.as_of import with_previous
from tillroll.operators.compare import diff_rows
from tillroll.operators.components import connected_components
from tillroll.operators.neighbours import nearest_neighbours
from tillroll.operators.numbering import COPIES_PER_TASK, replicate_rows
from tillroll.operators.range_gaps import top_missing_items
from tillroll.operators.ranking import rank_all, top_n
from tillroll.operators.runs import consecutive_runs

SCORES_SCHEMA = "shop string, score double"


def expected_ranks(rows: list[tuple]) -> list[tuple]:
    def outranks(score, other) -> bool:
        return score is not None and (other is None or score > other)

    return [
        (
            shop,
            score,
            1
            + sum(
                other_shop == shop and outranks(other_score, score)
                for other_shop, other_score in rows
            ),
        )
        for shop, score in rows
    ]


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(1)
    values = [None, 0.0, -1.0, -1.001, 0.001, 5.0, 5.001, 1e15, -1e15]
    return [(rng.choice(["N", "S", None]), rng.choice(values)) for _ in range(60)]


@pytest.mark.parametrize("n", [0, 1, 4, 5000])
def test_top_n_keeps_ties_and_ranks_nulls_last(frame, scores, n):
    actual = top_n(frame(SCORES_SCHEMA, scores), "score", n, "place", by=["shop"])
    assert_rows_equal(actual, [row for row in expected_ranks(scores) if row[2] <= n])


def test_rank_all_ranks_rows_globally(frame, scores):
    rows = [("N", score) for _, score in scores]
    assert_rows_equal(
        rank_all(frame(SCORES_SCHEMA, rows), "score", "place"), expected_ranks(rows)
    )


def test_finds_previous_event_across_partitions(frame, many_tasks):
    # The hot key spans most partitions, some of which contain only null events for it.
    rows = [("busy", at, at if at in (5, 6, 350) else None) for at in range(400)]
    rows += [(key, at, at) for key in ("a", "z") for at in range(3)]
    timeline = frame("key string, at int, event int", rows, many_tasks)

    def get_previous_event(key: str, at: int) -> int | None:
        return max(
            (e for k, t, e in rows if k == key and t < at and e is not None),
            default=None,
        )

    actual = with_previous(timeline, ["key"], ["at"], "event")
    assert_rows_equal(
        actual,
        [(key, at, event, get_previous_event(key, at)) for key, at, event in rows],
    )
    partition_sizes = actual.groupBy(spark_partition_id()).count().collect()
    assert max(n_rows for _, n_rows in partition_sizes) < 300


def test_diff_rows_counts_extra_duplicates_and_is_null_safe(frame):
    left = frame(SCORES_SCHEMA, [("N", 1.0)] * 3 + [(None, None), ("S", 2.0)])
    right = frame(SCORES_SCHEMA, [(None, None), ("N", 1.0), ("S", None)])
    assert_rows_equal(
        diff_rows(left, right),
        [
            ("N", 1.0, "left_only", 2),
            ("S", 2.0, "left_only", 1),
            ("S", None, "right_only", 1),
        ],
    )
    assert_rows_equal(diff_rows(left, left.orderBy("score")), [])


def test_diff_rows_raises_on_schema_mismatch(frame):
    with pytest.raises(ValueError, match="columns differ"):
        diff_rows(frame("units int", []), frame("units bigint", []))


def test_consecutive_runs_split_at_gaps(frame):
    days = frame("shop string, day int", [("N", 1), ("N", 4), ("N", 2), (None, 3)])
    runs = consecutive_runs(days, ["shop"], "day")
    assert_rows_equal(runs, [("N", 1, 2, 2), ("N", 4, 4, 1), (None, 3, 3, 1)])


def test_replicate_rows_assigns_sequential_indices(frame):
    counts = [1, COPIES_PER_TASK, COPIES_PER_TASK + 1, 5 * COPIES_PER_TASK]
    replicated = replicate_rows(frame("n int", zip(counts)), "n", "number")
    assert_rows_equal(replicated, [(n, i) for n in counts for i in range(n)])


def test_long_path_forms_one_connected_component(frame):
    path = random.Random(2).sample(range(24), 24)
    edges = [*zip(path, path[1:]), (50, 51), (51, 50), (60, 60)]
    roots = connected_components(frame("a int, b int", edges))
    assert_rows_equal(roots, [(node, 0) for node in range(1, 24)] + [(51, 50)])


def test_top_missing_items_matches_brute_force(frame):
    rng = random.Random(3)
    item_scores = {f"I{n}": rng.randint(1, 90) for n in range(150)}
    coverage = {"few": 0.02, "half": 0.5, "most": 0.98, "all": 1}
    carried = [
        (store, i)
        for store in coverage
        for i in item_scores
        if rng.random() < coverage[store]
    ]
    missing = [
        (store, i)
        for store in coverage
        for i in item_scores
        if (store, i) not in carried
    ]
    ranks = expected_ranks([(store, item_scores[item]) for store, item in missing])

    actual = top_missing_items(
        frame("store_id string, item_id string", carried),
        frame("item_id string, score int", item_scores.items()),
        "score",
        4,
    )

    expected = [(*pair, rank) for pair, (*_, rank) in zip(missing, ranks) if rank <= 4]
    assert_rows_equal(actual.select("store_id", "item_id", "gap_rank"), expected)


def test_nearest_neighbours_meet_target_recall_across_cells(frame):
    vectors = np.random.default_rng(4).normal(size=(900, 12))
    vectors[600:] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    points = frame(
        "id string, vector array<double>", zip(map(str, range(900)), vectors.tolist())
    )
    exact = vectors @ vectors.T
    np.fill_diagonal(exact, -np.inf)
    fifth_best = np.sort(exact)[:, -5]

    actual = to_sorted_rows(nearest_neighbours(points, 5, recall=0.9, cell_size=60))

    assert len({row[:2] for row in actual}) == len(actual) == 5 * 900
    assert np.allclose(
        [row[2] for row in actual], [exact[int(a), int(b)] for a, b, *_ in actual]
    )
    assert (
        np.mean([score >= fifth_best[int(a)] - 1e-9 for a, _, score, _ in actual])
        >= 0.85
    )


def test_duplicate_vectors_are_nearest_neighbours(frame):
    points = frame(
        "id string, vector array<double>", [(str(n), [0.6, 0.8]) for n in range(50)]
    )
    actual = nearest_neighbours(points, 2, cell_size=10).filter("id != neighbour_id")
    assert_rows_equal(
        actual.drop("neighbour_id"),
        [(str(n), 1.0, r) for n in range(50) for r in (1, 2)],
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=30)
@given(
    st.integers(0, 999), st.sampled_from([0.01, 0.9]), st.sampled_from([3, 40, 1500])
)
def test_sparse_and_dense_tiles_match_brute_force(seed, density, n_rows):
    rng = np.random.default_rng(seed)
    matrices = rng.integers(1, 5, (2, n_rows, 30)) * (
        rng.random((2, n_rows, 30)) < density
    )
    matrices[:, 0, 0] = 1
    entries = [
        Entries(*matrix.nonzero(), matrix[matrix > 0].astype(float))
        for matrix in matrices
    ]
    left = matrices[0][:, :, None]
    right = matrices[1][:, None, :]

    n_shared, n_equal = column_agreements(*entries, 30)

    assert np.array_equal(column_products(*entries, 30), (left * right).sum(axis=0))
    assert np.array_equal(n_shared, (left * right > 0).sum(axis=0))
    assert np.array_equal(n_equal, ((left == right) & (left > 0)).sum(axis=0))


@settings(deadline=None, database=None, derandomize=True)
@given(st.integers(0, 999), st.sampled_from([0, 0.05, 0.15, 1]))
def test_spanning_forest_preserves_connectivity(seed, density):
    def compute_reachability(edges: np.ndarray) -> np.ndarray:
        adjacency = np.block([[np.eye(12), edges], [edges.T, np.eye(12)]])
        return np.linalg.matrix_power(adjacency, 24) > 0

    edge_mask = np.random.default_rng(seed).random((12, 12)) < density
    forest_mask = spanning_forest_mask(edge_mask)
    assert forest_mask.sum() < 24
    assert np.array_equal(
        compute_reachability(forest_mask), compute_reachability(edge_mask)
    )
