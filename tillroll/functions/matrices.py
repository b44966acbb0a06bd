"""NumPy kernels over one Arrow batch or matrix tile, for work too slow in Spark expressions.

Spark handles the partitioning and shuffling. This module is pickled by value with the tasks, so
executors need NumPy and PyArrow installed but not this library.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate per-multiplication speedup of a dense matrix product over a sparse one.
DENSE_SPEEDUP = 200
DENSE_CHUNK_ROWS = 4096


class Entries(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Entries":
        return Entries(self.rows[indices], self.columns[indices], self.values[indices])


def to_dense_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix, one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def to_sparse_entries(lists: pa.Array) -> Entries:
    """Convert an Arrow column of (column, values) lists to a sparse matrix, dropping nulls.

    Each list expands to ``len(values)`` matrix rows.
    """
    columns, values = lists.flatten().flatten()
    matrix = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
    struct_idx, value_idx = np.nonzero(~np.isnan(matrix))
    rows = (
        lists.value_parent_indices().to_numpy()[struct_idx] * matrix.shape[1]
        + value_idx
    )
    return Entries(rows, columns.to_numpy()[struct_idx], matrix[struct_idx, value_idx])


def column_products(left: Entries, right: Entries, width: int) -> np.ndarray:
    """Compute the dot product of every column of ``left`` with every column of ``right``."""
    totals = np.zeros((width, width))
    if _is_sparse(left, right, width):
        for flat_idx, left_values, right_values in _iter_entry_pairs(
            left, right, width
        ):
            np.add.at(totals.reshape(-1), flat_idx, left_values * right_values)
        return totals
    left, right = (
        side.take(side.rows.argsort(kind="stable")) for side in (left, right)
    )
    n_rows = left.rows[-1] + 1
    for start in range(0, n_rows, DENSE_CHUNK_ROWS):
        stop = min(start + DENSE_CHUNK_ROWS, n_rows)
        totals += _densify_rows(left, start, stop, width).T @ _densify_rows(
            right, start, stop, width
        )
    return totals


def _is_sparse(left: Entries, right: Entries, width: int) -> bool:
    n_rows = left.rows.max() + 1
    n_pairs = np.bincount(right.rows, minlength=n_rows)[left.rows].sum()
    return n_pairs * DENSE_SPEEDUP <= n_rows * width**2


def _iter_entry_pairs(
    left: Entries, right: Entries, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Join entries on row, yielding batches of (flat tile indices, left values, right values)."""
    sizes = np.bincount(right.rows, minlength=left.rows.max() + 1)
    left = left.take(sizes[left.rows].argsort(kind="stable"))
    right = right.take(right.rows.argsort(kind="stable"))
    n_matches = sizes[left.rows]
    match_starts = (sizes.cumsum() - sizes)[left.rows]
    for offset in range(n_matches[-1]):
        left_slice = slice(n_matches.searchsorted(offset, side="right"), None)
        right_idx = match_starts[left_slice] + offset
        flat_idx = left.columns[left_slice] * width + right.columns[right_idx]
        yield flat_idx, left.values[left_slice], right.values[right_idx]


def _densify_rows(
    sorted_entries: Entries, start: int, stop: int, width: int
) -> np.ndarray:
    chunk = sorted_entries.take(slice(*sorted_entries.rows.searchsorted([start, stop])))
    matrix = np.zeros((stop - start, width))
    matrix[chunk.rows - start, chunk.columns] = chunk.values
    return matrix


def column_agreements(left: Entries, right: Entries, width: int) -> np.ndarray:
    """For each column pair, count rows where both have a value and rows where the values match."""
    if _is_sparse(left, right, width):
        counts = np.zeros((width, width, 2))
        for flat_idx, left_values, right_values in _iter_entry_pairs(
            left, right, width
        ):
            np.add.at(
                counts.reshape(-1), 2 * flat_idx + (left_values == right_values), 1.0
            )
        return np.stack([counts[..., 0] + counts[..., 1], counts[..., 1]])
    _, value_ids = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    rows = np.concatenate([left.rows, right.rows])
    _, row_value_ids = np.unique(rows * len(value_ids) + value_ids, return_inverse=True)

    def count_overlaps(labels: np.ndarray) -> np.ndarray:
        indicators = [
            Entries(side_labels, side.columns, np.ones(len(side_labels)))
            for side, side_labels in zip(
                (left, right), np.split(labels, [len(left.rows)])
            )
        ]
        return column_products(*indicators, width)

    return np.stack([count_overlaps(rows), count_overlaps(row_value_ids)])


def count_common_values(entries: Entries, width: int) -> np.ndarray:
    """Count the distinct (row, value) pairs shared by each pair of columns.

    A cell may contain multiple values.
    """
    values, value_ids = np.unique(entries.values, return_inverse=True)
    packed_keys = np.sort(
        (entries.rows * len(values) + value_ids) * width + entries.columns
    )
    row_value_ids, columns = np.divmod(
        packed_keys[np.diff(packed_keys, prepend=-1) > 0], width
    )
    labels = (np.diff(row_value_ids, prepend=row_value_ids[0]) > 0).cumsum()
    indicators = Entries(labels, columns, np.ones(len(labels)))
    return column_products(indicators, indicators, width)


def top_n_mask(scores: np.ndarray, n: int, slack: float) -> np.ndarray:
    """Return a mask of positive scores within ``slack`` of the top ``n`` in their row or column."""
    cutoff_idx = -min(n, len(scores))
    row_threshold = np.sort(scores, axis=1)[:, [cutoff_idx]]
    column_threshold = np.sort(scores, axis=0)[[cutoff_idx], :]
    return (scores > 0) & (
        scores + slack >= np.minimum(row_threshold, column_threshold)
    )


def spanning_forest_mask(adjacency: np.ndarray) -> np.ndarray:
    """Return an edge mask that preserves the connected components of a bipartite graph.

    The mask keeps fewer than two edges per row of ``adjacency`` on average.
    """
    size = len(adjacency)
    row_root, previous = np.arange(size), None
    while not np.array_equal(row_root, previous):
        previous = row_root
        column_root = np.where(adjacency, row_root[:, None], size).min(axis=0)
        row_root = np.minimum(
            row_root, np.where(adjacency, column_root, size).min(axis=1)
        )
    mask = np.zeros_like(adjacency)
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    mask[rows, adjacency[rows].argmax(axis=1)] = True
    mask[column_root[columns], columns] = True
    return mask


def top_n_indices(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top ``n`` scores per row, in no particular order."""
    n = min(n, scores.shape[1])
    columns = np.argpartition(scores, -n, axis=1)[:, -n:]
    return np.repeat(np.arange(len(scores)), n), columns.ravel()


def random_hyperplane_hash(points: np.ndarray, seed: Sequence[int]) -> np.ndarray:
    """Hash each point to 64 sign bits, one per random hyperplane through the origin."""
    planes = np.random.default_rng(seed).normal(size=(points.shape[1], 64))
    return np.packbits(points @ planes > 0, axis=1).view(">i8")[:, 0].astype(np.int64)


def rolling_sums(series: np.ndarray, window_size: int) -> np.ndarray:
    """Sum every window of ``window_size`` consecutive columns in each row."""
    prefix_sums = np.pad(series.cumsum(axis=1), ((0, 0), (1, 0)))
    return prefix_sums[:, window_size:] - prefix_sums[:, :-window_size]


def smooth(series: np.ndarray, alphas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply simple exponential smoothing to each row, starting at its first positive value.

    Returns the final levels and the sums of squared one-step errors, with one row per alpha.
    """
    start_idx = (series > 0).argmax(axis=1)
    levels = np.tile(
        series[np.arange(len(series)), start_idx].astype(float), (len(alphas), 1)
    )
    squared_errors = np.zeros_like(levels)
    for step, values in enumerate(np.ascontiguousarray(series.T)):
        errors = (values - levels) * (step > start_idx)
        squared_errors += errors * errors
        levels += alphas[:, None] * errors
    return levels, squared_errors


def simulate_inventory(
    demand: np.ndarray, cover_days: int, lead_days: int, review_days: int
) -> dict[str, np.ndarray]:
    """Simulate an order-up-to policy with lost sales day by day, vectorised across rows."""
    stock, served, stock_days = np.zeros((3, len(demand)), np.int64)
    short_days, n_orders = np.zeros((2, len(demand)), np.int32)
    first_day, on_order = cover_days + lead_days, {}
    for day in range(cover_days, demand.shape[1] + 1):
        stock += on_order.pop(day, 0)
        if day >= first_day:
            sold = np.minimum(stock, demand[:, day - 1])
            short_days += sold < demand[:, day - 1]
            served += sold
            stock -= sold
            stock_days += stock
        if (day - cover_days) % review_days == 0:
            target = demand[:, day - cover_days : day].sum(axis=1)
            on_order[day + lead_days] = order = np.maximum(
                target - stock - sum(on_order.values()), 0
            )
            n_orders += order > 0
    eval_demand = demand[:, first_day - 1 :]
    return {
        "demand_units": eval_demand.sum(axis=1),
        "served_units": served,
        "short_days": short_days,
        "mean_stock": stock_days / eval_demand.shape[1],
        "n_orders": n_orders,
        "final_stock": stock,
    }
