"""Approximate nearest neighbours of unit vectors using random hyperplane hashing (LSH).

Vectors at a small angle lie on the same side of most hyperplanes, so sorting by hash tends to make
them adjacent (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).
Each ordering is split into cells, and only vectors in the same cell are compared. Every ordering
shuffles all vectors, whereas comparing them is a cheap matrix product. The cell size therefore
scales with the vector count, up to what fits in a task, so the number of orderings doesn't have to.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    posexplode,
    xxhash64,
)

from tillroll.functions.matrices import (
    to_dense_matrix,
    top_n_indices,
    random_hyperplane_hash,
)
from tillroll.operators.ranking import first_n
from tillroll.sources.scratch import checkpoint

ORDERINGS_PER_PASS = 8
CELLS_PER_ORDERING = 16
MAX_CELL_SIZE = 2**15
MAX_TASK_POINTS = 2 * MAX_CELL_SIZE
SCORES_PER_STEP = 2**22
SCORE_DECIMALS = 12


def nearest_neighbours(
    vectors: DataFrame, n: int, recall: float = 0.9, cell_size: int = 128, seed: int = 0
) -> DataFrame:
    """Find ``n`` approximate nearest neighbours for each ``id, vector`` row.

    Returns ``id, neighbour_id, score, neighbour_rank``, where ``score`` is the exact dot product.
    Orderings are added until the first half of them account for at least the fraction ``recall`` of
    the result. This is measured over all rows, and the full set of orderings misses fewer true
    neighbours than its first half. ``cell_size`` is the lower bound on the target cell size.
    """
    points = checkpoint(vectors)
    n_points = points.count()
    cell_size = max(
        cell_size, min(math.ceil(n_points / CELLS_PER_ORDERING), MAX_CELL_SIZE)
    )
    points_per_task = min(ORDERINGS_PER_PASS * cell_size, MAX_TASK_POINTS)
    n_tasks = max(math.ceil(ORDERINGS_PER_PASS * n_points / points_per_task), 1)
    neighbours, n_orderings = None, 0
    while True:
        orderings = range(n_orderings, n_orderings + ORDERINGS_PER_PASS)
        n_orderings = orderings.stop
        pairs = _search_cells(_ordered(points, orderings, seed, n_tasks), n, cell_size)
        candidates = (
            pairs
            if neighbours is None
            else pairs.union(neighbours.select(pairs.columns))
        )
        neighbours = checkpoint(_top_neighbours(candidates, n))
        in_first_half = 2 * col("ordering") < n_orderings
        n_rows, n_first_half = neighbours.agg(
            count("*"), count_if(in_first_half)
        ).first()
        if (
            n_rows == n_points * min(n, n_points - 1)
            and n_first_half >= recall * n_rows
        ):
            return neighbours.drop("ordering")


def _ordered(points: DataFrame, orderings: range, seed: int, n_tasks: int) -> DataFrame:
    """Return a hash-sorted copy of the points per ``ordering``, each with its own tie-breaking."""

    @arrow_udf("array<bigint>")
    def hash_vectors(vector: pa.Array) -> pa.Array:
        hashes = np.column_stack(
            [
                random_hyperplane_hash(to_dense_matrix(vector), (seed, n))
                for n in orderings
            ]
        )
        return pa.ListArray.from_arrays(
            range(0, hashes.size + 1, len(orderings)), hashes.ravel()
        )

    hashed = points.select(
        "*", posexplode(hash_vectors("vector")).alias("ordering", "sides")
    )
    hashed = hashed.withColumn("ordering", col("ordering") + orderings.start)
    order = ("ordering", "sides", xxhash64("ordering", "id"))
    return hashed.repartitionByRange(n_tasks, *order).sortWithinPartitions(*order)


def _search_cells(sorted_points: DataFrame, n: int, cell_size: int) -> DataFrame:
    """Return ``id, neighbour_id, score, ordering`` for each point's top ``n`` matches per cell."""

    def search_cell(cell: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = cell["id"].combine_chunks()
        vectors = to_dense_matrix(cell["vector"])
        # Select candidates in float32, which is twice as fast, then rescore at full precision.
        vectors_f32 = vectors.astype(np.float32)
        step = max(SCORES_PER_STEP // len(cell), 1)
        for start in range(0, len(cell), step):
            rows, columns = top_n_indices(
                vectors_f32[start : start + step] @ vectors_f32.T, n + 1
            )
            rows += start
            yield pa.record_batch(
                {
                    "id": ids.take(rows),
                    "neighbour_id": ids.take(columns),
                    "score": np.vecdot(vectors[rows], vectors[columns]),
                    "ordering": pa.repeat(cell["ordering"][0], len(rows)),
                }
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        points = pa.Table.from_batches(batches)
        _, starts = np.unique(points["ordering"], return_index=True)
        for start, stop in pairwise([*starts, len(points)]):
            n_cells = math.ceil((stop - start) / cell_size)
            for cell in np.array_split(np.arange(start, stop), n_cells):
                yield from search_cell(points.slice(cell[0], len(cell)))

    schema = "id string, neighbour_id string, score double, ordering int"
    return sorted_points.mapInArrow(search_partition, schema).filter(
        "id != neighbour_id"
    )


def _top_neighbours(candidates: DataFrame, n: int) -> DataFrame:
    """Deduplicate pairs and keep each point's top ``n``, breaking ties by earliest ``ordering``."""
    pairs = candidates.groupBy("id", "neighbour_id").agg(
        F.round(F.max("score"), SCORE_DECIMALS).alias("score"),
        F.min("ordering").alias("ordering"),
    )
    order = [desc("score"), "ordering", "neighbour_id"]
    return first_n(pairs, order, n, "neighbour_rank", by=["id"])
