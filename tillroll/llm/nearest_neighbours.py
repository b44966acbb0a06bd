"""Approximate nearest neighbour search using random rotation and 1-bit quantisation.

Implements Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error
Bound" (2024). Each vector is encoded as the sign bits of its rotated residual from the centroid,
plus two correction factors. These give an unbiased inner product estimate and an error bound.
Exact distances are computed only for candidates that the bound cannot prune.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    explode,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
)

from tillroll.llm.batches import ddl_to_arrow_schema, unflatten_bytes, flatten_bytes
from tillroll.llm.corpus import deduplicate_by_key
from tillroll.operators.ranking import first_n
from tillroll.session import get_shuffle_partitions

CODES_SCHEMA = "code binary, radius double, alignment double"
MATCHES_SCHEMA = "query_id long, vec_id long, score double"
# Lookup table from each code byte value to the signs of the eight dimensions it encodes.
BYTE_SIGNS = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0) - 1


class Rotation(NamedTuple):
    centre: np.ndarray
    matrix: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Centre and rotate the vectors, rounding the dimension up to a multiple of eight."""
        return (vectors - self.centre) @ self.matrix


class QuantisedIndex(NamedTuple):
    """A RaBitQ index. ``codes`` has one row per vector; write it out to reuse across searches."""

    rotation: Rotation
    codes: DataFrame
    n_vectors: int


def build_index(vectors: DataFrame, seed: int = 0) -> QuantisedIndex:
    """Build a quantised index from the valid ``vec_id, embedding`` rows.

    A row is dropped if its id is null, or if its vector is null, all zeros, not of the most common
    dimension, or has a null or non-finite component. Duplicate ids keep the vector that sorts last.
    Other columns are ignored, and empty input produces an empty index.
    """
    vectors = _filter_valid_vectors(vectors)
    size_counts = vectors.groupBy(size("embedding").alias("size")).count()
    n_dimensions, n_vectors = size_counts.orderBy(desc("count"), "size").first() or (
        1,
        0,
    )
    vectors = vectors.filter(size("embedding") == n_dimensions)

    means = dict(
        vectors.select(posexplode("embedding")).groupBy("pos").avg("col").collect()
    )
    centroid = np.array(
        [means.get(dimension, 0.0) for dimension in range(n_dimensions)]
    )
    n_bits = -(-n_dimensions // 8) * 8
    orthogonal, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(n_bits, n_bits))
    )
    schema = f"{vectors.schema.toDDL()}, {CODES_SCHEMA}"
    rotation = Rotation(centroid, orthogonal[:n_dimensions])
    arrow_schema = ddl_to_arrow_schema(schema)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, *corrections = quantise(rotation(_to_matrix(batch["embedding"])))
            codes = unflatten_bytes(codes, np.arange(len(codes) + 1) * codes.shape[1])
            yield pa.record_batch([*batch.columns, codes, *corrections], arrow_schema)

    return QuantisedIndex(rotation, vectors.mapInArrow(encode, schema), n_vectors)


def find_nearest_neighbours(
    index: QuantisedIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 2.5,
    tile_values: int = 1 << 20,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``vec_id, embedding`` query.

    Returns ``query_id, rank, vec_id, score``, where ``score`` is the exact Euclidean distance and
    ties are broken by the smaller id. A query never matches its own id, and queries that
    ``build_index`` would drop return no rows. ``confidence`` is the width of the error bound in
    standard deviations; higher values improve recall at the cost of run time.

    Queries are split into blocks and the index into shards, each of about ``tile_values`` vector
    components. Every block-shard pair is searched as a separate tile.
    """
    n_dimensions = len(index.rotation.centre)
    queries = _filter_valid_vectors(queries).filter(size("embedding") == n_dimensions)
    n_shards = index.n_vectors * n_dimensions // tile_values + 1
    n_blocks = queries.count() * n_dimensions // tile_values + 1
    shards = _group_by_tile(index.codes, "shard", n_shards, "block", n_blocks)
    blocks = _group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    rotation = index.rotation
    arrow_schema = ddl_to_arrow_schema(MATCHES_SCHEMA)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = (
            _search_tile(shard, block, rotation, k, confidence)
            if shard and block
            else []
        )
        batches = [pa.record_batch(columns, arrow_schema) for columns in results]
        return pa.Table.from_batches(batches, arrow_schema).combine_chunks()

    matches = shards.cogroup(blocks).applyInArrow(search, MATCHES_SCHEMA)
    top_k = first_n(matches, ["score", "vec_id"], k, "rank", by=["query_id"])
    return top_k.select("query_id", "rank", "vec_id", "score")


def quantise(residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each rotated residual's packed sign bits, L2 norm and cosine with its sign vector."""
    radius = np.linalg.norm(residuals, axis=1)
    projection = np.abs(residuals).sum(axis=1) / np.sqrt(residuals.shape[1])
    alignment = np.divide(
        projection, radius, out=np.ones(len(radius)), where=radius > 0
    )
    return np.packbits(residuals > 0, axis=1), radius, np.minimum(alignment, 1)


class DistanceEstimator:
    """Estimates the squared distances from a query to quantised vectors."""

    def __init__(self, codes: np.ndarray, radius: np.ndarray, alignment: np.ndarray):
        n_bits = 8 * codes.shape[1]
        self._code_bytes = np.ascontiguousarray(codes.T)
        self._squared_radius = radius**2
        self._scale = 2 * radius / (alignment * np.sqrt(n_bits))
        self._spread = 2 * radius * np.sqrt((alignment**-2 - 1) / (n_bits - 1))

    def __call__(self, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return estimates and standard deviation bounds for a query's rotated residual."""
        lookup_tables = offset.reshape(-1, 8) @ BYTE_SIGNS
        dot_products = sum(map(np.take, lookup_tables, self._code_bytes))
        norm = np.linalg.norm(offset)
        return (
            self._squared_radius + norm**2 - self._scale * dot_products,
            self._spread * norm,
        )


def _search_tile(
    shard: pa.Table, block: pa.Table, rotation: Rotation, k: int, confidence: float
) -> Iterator[list[np.ndarray]]:
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"].combine_chunks())
    codes = flatten_bytes(shard["code"].combine_chunks())[0].reshape(len(ids), -1)
    estimator = DistanceEstimator(
        codes, shard["radius"].to_numpy(), shard["alignment"].to_numpy()
    )
    queries = _to_matrix(block["embedding"].combine_chunks())
    for query_id, query, residual in zip(
        block["vec_id"].to_numpy(), queries, rotation(queries)
    ):
        estimates, std_devs = estimator(residual)
        rows = (ids != query_id).nonzero()[0]
        if len(rows) > 4 * k:
            # Prune vectors whose lower bound exceeds the shortlist's k-th smallest exact distance.
            shortlist = rows[estimates[rows].argpartition(4 * k)[: 4 * k]]
            threshold = (
                np.sort(_euclidean_distances(vectors[shortlist], query))[k - 1] ** 2
            )
            tolerance = 1e-9 * (threshold + residual @ residual)
            is_candidate = estimates - confidence * std_devs <= threshold + tolerance
            is_candidate[shortlist] = True
            rows = rows[is_candidate[rows]]
        distances = _euclidean_distances(vectors[rows], query)
        top_k = np.lexsort([ids[rows], distances])[:k]
        yield [np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k]]


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    # Spark sorts NaN above infinity and null below all other values.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = get(sort_array("embedding"), 0).isNotNull()
    valid_df = df.filter(has_no_nulls & (max_abs > 0) & (max_abs < float("inf")))
    return deduplicate_by_key(valid_df, "vec_id", greatest="embedding")


def _group_by_tile(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> GroupedData:
    """Hash rows into buckets, replicate them across the other side's buckets and group by tile."""
    bucketed = df.withColumn(bucket_col, pmod(F.hash("vec_id"), n_buckets))
    replicated = bucketed.withColumn(
        replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    # Repartition explicitly so AQE doesn't coalesce these small but compute-heavy partitions.
    partitioned = replicated.repartition(
        get_shuffle_partitions(df.sparkSession), "shard", "block"
    )
    return partitioned.groupBy("shard", "block")
