"""Cluster near-duplicate documents by SimHash, using pigeonring filtering for similarity search.

A fingerprint is a ring of eight one-byte segments. If two differ in at most ``d`` bits, there is a
segment from which every chain of ``n`` consecutive segments differs in at most ``n * d / 8`` bits
(Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).

The principle is applied twice. The thresholds force some segments of a chain to match exactly, and
those form the bucket keys. Within a bucket, a candidate pair is pruned as soon as its chain exceeds
a threshold, so the full Hamming distance is computed only for the remaining pairs.

An oversized bucket usually consists mostly of one cluster. It is split into sub-buckets that are
searched independently, which connects that cluster. Only the members outside the largest component
are then compared with the rest of the bucket.
"""

from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    ifnull,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillroll.llm.batches import Columns, map_groups, map_text_batches
from tillroll.llm.corpus import documents
from tillroll.operators.components import connected_components
from tillroll.operators.joins import prepare_skew_join
from tillroll.sources.scratch import checkpoint_to_parquet

HASH_SEED = 42
N_SEGMENTS = 8
SEGMENT_BITS = 8
# Bucket keys are sized so that at most roughly this many unrelated fingerprints share a bucket.
EXPECTED_BUCKET_SIZE = 32


def cluster_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4, tile_size: int = 512
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every document.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Buckets larger than
    ``tile_size`` are compared in tiles across multiple tasks, which does not affect the result.

    Null or blank texts get fingerprint zero and are clustered like any other. Long texts are not
    truncated. Duplicate ``doc_id`` rows are reduced to the one with the greatest text, and null
    ids are dropped. Other columns are ignored, and empty input returns no rows.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        fingerprints = [fingerprint(text, shingle_size) for text in texts]
        return {"doc_id": batch["doc_id"], "fingerprint": fingerprints}

    fingerprints = map_text_batches(
        documents(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )
    return cluster_fingerprints(
        checkpoint_to_parquet(fingerprints, "fingerprints"), max_distance, tile_size
    )


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Return the signed 64-bit SimHash of a text: the bitwise majority of its shingle hashes."""
    words = text.lower().split()
    shingles = zip(*[words[i:] for i in range(min(shingle_size, len(words)))])
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Add ``component_id`` to ``doc_id, fingerprint`` rows. Equal fingerprints share one node."""
    if not 0 <= max_distance < N_SEGMENTS:
        raise ValueError(f"max_distance must lie between 0 and {N_SEGMENTS - 1}")
    nodes = checkpoint_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes"
    )
    entries = _assign_buckets(nodes, build_chain_keys(max_distance, nodes.count()))
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    bucket_sizes = checkpoint_to_parquet(bucket_sizes, "bucket-sizes")
    find_batch_edges = partial(_find_spanning_edges, max_distance=max_distance)

    def find_edges(tiles: DataFrame) -> DataFrame:
        rows = tiles.select("tile", "first", "fingerprint", "node")
        return map_groups(rows, "tile", find_batch_edges, "node long, other long")

    tile_id = xxhash64("bucket", _sub_bucket_id(ceil(col("size") / tile_size)))
    roots = connected_components(
        find_edges(entries.join(bucket_sizes, "bucket").withColumn("tile", tile_id))
    )
    oversized_buckets = bucket_sizes.filter(col("size") > tile_size)
    if not oversized_buckets.isEmpty():
        merged = entries.join(oversized_buckets, "bucket").join(roots, "node", "left")
        merged = checkpoint_to_parquet(
            merged.withColumn("node", ifnull("root", "node")), "crowded-buckets"
        )
        edges = checkpoint_to_parquet(
            find_edges(_build_cross_component_tiles(merged, tile_size)), "links"
        )
        roots = roots if edges.isEmpty() else connected_components(roots.union(edges))
    components = nodes.join(roots, "node", "left")
    components = components.select(
        "fingerprint", ifnull("root", "node").alias("component_id")
    )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def max_chain_distance(chain_length: int, max_distance: int) -> int:
    """Return the Hamming distance threshold for a chain of ``chain_length`` segments."""
    return chain_length * max_distance // N_SEGMENTS


def build_chain_keys(max_distance: int, n_fingerprints: int) -> list[tuple[int, int]]:
    """Return ``(first_segment, mask)`` pairs such that near-duplicates match on at least one.

    A mask selects the first few matching segments of a chain that satisfies its thresholds. Larger
    inputs use more segments per mask, which produces more keys but keeps the buckets small.
    """
    n_key_segments = 1
    while n_key_segments < N_SEGMENTS - max_distance:
        if n_fingerprints <= EXPECTED_BUCKET_SIZE << SEGMENT_BITS * n_key_segments:
            break
        n_key_segments += 1
    patterns = [
        offsets
        for offsets in combinations(range(N_SEGMENTS), n_key_segments)
        if all(
            offset - i <= max_chain_distance(offset, max_distance)
            for i, offset in enumerate(offsets)
        )
    ]
    return [
        (
            first_segment,
            sum(_segment_mask(first_segment + offset) for offset in offsets),
        )
        for first_segment in range(N_SEGMENTS)
        for offsets in patterns
    ]


def _segment_mask(segment: int) -> int:
    """Return the bitmask of a ring segment as a signed 64-bit integer."""
    return int(np.int64(2**SEGMENT_BITS - 1) << SEGMENT_BITS * (segment % N_SEGMENTS))


def _assign_buckets(nodes: DataFrame, keys: list[tuple[int, int]]) -> DataFrame:
    """Explode each node into one row per key, with its ``bucket`` and ``first`` chain segment."""
    chains = [
        struct(lit(first_segment).alias("first"), lit(mask).cast("long").alias("mask"))
        for first_segment, mask in keys
    ]
    bucket = xxhash64("first", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return (
        nodes.select("*", inline(array(chains)))
        .withColumn("bucket", bucket)
        .drop("mask")
    )


def _sub_bucket_id(n_sub_buckets: Column) -> Column:
    return pmod(xxhash64("bucket", "fingerprint"), n_sub_buckets)


def _build_cross_component_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles pairing entries outside a bucket's largest component with the rest of the bucket.

    Those entries take the lowest sub-bucket ids, and each tile pairs one of their sub-buckets with
    a later one. The ``node`` column identifies the component.
    """
    component_sizes = entries.groupBy("bucket", "node").count().groupBy("bucket")
    largest = component_sizes.agg(F.max(struct("count", "node")).alias("largest"))
    n_inner = ceil(col("largest.count") / tile_size)
    n_outer = ceil((col("size") - col("largest.count")) / tile_size)
    in_largest = col("node") == col("largest.node")
    sub_bucket = when(in_largest, n_outer + _sub_bucket_id(n_inner)).otherwise(
        _sub_bucket_id(n_outer)
    )
    n_pairings = when(in_largest, n_outer).otherwise(n_outer + n_inner)
    return (
        entries.join(prepare_skew_join(largest), "bucket")
        .filter(n_outer > 0)
        .withColumn("other", explode(sequence(lit(0), n_pairings - 1)))
        .filter(sub_bucket != col("other"))
        .withColumn(
            "tile",
            xxhash64(
                "bucket", least(sub_bucket, "other"), greatest(sub_bucket, "other")
            ),
        )
    )


def _find_spanning_edges(batch: pa.RecordBatch, max_distance: int) -> Columns:
    """Return at most one edge per node, preserving the connectivity of the tiles' matching pairs."""
    tile_ids, first_segments, fingerprints, nodes = [
        column.to_numpy() for column in batch.columns
    ]
    node_ids, nodes = np.unique(nodes, return_inverse=True)
    parent = np.arange(len(node_ids))
    # Rotate each fingerprint so that its chain starts at the least significant segment.
    fingerprints = fingerprints.view(np.uint64)
    rotation = first_segments.astype(np.uint64) * SEGMENT_BITS
    fingerprints = fingerprints >> rotation | fingerprints << (64 - rotation) % 64

    rows = np.arange(len(tile_ids))
    for offset in count(1):
        rows = rows[rows + offset < len(tile_ids)]
        rows = rows[tile_ids[rows] == tile_ids[rows + offset]]
        if not len(rows):
            break
        diff_bits = fingerprints[rows] ^ fingerprints[rows + offset]
        candidates = find_viable_chains(diff_bits, max_distance)
        matches = rows[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        _union_trees(parent, nodes[matches], nodes[matches + offset])
    non_roots = (parent != np.arange(len(node_ids))).nonzero()[0]
    return {
        "node": node_ids[non_roots],
        "other": node_ids[_find_roots(parent, non_roots)],
    }


def find_viable_chains(diff_bits: np.ndarray, max_distance: int) -> np.ndarray:
    """Return indices of XORed pairs whose chains from the lowest segment meet every threshold."""
    candidates = np.arange(len(diff_bits))
    for length in range(1, N_SEGMENTS):
        chain = diff_bits[candidates] & np.uint64(2 ** (SEGMENT_BITS * length) - 1)
        candidates = candidates[
            np.bitwise_count(chain) <= max_chain_distance(length, max_distance)
        ]
    return candidates


def _union_trees(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each node pair in place, keeping the smaller root."""
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        parent[np.maximum(left, right)] = np.minimum(left, right)


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parent[nodes] != (grandparents := parent[parent[nodes]])).any():
        parent[nodes] = grandparents
    return grandparents
