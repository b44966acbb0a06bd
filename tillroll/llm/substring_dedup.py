"""Deduplicate long substrings with sharded suffix arrays, removing the later occurrences.

All occurrences of a fixed-length *window* are adjacent in a suffix array. A single array over the
corpus would be too large, so windows are first partitioned into small shards, with equal windows
always in the same shard:

1. Each window has a content-defined anchor. If no other window has that anchor, it cannot be a
   duplicate and is skipped.
2. An anchor's shard is the corpus block where it first occurs, so a copied passage is routed intact
   to the shard of its original. Among identical passages, all but the first are marked as
   duplicates in full and need no further processing.
3. Passages in oversized shards are repartitioned using longer anchors. In the last round the anchor
   is the whole window, so no shard can remain oversized.

Hashes are used only for partitioning: bytes are removed only after an exact comparison.
"""

from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    ifnull,
    inline,
    lag,
    length,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from tillroll.llm import anchors
from tillroll.llm.batches import (
    Columns,
    flatten_bytes,
    map_groups,
    map_text_batches,
    run_lengths,
    run_starts,
)
from tillroll.llm.corpus import documents
from tillroll.llm.spans import extract_span_bytes, merge_spans, span, remove_spans
from tillroll.llm.suffix_array import build_suffix_arrays
from tillroll.operators.joins import prepare_skew_join
from tillroll.sources.scratch import checkpoint_to_parquet

# In the first round, anchors that first occur in the same block of 2 ** 9 bytes share a shard.
STRETCH_BITS = 9
# `place` is doc_id shifted left by this many bits, plus a byte offset. Overflow only merges shards.
POSITION_BITS = 24

RUNS_SCHEMA = "anchor long, place long, doc_id long, base int, start int, n_windows int"
SPANS_SCHEMA = "doc_id long, start int, end int"


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 100, max_shard_bytes: int = 8192
) -> DataFrame:
    """Remove duplicate substrings and return ``doc_id, n_bytes, removed, kept`` per document.

    A byte of the UTF-8 text is removed if it falls in a ``min_length``-byte substring that also
    starts earlier in the input: in a document with a smaller id, or at a lower offset in the same
    one. ``removed`` lists the maximal ``start, end`` spans of those bytes. ``kept`` is binary
    because a span may end mid-character. ``max_shard_bytes`` limits the size of each suffix array
    and does not affect the result.

    Nothing is removed from null, empty or short texts. Long texts are not truncated. Duplicate
    ``doc_id`` rows are reduced to the one with the greatest text, and null ids are dropped. Other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_length <= anchors.MAX_WINDOW:
        raise ValueError(f"min_length must lie between 1 and {anchors.MAX_WINDOW}")
    docs = documents(docs).withColumn("text", col("text").cast("binary"))
    duplicate_spans, shards = _deduplicate_and_shard(docs, min_length, max_shard_bytes)
    find_repeats = partial(_find_repeats_in_shards, window=min_length)
    # Batch by size: shards are sorted in lockstep, so the largest one determines the step count.
    shard_repeats = map_groups(
        shards, "shard", find_repeats, SPANS_SCHEMA, batch_by=["n_bytes"]
    )
    repeats = checkpoint_to_parquet(shard_repeats.union(duplicate_spans), "repeats")

    sorted_bounds = [
        sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end")
    ]
    spans_by_doc = repeats.groupBy("doc_id").agg(*sorted_bounds)
    spans_by_doc = spans_by_doc.select(
        "doc_id", merge_spans("starts", "ends").alias("removed")
    )
    joined = docs.join(spans_by_doc, "doc_id", "left").withColumn(
        "removed", ifnull("removed", array())
    )
    return joined.select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        "removed",
        remove_spans("text", "removed").alias("kept"),
    )


def _deduplicate_and_shard(
    docs: DataFrame, window: int, max_shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate passages, and the first occurrences with their shards."""
    max_stride = max((window - anchors.WORD_BYTES) // 2 + 1, 1)
    rounds = [(max_stride, STRETCH_BITS), (isqrt(max_stride), 0), (1, 0)]
    texts = docs.withColumn("base", lit(0))
    duplicate_spans, shards = [], []
    for round_number, (stride, block_bits) in enumerate(rounds, 1):
        spans = checkpoint_to_parquet(
            _find_candidate_spans(texts, window, stride, block_bits), "shared-spans"
        )
        passages = checkpoint_to_parquet(
            _deduplicate_passages(texts, spans), "passages"
        )
        duplicates = spans.join(passages, ["doc_id", "start"], "anti")
        duplicate_spans.append(duplicates.select("doc_id", "start", "end"))

        # No window occurs twice in one passage, so single-passage shards have no duplicates.
        size_aggs = count("*").alias("n_passages"), F.sum(length("text")).alias(
            "n_bytes"
        )
        shard_sizes = (
            passages.groupBy("shard")
            .agg(*size_aggs)
            .filter("n_passages > 1")
            .drop("n_passages")
        )
        shard_sizes = checkpoint_to_parquet(shard_sizes, "shard-sizes")
        needs_split = (col("n_bytes") > max_shard_bytes) & lit(
            round_number < len(rounds)
        )
        shards.append(passages.join(shard_sizes.filter(~needs_split), "shard"))
        if shard_sizes.filter(needs_split).isEmpty():
            break
        texts = passages.join(shard_sizes.filter(needs_split), "shard", "semi")
        texts = checkpoint_to_parquet(
            texts.select("doc_id", "text", col("start").alias("base")), "overfull"
        )
    return reduce(DataFrame.union, duplicate_spans), reduce(DataFrame.union, shards)


def _find_candidate_spans(
    texts: DataFrame, window: int, stride: int, block_bits: int
) -> DataFrame:
    """Return ``doc_id, base, start, end, shard`` for passages whose anchors occur more than once.

    Each row of ``texts`` is a document fragment starting at byte offset ``base``.
    """
    runs = map_text_batches(
        texts, partial(_extract_anchor_runs, window=window, stride=stride), RUNS_SCHEMA
    )
    origins = runs.groupBy("anchor").agg(
        F.min("place").alias("origin"), count("*").alias("n")
    )
    origins = origins.filter("n > 1").drop("n")
    candidate_runs = runs.drop("place").join(prepare_skew_join(origins), "anchor")

    # A passage continues while its anchors' origins increase within one block, so periodic text
    # splits into identical passages.
    start, origin = col("start"), col("origin")
    shard = shiftright(origin, block_bits)
    next_start = start + col("n_windows")
    window_spec = Window.partitionBy("doc_id", "base").orderBy("start")
    is_continuation = (
        (lag(next_start).over(window_spec) == start)
        & (lag(shard).over(window_spec) == shard)
        & (lag(origin).over(window_spec) < origin)
    )
    passage_runs = candidate_runs.withColumn(
        "first", when(is_continuation, None).otherwise(start)
    )
    passage_runs = passage_runs.withColumn("first", F.max("first").over(window_spec))
    return (
        passage_runs.groupBy("doc_id", "base", "first")
        .agg((F.max(next_start) + window - 1).alias("end"), F.min(shard).alias("shard"))
        .withColumnRenamed("first", "start")
    )


def _extract_anchor_runs(batch: pa.RecordBatch, window: int, stride: int) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    starts, n_windows, anchor_starts = anchors.find_anchor_runs(
        data, offsets, window, stride
    )
    rows = offsets.searchsorted(starts, "right") - 1
    doc_ids = batch["doc_id"].to_numpy()[rows]
    bases = batch["base"].to_numpy()[rows]
    shift = bases - offsets[rows]
    return {
        "anchor": anchors.hash_substrings(data, anchor_starts, window - stride + 1),
        "place": (doc_ids << POSITION_BITS) + anchor_starts + shift,
        "doc_id": doc_ids,
        "base": bases,
        "start": starts + shift,
        "n_windows": n_windows,
    }


def _deduplicate_passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``shard, doc_id, start, text`` for the first occurrence of each passage."""
    span_list = collect_list(struct("shard", "start", "end")).alias("spans")
    spans_by_text = spans.groupBy("doc_id", "base").agg(span_list)
    base = col("base")
    relative_spans = transform("spans", lambda s: span(s.start - base, s.end - base))
    passage_cols = inline(
        arrays_zip("spans", extract_span_bytes("text", relative_spans))
    ).alias("span", "text")
    return (
        texts.join(spans_by_text, ["doc_id", "base"])
        .select("doc_id", passage_cols)
        .groupBy("span.shard", "text")
        .agg(F.min(struct("doc_id", "span.start")).alias("first"))
        .select("shard", "first.*", "text")
    )


def _find_repeats_in_shards(batch: pa.RecordBatch, window: int) -> Columns:
    """Return the spans of repeated windows. Passages must be sorted by shard, doc_id and start."""
    data, offsets = flatten_bytes(batch["text"])
    suffix_array = build_suffix_arrays(
        data, offsets[[*run_starts(batch["shard"].to_numpy()), -1]]
    )
    is_repeat = np.zeros(len(data), bool)
    is_repeat[anchors.window_starts(offsets, window)] = True
    suffix_array = suffix_array[is_repeat[suffix_array]]

    # Equal windows are now adjacent, and the one with the lowest offset is the first occurrence.
    words = anchors.read_packed_words(data, min(window, anchors.WORD_BYTES))
    is_group_start = np.arange(len(suffix_array)) == 0
    for offset in anchors.word_offsets(window):
        is_group_start[run_starts(words[suffix_array + offset])] = True
    is_repeat[np.minimum.reduceat(suffix_array, is_group_start.nonzero()[0])] = False

    positions = is_repeat.nonzero()[0]
    rows = offsets.searchsorted(positions, "right") - 1
    run_offsets = run_starts(rows, positions - np.arange(len(positions)))
    rows = rows[run_offsets]
    starts = batch["start"].to_numpy()[rows] + positions[run_offsets] - offsets[rows]
    ends = starts + run_lengths(run_offsets, len(positions)) + window - 1
    return {"doc_id": batch["doc_id"].to_numpy()[rows], "start": starts, "end": ends}
