"""Find benchmark passages in training documents, with one FM-index per shard of the corpus.

Each task indexes the words of the documents it reads, a few megabytes at a time, and searches the
index for every window of the benchmark. Only the matched spans are shuffled, never the document
text.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    flatten,
    octet_length,
    pmod,
    sort_array,
    transform,
    when,
)

from tillroll.llm.batches import (
    Columns,
    unflatten_bytes,
    distinct_pairs,
    group_values_by_row,
    map_text_batches,
    concat_ranges,
    make_struct_array,
)
from tillroll.llm.corpus import documents, apply_text_edits
from tillroll.llm.fm_index import NO_SYMBOL, FmIndex
from tillroll.llm.spans import merge_spans, span, total_length, remove_spans
from tillroll.llm.words import split_words
from tillroll.sources.scratch import checkpoint_to_parquet

# Reserved index symbols. 0 terminates the shard, and the shard's vocabulary starts at FIRST_WORD.
END_OF_DOCUMENT, ABSENT_WORD, FIRST_WORD = 1, 2, 3

BOUNDARIES_TYPE = "array<struct<word: long, byte: int>>"
HITS_SCHEMA = f"doc_id long, n_words long, starts {BOUNDARIES_TYPE}, ends {BOUNDARIES_TYPE}, items array<string>"


class WindowIndex(NamedTuple):
    """An inverted index from distinct windows (rows of word IDs) to the items containing them.

    ``stand_ins`` maps each window to a canonical one: the first with the same items. A template
    shared by thousands of items then lists them once per document instead of once per window.
    """

    vocabulary: pa.Array
    patterns: np.ndarray
    stand_ins: np.ndarray
    items: pa.ListArray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 1 << 21,
    block_bytes: int = 1 << 22,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, items, spans, contaminated`` for every document.

    A window is ``window_words`` consecutive words of an ``item_id, text`` row, or all of a shorter
    item. ``n_hit`` counts the words inside any occurrence of a window, ``spans`` are their merged
    byte ranges, and ``items`` are the sorted IDs of the matched items. A document is contaminated
    if it has hits and they cover at least ``min_percent`` percent of its words.

    The benchmark is sent to the tasks in blocks of about ``block_bytes``, with one corpus scan per
    block. Null and empty texts have no words, items with a null ID are ignored, and rows that share
    an ID count as one item. Long texts are not truncated. Documents are deduplicated by ``doc_id``,
    keeping the greatest text, and null IDs are dropped. Other columns are ignored, and empty input
    returns no rows.
    """
    docs = documents(docs)
    items = benchmark.select(col("item_id").cast("string"), "text").dropna().distinct()
    (n_bytes,) = items.agg(
        F.sum(octet_length("text") + octet_length("item_id"))
    ).first()
    n_blocks = (n_bytes or 0) // block_bytes + 1

    def search_block(block: int) -> DataFrame:
        block_items = items.filter(
            pmod(F.hash("item_id", "text"), n_blocks) == block
        ).toArrow()
        search_fn = partial(
            _search_shard, windows=_build_window_index(block_items, window_words)
        )
        return checkpoint_to_parquet(
            map_text_batches(docs, search_fn, HITS_SCHEMA, shard_bytes),
            "benchmark-hits",
        )

    def collect_sorted(name: str) -> Column:
        return sort_array(flatten(collect_list(name))).alias(name)

    hits = reduce(DataFrame.union, map(search_block, range(n_blocks)))
    hits = hits.groupBy("doc_id", "n_words").agg(
        *map(collect_sorted, ("starts", "ends", "items"))
    )
    report = hits.withColumn("spans", merge_spans("starts", "ends")).select(
        "doc_id",
        "n_words",
        total_length(_spans_in_unit("word")).alias("n_hit"),
        array_distinct("items").alias("items"),
        _spans_in_unit("byte").alias("spans"),
    )
    n_hit = col("n_hit")
    return report.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    )


def decontaminate(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Drop contaminated documents and remove the matched spans from the rest.

    All columns are preserved. Documents without hits are unchanged, even if their text is null.
    """
    hits = report.filter("n_hit > 0").select("doc_id", "spans", "contaminated")
    clean_text = remove_spans(col("text").cast("binary"), "spans").cast("string")
    # Checkpoint the hits so Spark knows their size when deciding whether to broadcast them.
    return apply_text_edits(
        docs,
        checkpoint_to_parquet(hits, "hit-documents"),
        when(~col("contaminated"), clean_text),
    )


def _spans_in_unit(unit: str) -> Column:
    return transform("spans", lambda s: span(s.start[unit], s.end[unit]))


def _build_window_index(items: pa.Table, window_words: int) -> WindowIndex:
    words = split_words(items["text"].combine_chunks())
    n_words = np.diff(words.offsets)
    n_windows = np.maximum(n_words - window_words + 1, n_words > 0)
    item_rows = np.arange(len(items)).repeat(n_windows)
    ends = concat_ranges(words.offsets[1:] - n_windows + 1, n_windows).astype(np.int32)
    positions = ends[:, None] + np.arange(-window_words, 0, dtype=np.int32)
    patterns = words.ids[np.maximum(positions, 0)]
    patterns[positions < words.offsets[item_rows, None]] = NO_SYMBOL
    patterns, window_ids = np.unique(patterns, axis=0, return_inverse=True)
    window_ids, item_rows = distinct_pairs(window_ids, item_rows)
    by_window = group_values_by_row(window_ids, len(patterns), pa.array(item_rows))

    item_lists = unflatten_bytes(
        item_rows, by_window.offsets.to_numpy() * item_rows.itemsize
    )
    group_ids = item_lists.dictionary_encode().indices.to_numpy()
    canonical_windows = np.unique(group_ids, return_index=True)[1][group_ids]
    item_ids = items["item_id"].combine_chunks()
    return WindowIndex(
        words.vocabulary, patterns, canonical_windows, by_window, item_ids
    )


def _search_shard(batch: pa.RecordBatch, windows: WindowIndex) -> Columns:
    words = split_words(batch["text"])
    symbols = np.insert(words.ids + FIRST_WORD, words.offsets[1:], END_OF_DOCUMENT)
    index = FmIndex(symbols, FIRST_WORD + len(words.vocabulary))

    word_to_symbol = pc.add(
        pc.index_in(windows.vocabulary, words.vocabulary), FIRST_WORD
    )
    word_to_symbol = np.append(word_to_symbol.fill_null(ABSENT_WORD), NO_SYMBOL).astype(
        np.int32
    )
    first_rows, n_occurrences = index.search(word_to_symbol[windows.patterns])
    positions = index.locate(concat_ranges(first_rows, n_occurrences))

    rows = (words.offsets + np.arange(len(batch) + 1)).searchsorted(
        positions, "right"
    ) - 1
    lengths = (windows.patterns != NO_SYMBOL).sum(axis=1).repeat(n_occurrences)
    first, last = _merge_overlaps(positions - rows, positions - rows + lengths - 1)
    span_rows = words.rows[first]
    starts = make_struct_array(
        word=first - words.offsets[span_rows], byte=words.byte_starts[first]
    )
    ends = make_struct_array(
        word=last + 1 - words.offsets[span_rows], byte=words.byte_ends[last]
    )

    rows, matched_windows = distinct_pairs(
        rows, windows.stand_ins.repeat(n_occurrences)
    )
    items = windows.items.take(matched_windows)
    rows, items = distinct_pairs(
        rows[items.value_parent_indices().to_numpy()], items.flatten().to_numpy()
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": np.diff(words.offsets),
        "starts": group_values_by_row(span_rows, len(batch), starts),
        "ends": group_values_by_row(span_rows, len(batch), ends),
        "items": group_values_by_row(rows, len(batch), windows.item_ids.take(items)),
    }


def _merge_overlaps(
    first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping matches and return the first and last word index of each merged span."""
    first, last = np.sort(first), np.sort(last)
    is_span_start = first > np.append(-1, last)[:-1]
    return first[is_span_start], last[np.roll(is_span_start, -1)]
