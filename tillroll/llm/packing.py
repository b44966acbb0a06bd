"""Pack tokenised documents into training sequences, splitting only those too long to fit in one."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    octet_length,
    pmod,
    sort_array,
    struct,
)

from tillroll.llm.batches import lengths_to_offsets
from tillroll.llm.bins import pack_bins
from tillroll.llm.corpus import documents
from tillroll.llm.spans import concat_bytes
from tillroll.llm.tokens import PIECES_SCHEMA, tokenize_into_pieces
from tillroll.session import get_shuffle_partitions

# Added to each document's text size so that empty documents also count towards the shard size.
DOCUMENT_OVERHEAD_BYTES = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_tokens: int = 1024,
    shard_bytes: int = 1 << 24,
) -> DataFrame:
    """Tokenise documents into pieces and assign each piece to a training sequence.

    Returns one row per piece from ``tokens.tokenize_into_pieces``, with columns
    ``doc_id, piece, start, length, ids, sequence_id, offset``. Pieces in a sequence are contiguous
    from offset 0 and total at most ``max_tokens``.

    Pieces are hash-partitioned into shards of about ``shard_bytes`` of text, so each shard has a
    similar length distribution and is packed independently by ``bins.pack_bins``. Ties are broken
    by ``doc_id`` to keep task retries deterministic.

    Null or empty text produces one piece containing only ``eos_token_id``. Long texts are not
    truncated. Duplicate ``doc_id`` values keep the text that sorts last, and null ids are dropped.
    Other columns are ignored, and empty input returns no rows.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    docs = documents(docs)
    (n_bytes,) = docs.agg(F.sum(octet_length("text") + DOCUMENT_OVERHEAD_BYTES)).first()
    target_shards = (n_bytes or 0) // shard_bytes + 1
    n_partitions = min(target_shards, get_shuffle_partitions(docs.sparkSession))
    n_shards = n_partitions * round(target_shards / n_partitions)
    pieces = tokenize_into_pieces(docs, tokenizer_path, max_tokens, eos_token_id)
    pieces = pieces.withColumn("shard", pmod(F.hash("doc_id", "piece"), n_shards))
    shards = pieces.repartitionById(n_partitions, "shard").groupBy("shard")
    schema = f"{PIECES_SCHEMA}, sequence_id long, offset long"
    return shards.applyInArrow(lambda shard: _pack_shard(shard, max_tokens), schema)


def build_training_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one ``sequence_id, ids, doc_ids, offsets`` row per sequence.

    ``ids`` holds the concatenated token ids, without padding. ``offsets`` marks the start of each
    piece so that a trainer can mask cross-document attention. Empty input returns no rows.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concat_bytes(col("pieces.ids")).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _pack_shard(pieces: pa.Table, max_tokens: int) -> pa.Table:
    lengths = pieces["length"].to_numpy()
    sort_order = np.lexsort([pieces["piece"].to_numpy(), pieces["doc_id"].to_numpy()])
    bins = pack_bins(lengths[sort_order].tolist(), max_tokens)

    rows = sort_order[np.concatenate(bins)]
    rows_per_bin = np.array([len(items) for items in bins])
    token_offsets = lengths_to_offsets(lengths[rows])
    sequence_id, offset = np.empty((2, len(pieces)), np.int64)
    sequence_id[rows] = (pieces["shard"][0].as_py() << 32) + np.arange(
        len(bins)
    ).repeat(rows_per_bin)
    offset[rows] = token_offsets[:-1] - token_offsets[
        lengths_to_offsets(rows_per_bin)[:-1]
    ].repeat(rows_per_bin)
    packed = pieces.drop_columns("shard").append_column("sequence_id", [sequence_id])
    return packed.append_column("offset", [offset])
