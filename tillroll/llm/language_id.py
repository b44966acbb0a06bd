"""Identify a text's language as the one whose PPM context tree encodes it in the fewest bits."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.llm.batches import Columns, flatten_bytes, map_text_batches
from tillroll.llm.corpus import documents
from tillroll.llm.ppm import MAX_ORDER, ContextTree, extract_ngrams
from tillroll.llm.training import SampleLimit, labelled_sample

UNDETERMINED = "und"
# Digits and punctuation say little about a language, so they are mapped to spaces.
NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


class LanguageModel(NamedTuple):
    order: int
    trees: dict[str, ContextTree]


def fit_language_model(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 4,
    limit: SampleLimit = SampleLimit(),
) -> LanguageModel:
    """Fit one tree per language on a bounded sample, using contexts of up to ``order`` bytes.

    ``labels`` has the columns ``doc_id, label``; see ``training.labelled_sample``.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    sample = labelled_sample(
        docs, labels.withColumn("label", col("label").cast("string")), limit
    )
    counts = map_text_batches(
        sample, partial(_count_ngrams, order=order), "label string, gram long, n long"
    )
    counts = counts.groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow()
    trees = {}
    for lang in sorted(counts["label"].unique().to_pylist()):
        lang_rows = counts.filter(pc.field("label") == lang)
        trees[lang] = ContextTree(
            lang_rows["gram"].to_numpy(), lang_rows["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, returning ``doc_id, lang_pred, score, bits``.

    ``bits`` is the code length of the whole text under the best language, and ``score`` is that
    language's posterior probability. Ties go to the label that sorts first. Texts that are null or
    have no letters get ``und`` with score 0, as do all texts if the model has no languages. Long
    texts are not truncated. Documents are deduplicated by ``doc_id``, keeping the greatest text,
    and null IDs are dropped. Other columns are ignored, and empty input returns no rows.
    """
    schema = "doc_id long, lang_pred string, score double, bits double"
    return map_text_batches(
        documents(docs),
        partial(_identify_batch, model=model),
        schema,
        batch_bytes=1 << 22,
    )


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as bytes and offsets, lowercased and with one space after each word."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(NORMALISATION_TABLE), np.uint8)
    after_space = np.append(True, data == 32)
    after_space[offsets] = True
    extra_spaces = (after_space[:-1] & (data == 32)).nonzero()[0]
    return np.delete(data, extra_spaces), offsets - extra_spaces.searchsorted(offsets)


def _count_ngrams(batch: pa.RecordBatch, order: int) -> Columns:
    data, offsets = normalise_texts(batch["text"])
    labels = batch["label"].take(np.arange(len(batch)).repeat(np.diff(offsets)))
    ngrams = pa.table({"label": labels, "gram": extract_ngrams(data, offsets, order)})
    counts = ngrams.group_by(["label", "gram"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return dict(
        zip(
            ["label", "gram", "n"],
            [column.combine_chunks() for column in counts.columns],
        )
    )


def _identify_batch(batch: pa.RecordBatch, model: LanguageModel) -> Columns:
    data, offsets = normalise_texts(batch["text"])
    ngrams = pa.array(extract_ngrams(data, offsets, model.order)).dictionary_encode()
    vocabulary = ngrams.dictionary.to_numpy()
    ngram_ids = ngrams.indices.to_numpy()
    sort_order = vocabulary.argsort()
    non_empty = np.diff(offsets) > 0
    bits = np.zeros((max(len(model.trees), 1), len(batch)))
    costs = np.empty(len(vocabulary))
    for lang_bits, tree in zip(bits, model.trees.values()):
        costs[sort_order] = tree.code_lengths(vocabulary[sort_order])
        lang_bits[non_empty] = np.add.reduceat(
            costs.take(ngram_ids), offsets[:-1][non_empty]
        )

    has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
        zero_copy_only=False
    )
    is_identified = has_letter & bool(model.trees)
    min_bits = bits.min(axis=0)
    languages = pa.array([*model.trees, UNDETERMINED])
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": languages.take(
            np.where(is_identified, bits.argmin(axis=0), len(model.trees))
        ),
        "score": is_identified / np.exp2(min_bits - bits).sum(axis=0),
        "bits": min_bits,
    }
