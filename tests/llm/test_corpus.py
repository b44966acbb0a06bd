"""Tests for deduplicating documents and editing text without shuffling unaffected rows."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import left

from tests.support import assert_rows_equal, get_physical_plan
from tillroll.llm.corpus import documents, apply_text_edits
from tillroll.llm.decontamination import decontaminate, find_contamination
from tillroll.sources.scratch import checkpoint_to_parquet

DOCUMENTS_SCHEMA = "row string, doc_id int, text string, n_chars int, is_edited boolean"


def n_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange hashpartitioning", get_physical_plan(df)))


def test_deduplication_shuffles_only_rows_with_duplicate_ids(frame):
    input_df = frame(
        "doc_id long, text string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    docs = documents(checkpoint_to_parquet(input_df, "documents"))
    assert n_shuffles(docs) == 1
    assert re.search(
        r"Exchange hashpartitioning.*LeftSemi", get_physical_plan(docs), re.DOTALL
    )
    assert_rows_equal(docs, [(1, "b"), (2, "c")])


def test_edit_updates_only_text_and_length_of_target_document(frame):
    texts = ["änder", "cut away", "dropped", " ", None]
    docs = frame(
        DOCUMENTS_SCHEMA, [("extra", i, text, -1, None) for i, text in enumerate(texts)]
    )
    edits = frame("doc_id long, n_kept int", [(0, 2), (1, 0), (2, None), (99, 1)])
    result = apply_text_edits(docs, edits, left("text", "n_kept"))
    assert result.dtypes == docs.dtypes
    assert_rows_equal(
        result,
        [
            ("extra", 0, "än", 2, None),
            ("extra", 3, " ", -1, None),
            ("extra", 4, None, -1, None),
        ],
    )


def test_decontamination_with_few_matches_avoids_shuffle(corpus, frame):
    docs = checkpoint_to_parquet(corpus(["two words", "clean"]), "documents")
    benchmark = frame("item_id long, text string", [(1, "two words")])
    cleaned = decontaminate(docs, find_contamination(docs, benchmark))
    assert n_shuffles(cleaned) == 0
    assert_rows_equal(cleaned, [(1, "clean")])
