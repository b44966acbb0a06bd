"""Test the pipeline on a synthetic corpus with one test case for each stage."""

import os
from contextlib import nullcontext

import numpy as np
import pytest
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.odd_corpus import EDGE_CASE_TEXTS, SHARED_TEXT, generate_text
from tests.support import assert_rows_equal
from tillroll.llm.queries import TOKENIZER_FILE

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS = [generate_text(seed, 150) for seed in range(100, 160)]
# Synthetic low-quality documents, created by corrupting generated text.
LOW_QUALITY_TEXTS = [
    generate_text(seed, 80).upper().replace(" ", "!!! ") for seed in range(200, 230)
]
FOOTER = generate_text(10, 12)
ARTICLE = generate_text(11, 3000)
ESSAY = generate_text(12, 1500)

# Expected output for each input text; None means the document is dropped.
EXPECTED_TEXT_BY_INPUT = {
    f"{generate_text(13, 99)}\n{FOOTER}": f"{generate_text(13, 99)}\n{FOOTER}",
    f"{generate_text(14, 99)}\n{FOOTER}!": generate_text(14, 99),
    CLEAN_TEXTS[0]: None,
    ARTICLE: ARTICLE,
    f"{ARTICLE} kalo": None,
    f"{generate_text(15, 99)} {SHARED_TEXT}": None,
    f"{ESSAY} {SHARED_TEXT}.": f"{ESSAY} .",
}


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *EXPECTED_TEXT_BY_INPUT]
    tables = {
        "documents": frame(
            DOCUMENTS_SCHEMA,
            [(i, text, None, "web", len(text)) for i, text in enumerate(texts)],
        ),
        "labels": frame(
            "doc_id long, quality int", enumerate([1] * len(CLEAN_TEXTS) + [0] * 20)
        ),
        "benchmark": frame("item_id long, text string", [(1, SHARED_TEXT)]),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_packed_sequences_decode_to_expected_clean_text(
    spark, folder, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        corpus_pipeline, "command_session", lambda job: nullcontext(spark)
    )
    corpus_pipeline.main([folder, f"{tmp_path}/out"])

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    pieces = spark.read.parquet(f"{tmp_path}/out").toPandas().sort_values("piece")
    texts = {
        doc_id: tokenizer.decode(np.frombuffer(b"".join(doc_pieces.ids), "<u4")[:-1])
        for doc_id, doc_pieces in pieces.groupby("doc_id")
    }
    expected = [
        *CLEAN_TEXTS,
        *[None] * len(LOW_QUALITY_TEXTS),
        *EXPECTED_TEXT_BY_INPUT.values(),
    ]
    assert texts == {doc_id: text for doc_id, text in enumerate(expected) if text}


@pytest.mark.parametrize(
    ("stage", "gone", "unsure"),
    [
        ("quality_filter", {1, 2}, {3, 5, 6, 7}),
        ("line_dedup", {4}, set()),
        ("simhash_dedup", {2, 3, 4}, set()),
        ("decontamination", {-(2**63), 4}, set()),
    ],
)
def test_stage_preserves_columns_on_edge_cases(
    spark, odd_docs, folder, stage, gone, unsure
):
    docs = odd_docs.withColumn("n_chars", length("text").cast("long"))
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert result.dtypes == docs.dtypes
    filtered_df = result.where(~col("doc_id").isin(unsure))
    assert_rows_equal(
        filtered_df.selectExpr(
            "doc_id", "text is null", "n_chars <=> length(text)", "score"
        ),
        [
            (doc_id, doc_id == 1, True, "extra")
            for doc_id in EDGE_CASE_TEXTS.keys() - gone - unsure
        ],
    )


def test_all_stages_handle_empty_input(spark, frame, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(DOCUMENTS_SCHEMA, []), folder).isEmpty()
