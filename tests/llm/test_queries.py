"""Tests for every report on tables of null and blank documents."""

import pytest

from tillroll.llm import queries

TABLES = {
    "documents": (
        "doc_id long, text string, lang string",
        [(0, None, "en"), (1, "", "de"), (2, None, None), (3, " \n", "fr")],
    ),
    "labels": (
        "doc_id long, quality int, toxic int",
        [(0, 1, 1), (1, 0, 0), (2, None, None)],
    ),
    "benchmark": ("item_id long, text string", [(None, None), (1, ""), (2, "word")]),
}


@pytest.fixture(scope="module")
def blank_folder(frame, tmp_path_factory):
    path = tmp_path_factory.mktemp("blank")
    for name, (schema, rows) in TABLES.items():
        frame(schema, rows).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize(
    "report",
    [
        queries.sequence_packing,
        queries.language_id,
        queries.line_dedup,
        queries.quality_scores,
        queries.personal_data,
        queries.benchmark_contamination,
        queries.simhash_dedup,
        queries.substring_dedup,
        queries.toxicity_scores,
    ],
)
def test_returns_one_row_without_nulls_per_blank_document(spark, blank_folder, report):
    rows = report(spark, blank_folder).dropna().collect()
    assert sorted(row.doc_id for row in rows) == [0, 1, 2, 3]
