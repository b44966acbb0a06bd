"""Tests for the compression-based quality classifier on held-out documents."""

import zlib

import numpy as np
import pytest

from tests.llm.odd_corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows_equal
from tillroll.llm.quality import fit_quality_model, score_quality
from tillroll.llm.queries import train_quality_model, quality_scores


def generate_mixed_quality_texts(seeds: range) -> list[str]:
    """Generate clean prose for odd seeds and synthetically corrupted prose for even seeds."""
    corruptions = (
        lambda text: text.upper().replace(" ", "!!! "),
        lambda text: text[:12] * 40,
    )
    return [
        (
            generate_text(seed, 80)
            if seed % 2
            else corruptions[seed // 2 % 2](generate_text(seed, 80))
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(corpus, labels):
    return fit_quality_model(
        corpus(generate_mixed_quality_texts(range(120))), labels([0, 1] * 60)
    )


def test_separates_clean_from_corrupted_text_on_unseen_data(corpus, model):
    scores = score_quality(
        corpus(generate_mixed_quality_texts(range(200, 240))), model
    ).toPandas()
    is_clean = scores.doc_id % 2 == 1
    assert scores.score[is_clean].min() > 0.8 and scores.score[~is_clean].max() < 0.2
    assert (
        scores.size_difference[is_clean].min() > scores.size_difference[~is_clean].max()
    )


def test_corrupted_text_with_clean_prefix_scores_low(corpus, model):
    text = generate_text(1, 300) + generate_text(2, 9000).upper().replace(" ", "!!! ")
    assert score_quality(corpus([text]), model).first().score < 0.3


def test_handles_edge_case_documents(odd_docs, model):
    scores = {row.doc_id: row.score for row in score_quality(odd_docs, model).collect()}
    assert scores.keys() == EDGE_CASE_TEXTS.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] == 0 and scores[4] == scores[-(2**63)] > 0.5
    assert scores[2**63 - 1] > 0.5
    assert score_quality(odd_docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("values", "lowest", "highest"),
    [([None, 7], 0.5, 0.5), ([1] * 8, 0.7, 1), ([0], 0, 0.4)],
)
def test_scores_are_similar_with_fewer_than_two_classes(
    corpus, labels, values, lowest, highest
):
    docs = corpus([generate_text(seed, 50) for seed in range(8)])
    scores = score_quality(docs, fit_quality_model(docs, labels(values))).collect()
    assert len(scores) == 8 and all(lowest <= row.score <= highest for row in scores)


def test_held_out_labels_do_not_leak_into_training(corpus, frame):
    docs = corpus(generate_mixed_quality_texts(range(40)))

    def train_and_score(flip_held_out: bool):
        rows = [
            (i, i % 2 ^ (flip_held_out and zlib.crc32(b"%d" % i) % 5 == 0))
            for i in range(40)
        ]
        return score_quality(
            docs, train_quality_model(docs, frame("doc_id long, quality int", rows))
        )

    assert_rows_equal(train_and_score(True), train_and_score(False))


def test_held_out_recall_on_sample_corpus(spark, sample_dir, sample):
    rows = quality_scores(spark, sample_dir).collect()
    true_labels = sample("labels", "quality")
    assert sorted(row.doc_id for row in rows) == sorted(sample("documents", "text"))
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        class_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) > min_recall
