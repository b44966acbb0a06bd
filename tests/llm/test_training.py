"""Tests for bounded sampling, probability calibration and grouped batching."""

import numpy as np
import pytest

from tests.support import assert_rows_equal
from tillroll.llm.batches import map_groups
from tillroll.llm.training import (
    MAX_LABELS,
    Calibration,
    SampleLimit,
    labelled_sample,
    sigmoid,
)


def test_sample_respects_limits_and_weights_sum_to_class_sizes(corpus, labels):
    texts = (
        [f"{n:04}" for n in range(900)]
        + [f"{n:040}" for n in range(90)]
        + ["rare", "x" * 999]
    )
    args = labels([0] * 900 + [1] * 90 + [2, 2]), SampleLimit(
        n_documents=20, n_bytes=200
    )
    sample = labelled_sample(corpus(texts), *args)
    label_stats = sample.groupBy("label").agg({"*": "count", "weight": "sum"})
    assert_rows_equal(
        label_stats.select("label", "count(1)", "sum(weight)"),
        [(0, 20, 900.0), (1, 5, 90.0), (2, 1, 2.0)],
    )
    assert_rows_equal(labelled_sample(corpus(texts).repartition(5), *args), sample)


def test_handles_null_conflicting_and_unmatched_labels(odd_docs, frame):
    rows = [(5, 0), (5, 1), (5, None), (6, None), (None, 1), (99, 1), (1, 0), (2, 0)]
    labels = frame("doc_id long, label int", rows).selectExpr("*", "'extra' as text")
    assert_rows_equal(
        labelled_sample(odd_docs, labels, SampleLimit()),
        [(5, 1, 1.0, "the greatest text"), (1, 0, 2.0, "")],
    )


def test_raises_on_too_many_distinct_labels(corpus, labels):
    with pytest.raises(ValueError, match="different labels"):
        labelled_sample(
            corpus(["text"] * 300), labels(range(MAX_LABELS + 1)), SampleLimit()
        )


def test_calibration_recovers_probabilities_after_negative_downsampling():
    rng = np.random.default_rng(1)
    scores = rng.normal(5, 2, (40_000, 1))
    probabilities = sigmoid(1.5 * scores[:, 0] - 9)
    labels = rng.random(len(scores)) < probabilities
    in_sample = labels | (rng.random(len(scores)) < 0.25)
    calibration = Calibration.fit(
        scores[in_sample], labels[in_sample], np.where(labels, 1.0, 4.0)[in_sample]
    )
    assert np.abs(calibration(scores) - probabilities).max() < 0.02


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_by_key(batch):
        keys, counts = np.unique(batch["key"], return_counts=True)
        return {"key": keys, "count": counts}

    df = spark.range(60_000).selectExpr("if(id < 30000, 0, id % 700) as key")
    assert_rows_equal(
        map_groups(df, "key", count_by_key, "key long, count long", 500),
        df.groupBy("key").count(),
    )
