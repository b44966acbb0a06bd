"""Tests for the CRF against brute-force enumeration, and for toxicity scoring on held-out data."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.odd_corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows_equal
from tillroll.llm.crf import N_WEIGHTS, SequenceBatch, Crf, fit_crf
from tillroll.llm.queries import toxicity_scores
from tillroll.llm.toxicity import fit_toxicity, score_toxicity

# Synthetic insults invented for these tests.
TOXIC_WORDS = ["grubnose", "zogwit", "blatherfop", "snivelpuss"]


def make_random_crf(lengths: list[int]) -> tuple[Crf, SequenceBatch]:
    rng = np.random.default_rng(sum(lengths))
    batch = SequenceBatch(
        rng.integers(0, 6, (4, 2)),
        rng.integers(0, 4, sum(lengths)),
        np.cumsum([0, *lengths]),
    )
    return Crf(np.resize(rng.normal(size=6), N_WEIGHTS), rng.normal(size=(2, 2))), batch


def compute_path_probabilities(
    crf: Crf, batch: SequenceBatch
) -> tuple[np.ndarray, np.ndarray]:
    paths = np.array(list(product((0, 1), repeat=len(batch.kinds))))
    scores = paths @ crf.weights[batch.features].sum(axis=1)[batch.kinds]
    for start, end in pairwise(batch.offsets):
        padded = np.pad(paths[:, start:end], ((0, 0), (1, 1)))
        scores += crf.transitions[padded[:, :-1], padded[:, 1:]].sum(axis=1)
    return paths, np.exp(scores) / np.exp(scores).sum()


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(3):
        words.insert(rng.randrange(60), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(corpus, labels):
    texts = [
        generate_text(seed, 60) if seed % 4 else generate_toxic_text(seed)
        for seed in range(160)
    ]
    return fit_toxicity(corpus(texts), labels([1, 0, 0, 0] * 40))


@pytest.mark.parametrize("lengths", [[1], [2], [9], [3, 0, 1, 6]])
def test_marginals_match_brute_force_enumeration(lengths):
    crf, batch = make_random_crf(lengths)
    paths, probabilities = compute_path_probabilities(crf, batch)
    assert np.allclose(crf.marginals(batch), probabilities @ paths)


def test_log_likelihood_gradients_match_finite_differences():
    crf, batch = make_random_crf([4, 3])
    paths, probabilities = compute_path_probabilities(crf, batch)
    for parameters, gradient in zip(crf, crf.gradients(batch, paths[45])):
        for i in range(4):
            parameters.flat[i] += 1e-6
            numerical_gradient = (
                np.log(
                    compute_path_probabilities(crf, batch)[1][45] / probabilities[45]
                )
                / 1e-6
            )
            parameters.flat[i] -= 1e-6
            assert gradient.flat[i] == pytest.approx(numerical_gradient, abs=1e-4)


def test_transitions_capture_context_dependent_toxicity():
    # Word 2 is tagged as toxic only when it follows word 1.
    batch = SequenceBatch(
        np.arange(3)[:, None], np.tile([0, 1, 2, 0, 0, 2, 0], 50), np.array([0, 350])
    )
    tags = np.tile([0, 1, 1, 0, 0, 0, 0], 50)
    assert np.array_equal(fit_crf([(batch, tags)]).marginals(batch) > 0.5, tags)


def test_spans_are_byte_offsets_of_toxic_words(corpus, model):
    texts = [
        f"{generate_text(900, 20_000)} ZOGWIT, ö grubnose! {generate_text(901, 5)} snivelpuss",
        generate_text(902, 20_000),
    ]
    toxic, clean = sorted(score_toxicity(corpus(texts), model).collect())
    flagged_words = [texts[0].encode()[span.start : span.end] for span in toxic.spans]
    assert flagged_words == [b"ZOGWIT", b"grubnose", b"snivelpuss"]
    assert toxic.score > 0.9 and clean.score < 0.1 and not clean.spans


def test_handles_edge_case_documents(odd_docs, labels, model):
    scores = {
        row.doc_id: row.score for row in score_toxicity(odd_docs, model).collect()
    }
    assert scores.keys() == EDGE_CASE_TEXTS.keys() and all(
        0 <= score < 0.3 for score in scores.values()
    )
    assert score_toxicity(odd_docs.limit(0), model).isEmpty()
    untrained_scores = score_toxicity(
        odd_docs, fit_toxicity(odd_docs, labels([None, 7]))
    )
    assert_rows_equal(
        untrained_scores,
        [(i, 0.0 if i in (1, 2, 3) else 0.5, []) for i in EDGE_CASE_TEXTS],
    )


def test_scores_are_low_without_toxic_training_examples(corpus, labels):
    docs = corpus(
        [generate_text(seed, 10 * seed) for seed in range(20)]
        + [generate_text(99, 50_000)]
    )
    scores = score_toxicity(docs, fit_toxicity(docs, labels([0] * 20)))
    assert scores.filter("score < 0.1").count() == 21


def test_annotated_spans_override_derived_tags(corpus, labels, frame):
    texts = [
        f"{generate_text(seed, 30)} {'zogwit ö grubnose' * (seed % 2)}"
        for seed in range(60)
    ]
    starts = [
        (doc_id, text.encode().find(b"zogwit")) for doc_id, text in enumerate(texts)
    ][1::2]
    spans = frame(
        "doc_id long, start int, end int",
        [(i, start, start + 6) for i, start in starts],
    )
    model = fit_toxicity(corpus(texts), labels([0, 1] * 30), spans)
    prediction = score_toxicity(corpus(["grubnose kalo zogwit"]), model).first()
    assert prediction.score > 0.9 and [span[:2] for span in prediction.spans] == [
        (14, 20)
    ]


def test_held_out_recall_on_sample_corpus(spark, sample_dir, sample):
    rows = toxicity_scores(spark, sample_dir).collect()
    true_labels = sample("labels", "toxic")
    assert {r.doc_id: r.held_out for r in rows} == {
        i: zlib.crc32(b"%d" % i) % 4 == 2 for i in sample("documents", "text")
    }
    for label, min_recall in ((0, 0.97), (1, 0.85)):
        class_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) > min_recall
