"""A linear-chain conditional random field with two tags, 0 for outside a span and 1 for inside.

All texts in a batch are concatenated into one chain, delimited by separator tokens fixed to tag 0.
The separators make the texts independent and provide their start and end transitions.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

N_WEIGHTS = 1 << 20
MAX_LOG_ODDS = 30


class SequenceBatch(NamedTuple):
    """Token sequences delimited by ``offsets``. Token i has the features ``features[kinds[i]]``."""

    features: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray


class Crf(NamedTuple):
    """Feature ``weights`` score tag 1, and ``transitions[a, b]`` scores tag b following tag a."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return the probability that each token is inside a span, given its whole text."""
        _, forward, backward = self._forward_backward(batch)
        odds = np.delete(forward * backward, _separator_positions(batch))
        return odds / (1 + odds)

    def gradients(
        self, batch: SequenceBatch, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the tags' log-likelihood: observed minus expected counts."""
        emissions, forward, backward = self._forward_backward(batch)
        left, right = [
            np.stack([np.ones_like(odds), odds])
            for odds in (forward, emissions * backward)
        ]
        pair_probs = (
            left[:, None, :-1]
            * np.exp(self.transitions)[..., None]
            * right[None, :, 1:]
        )
        pair_probs /= pair_probs.sum(axis=(0, 1))
        path = np.insert(tags.astype(int), batch.offsets, 0)
        observed = np.bincount(2 * path[:-1] + path[1:], minlength=4).reshape(2, 2)

        errors = np.delete(
            path - np.append(0, pair_probs[:, 1].sum(axis=0)),
            _separator_positions(batch),
        )
        errors = np.bincount(batch.kinds, errors, len(batch.features))
        weight_gradients = np.bincount(
            batch.features.ravel(), errors.repeat(batch.features.shape[1]), N_WEIGHTS
        )
        return weight_gradients, observed - pair_probs.sum(axis=2)

    def _forward_backward(
        self, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the emission, forward and backward odds of tag 1, including separator tokens."""
        log_odds = (
            self.weights[batch.features].sum(axis=1).clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)
        )
        emissions = np.insert(np.exp(log_odds)[batch.kinds], batch.offsets, 0)
        trans = np.exp(self.transitions)
        forward = _forward_messages(trans, emissions)
        next_odds = np.append(_forward_messages(trans.T, emissions[::-1])[-2::-1], 0)
        backward = (trans[1, 0] + trans[1, 1] * next_odds) / (
            trans[0, 0] + trans[0, 1] * next_odds
        )
        return emissions, forward, backward


def fit_crf(
    batches: Sequence[tuple[SequenceBatch, np.ndarray]],
    n_steps: int = 160,
    lr: float = 1.0,
) -> Crf:
    """Maximise the tag likelihood with mini-batch AdaGrad, initialised so that spans are rare."""
    crf = Crf(np.zeros(N_WEIGHTS), np.array([[0.0, -7.0], [0.0, -7.0]]))
    accumulators = [np.ones_like(parameters) for parameters in crf]
    for step in range(max(n_steps, len(batches)) if batches else 0):
        for parameters, accumulator, gradient in zip(
            crf, accumulators, crf.gradients(*batches[step % len(batches)])
        ):
            active = gradient.nonzero()
            accumulator[active] += gradient[active] ** 2
            parameters[active] += lr * gradient[active] / np.sqrt(accumulator[active])
    return crf


def _separator_positions(batch: SequenceBatch) -> np.ndarray:
    return batch.offsets + np.arange(len(batch.offsets))


def _forward_messages(transitions: np.ndarray, emissions: np.ndarray) -> np.ndarray:
    """Return the odds of tag 1 at each token, given the emissions up to that token."""
    (_, enter), (leave, stay) = transitions / transitions[0, 0]
    return _scan_odds(
        stay * emissions, enter * emissions, np.full(len(emissions), leave)
    )


def _scan_odds(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[i] = (a[i] x[i-1] + b[i]) / (c[i] x[i-1] + 1)`` from zero, as a parallel scan.

    Two such steps compose into one of the same form, so each level of recursion halves the chain.
    """
    if len(a) <= 1:
        return b
    (a0, b0, c0), (a1, b1, c1) = [
        [v[i : len(v) - 1 + i : 2] for v in (a, b, c)] for i in (0, 1)
    ]
    scale = 1 / (c1 * b0 + 1)
    odds = np.empty(len(a))
    odds[1::2] = _scan_odds(
        (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
    )
    prev_odds = np.append(0, odds[1:-1:2])
    odds[::2] = (a[::2] * prev_odds + b[::2]) / (c[::2] * prev_odds + 1)
    return odds
