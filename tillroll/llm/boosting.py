"""Gradient-boosted decision trees for binary classification on small integer features.

Each tree takes a Newton step on the logistic loss, with splits found from histograms (Friedman
2001; Chen and Guestrin 2016). A model is a few arrays, so it is cheap to apply inside a task.
"""

from typing import NamedTuple

import numpy as np

from tillroll.llm.training import sigmoid

N_FEATURE_BINS = 64
L2_PENALTY = 1.0


class Tree(NamedTuple):
    """A full binary tree. Node n has children 2n and 2n + 1, and the root is node 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(samples), int)
        for _ in range(len(self.leaves).bit_length() - 1):
            nodes = self.children(nodes, samples)
        return self.leaves[nodes - len(self.leaves)]

    def children(self, nodes: np.ndarray, samples: np.ndarray) -> np.ndarray:
        return 2 * nodes + (
            samples[np.arange(len(samples)), self.features[nodes]]
            > self.thresholds[nodes]
        )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    lr: float = 0.3,
) -> list[Tree]:
    """Fit a boosted tree ensemble. Feature values are capped at ``N_FEATURE_BINS - 1``."""
    samples = np.minimum(samples, N_FEATURE_BINS - 1)
    trees, margins = [], np.zeros(len(samples))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(samples, labels - probs, probs * (1 - probs), depth, lr)
        )
        margins += trees[-1].predict(samples)
    return trees


def predict_log_odds(trees: list[Tree], samples: np.ndarray) -> np.ndarray:
    return sum((tree.predict(samples) for tree in trees), np.zeros(len(samples)))


def _grow_tree(
    samples: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    lr: float,
) -> Tree:
    tree = Tree(np.zeros(2**depth, int), np.zeros(2**depth, int), np.zeros(2**depth))
    nodes, n_features = np.ones(len(samples), int), samples.shape[1]
    feature_bins = samples + N_FEATURE_BINS * np.arange(n_features)
    for level in range(depth):
        n_nodes = 2**level
        bins = (
            feature_bins + (N_FEATURE_BINS * n_features * (nodes - n_nodes))[:, None]
        ).ravel()
        grad_sum, hess_sum = [
            np.bincount(
                bins, values.repeat(n_features), n_nodes * n_features * N_FEATURE_BINS
            )
            .reshape(n_nodes, n_features, N_FEATURE_BINS)
            .cumsum(axis=2)
            for values in (gradients, hessians)
        ]
        gains = grad_sum**2 / (hess_sum + L2_PENALTY)
        gains += (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + L2_PENALTY
        )
        best = gains[..., :-1].reshape(n_nodes, -1).argmax(axis=1)
        split = slice(n_nodes, 2 * n_nodes)
        tree.features[split], tree.thresholds[split] = np.divmod(
            best, N_FEATURE_BINS - 1
        )
        nodes = tree.children(nodes, samples)
    grad_sum, hess_sum = [
        np.bincount(nodes - 2**depth, values, 2**depth)
        for values in (gradients, hessians)
    ]
    tree.leaves[:] = lr * grad_sum / (hess_sum + L2_PENALTY)
    return tree
