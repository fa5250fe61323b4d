"""Gradient-boosted trees with logistic loss, for a bounded training sample.

Trees are plain arrays, so the task that parses a page also scores it without shuffling DOM nodes.
"""

from dataclasses import dataclass

import numpy as np

N_TREES, DEPTH, BINS = 120, 6, 24
LEARNING_RATE, L2 = 0.2, 1.0
ROWS_PER_TREE, FEATURE_SHARE = 8000, 0.4


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i`` and ``2i + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, feature_matrix: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> "BoostedTrees":
        """Fit the ensemble on a ``feature_matrix`` of shape (n_features, n_rows).

        Each tree uses a random subset of the features and rows sampled by gradient magnitude.
        """
        rng = np.random.default_rng(seed)
        bin_edges = np.quantile(
            feature_matrix, np.arange(BINS - 1) / (BINS - 1), axis=1, method="lower"
        ).T
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, feature_matrix)],
            np.uint8,
        )
        margins, trees = np.zeros(len(labels)), []
        for _ in range(N_TREES):
            probabilities = 1 / (1 + np.exp(-margins))
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            importance = np.abs(gradients) + np.abs(gradients).mean() / 4
            sampling_probs = np.minimum(
                importance * ROWS_PER_TREE / importance.sum(), 1
            )
            sampled_rows = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
            sampled_features = rng.permutation(len(feature_matrix))[
                : int(np.ceil(FEATURE_SHARE * len(feature_matrix)))
            ]
            weighted_derivatives = (
                values[sampled_rows] / sampling_probs[sampled_rows]
                for values in (gradients, hessians)
            )
            features, bins, leaves = _grow_tree(
                binned[np.ix_(sampled_features, sampled_rows)], *weighted_derivatives
            )
            trees.append(
                (
                    sampled_features[features],
                    bin_edges[sampled_features[features], bins],
                    leaves,
                )
            )
            margins += _predict_tree(feature_matrix, *trees[-1])
        return cls(*map(np.array, zip(*trees)))

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        trees = zip(self.features, self.thresholds, self.leaves)
        return sum(_predict_tree(feature_matrix, *tree) for tree in trees)


def _predict_tree(
    feature_matrix: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    values = feature_matrix.ravel()
    rows = np.arange(feature_matrix.shape[1])
    feature_offsets = features * len(rows)
    nodes = np.ones_like(rows)
    for _ in range(DEPTH):
        nodes = 2 * nodes + (values[feature_offsets[nodes] + rows] > thresholds[nodes])
    return leaves[nodes - len(leaves)]


def _grow_tree(
    binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> tuple:
    """Grow one tree; return each split's feature and highest left bin, and each leaf's value."""
    n_features, n_rows = binned.shape
    features, bins = np.zeros((2, 1 << DEPTH), np.int64)
    flat_bins = binned + BINS * np.arange(n_features)[:, None]
    weights = [np.tile(values, n_features) for values in (gradients, hessians)]
    nodes = np.zeros(n_rows, np.int64)
    for n_nodes in 1 << np.arange(DEPTH):
        histogram_indices = (flat_bins + nodes * n_features * BINS).ravel()
        histograms = (
            np.bincount(histogram_indices, values, n_nodes * n_features * BINS)
            for values in weights
        )
        g, h = (
            values.reshape(n_nodes, n_features, BINS).cumsum(axis=2)
            for values in histograms
        )
        gains = g**2 / (h + L2) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + L2)
        best_splits = np.divmod(
            gains[..., :-1].reshape(n_nodes, -1).argmax(axis=1), BINS - 1
        )
        features[n_nodes : 2 * n_nodes], bins[n_nodes : 2 * n_nodes] = best_splits
        nodes = 2 * nodes + (
            binned[best_splits[0][nodes], np.arange(n_rows)] > best_splits[1][nodes]
        )
    g, h = (np.bincount(nodes, values, 1 << DEPTH) for values in (gradients, hessians))
    return features, bins, -LEARNING_RATE * g / (h + L2)
