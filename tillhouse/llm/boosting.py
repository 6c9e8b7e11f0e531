"""A gradient-boosted tree binary classifier, small enough to evaluate during a text scan.

Spark ML's trees score DataFrame rows, which would require exploding each text into candidates
and joining the predictions back. This model scores an array of candidates within the same task.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 256


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order, one per array row, over feature values from 0 to 255.

    A sample goes to the right child if its feature value exceeds the node's threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of class 1, traversing all trees level by level."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        node_indices = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features[trees, node_indices], axis=1
            )
            node_indices = (
                2 * node_indices + 1 + (values > self.thresholds[trees, node_indices])
            )
        return _sigmoid(self.leaves[trees, node_indices - n_internal].sum(axis=1))

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
        penalty: float = 1.0,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the log loss, using level-wise histogram-based splits."""
        n_internal = 2**depth - 1
        features = np.zeros((n_trees, n_internal), np.int64)
        thresholds = np.zeros((n_trees, n_internal), np.int64)
        leaves = np.zeros((n_trees, n_internal + 1))
        margins = np.zeros(len(samples))
        columns = np.ascontiguousarray(samples.T, np.int64)
        for tree in range(n_trees):
            probs = _sigmoid(margins)
            gradients, hessians = labels - probs, probs * (1 - probs)
            node_indices = np.zeros(len(samples), np.int64)
            for n_nodes in 2 ** np.arange(depth):
                feature, threshold = _find_best_splits(
                    columns, node_indices, n_nodes, gradients, hessians, penalty
                )
                level = slice(n_nodes - 1, 2 * n_nodes - 1)
                features[tree, level], thresholds[tree, level] = feature, threshold
                values = samples[np.arange(len(samples)), feature[node_indices]]
                node_indices = 2 * node_indices + (values > threshold[node_indices])
            grad_sum, hess_sum = (
                np.bincount(node_indices, weights, n_internal + 1)
                for weights in (gradients, hessians)
            )
            leaves[tree] = learning_rate * grad_sum / (hess_sum + penalty)
            margins += leaves[tree, node_indices]
        return cls(features, thresholds, leaves)


def _find_best_splits(
    columns: np.ndarray,
    node_indices: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the best feature and threshold per node in a level; with no gain, samples go left."""
    best_gain = np.full(n_nodes, 1e-6)
    features = np.zeros(n_nodes, np.int64)
    thresholds = np.full(n_nodes, _BINS)
    for feature, column in enumerate(columns):
        n_bins = int(column.max(initial=0)) + 1
        bin_indices = node_indices * n_bins + column
        grad_sum, hess_sum = (
            np.bincount(bin_indices, weights, n_nodes * n_bins)
            .reshape(n_nodes, n_bins)
            .cumsum(axis=1)
            for weights in (gradients, hessians)
        )
        left_score = grad_sum**2 / (hess_sum + penalty)
        right_score = (grad_sum[:, -1:] - grad_sum) ** 2 / (
            hess_sum[:, -1:] - hess_sum + penalty
        )
        gains = left_score + right_score - left_score[:, -1:]
        is_better = gains.max(axis=1) > best_gain
        best_gain[is_better], features[is_better] = (
            gains.max(axis=1)[is_better],
            feature,
        )
        thresholds[is_better] = gains.argmax(axis=1)[is_better]
    return features, thresholds


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
