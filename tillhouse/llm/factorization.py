"""A factorisation machine (Rendle 2010) for binary classification on sparse features."""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import lengths_to_offsets, ragged_indices

_BATCH_SIZE = 128
# Small datasets train for extra epochs, so that the optimiser runs about this many steps.
_MIN_STEPS = 200
_LEARNING_RATE = 0.05
_INIT_SCALE = 0.01


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format. Every row has at least one entry."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = ragged_indices(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.indices[entry_indices],
            self.values[entry_indices],
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum each row's entries along the last axis."""
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)


@dataclass
class FactorizationMachine:
    """A linear model plus pairwise feature interactions weighted by dot products of ``factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of class 1 for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # The sum over all pairs equals (square of the sum - sum of the squares) / 2.
        factor_terms = np.take(self.factors, rows.indices, axis=1) * rows.values
        factor_sums = rows.sums(factor_terms)
        interactions = 0.5 * (factor_sums**2 - rows.sums(factor_terms**2)).sum(axis=0)
        logits = (
            self.bias
            + rows.sums(self.weights[rows.indices] * rows.values)
            + interactions
        )
        return (
            0.5 + 0.5 * np.tanh(0.5 * logits.astype(float)),
            factor_terms,
            factor_sums,
        )

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        epochs: int,
        penalty: float,
        seed: int,
    ) -> "FactorizationMachine":
        """Minimise log loss with an L2 ``penalty`` using AdaGrad on shuffled mini-batches.

        If either class has no examples, training is skipped and the model predicts the smoothed
        prior of class 1 for every row, which is 0.5 for an empty training set.
        """
        n_positives = int(labels.sum())
        prior_log_odds = float(
            np.log((n_positives + 1) / (len(labels) - n_positives + 1))
        )
        parameters = np.zeros((rank + 1, n_features), np.float32)
        model = cls(prior_log_odds, parameters[0], parameters[1:])
        if n_positives in (0, len(labels)):
            return model
        rng = np.random.default_rng(seed)
        observed_features = np.unique(rows.indices)
        model.factors[:, observed_features] = rng.normal(
            0, _INIT_SCALE, (rank, len(observed_features))
        )
        grad_sq_sums = np.ones_like(parameters)
        bias_grad_sq_sum = 1.0
        n_batches = -(-len(labels) // _BATCH_SIZE)
        for _ in range(max(epochs, _MIN_STEPS // n_batches)):
            for batch in np.array_split(rng.permutation(len(labels)), n_batches):
                active_features, gradient, bias_gradient = model._gradient(
                    rows.take(batch), labels[batch]
                )
                gradient += penalty * len(batch) * parameters[:, active_features]
                grad_sq_sums[:, active_features] += gradient**2
                parameters[:, active_features] -= (
                    _LEARNING_RATE
                    * gradient
                    / np.sqrt(grad_sq_sums[:, active_features])
                )
                bias_grad_sq_sum += bias_gradient**2
                model.bias -= _LEARNING_RATE * bias_gradient / bias_grad_sq_sum**0.5
        return model

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the active features, their weight and factor gradients, and the bias gradient."""
        probabilities, factor_terms, factor_sums = self._forward(rows)
        errors = probabilities - labels
        lengths = np.diff(rows.offsets)
        weight_grads = np.repeat(errors, lengths) * rows.values
        factor_grads = weight_grads * (
            np.repeat(factor_sums, lengths, axis=1) - factor_terms
        )
        active_features, inverse_indices = np.unique(rows.indices, return_inverse=True)
        gradient = np.stack(
            [
                np.bincount(inverse_indices, grads)
                for grads in (weight_grads, *factor_grads)
            ]
        )
        return active_features, gradient, float(errors.sum())
