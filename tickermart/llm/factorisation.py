"""A factorisation machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a short vector of latent factors. A pairwise interaction is weighted by
the dot product of the two vectors. The sum over all pairs equals (square of sum - sum of squares) / 2, so
scoring a row is linear rather than quadratic in its number of features.
"""

from dataclasses import dataclass

import numpy as np

from tickermart.llm.arrays import sigmoid
from tickermart.llm.training import Features

_BATCH_SIZE = 64
_MIN_STEPS = 150
_LEARNING_RATE = 0.1
_L2_PENALTY = 1e-4
_INIT_STD = 0.01
# Initial value of AdaGrad's squared-gradient accumulator. Prevents a full-size update for a word seen only once.
_INITIAL_ACCUMULATOR = 1e-4


@dataclass(frozen=True)
class FactorisationMachine:
    """A binary classifier. `parameters` has one row per feature: its linear weight, then its latent factors."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls, rows: Features, labels: np.ndarray, n_features: int, rank: int, epochs: int
    ) -> "FactorisationMachine":
        """Minimise the log loss with AdaGrad, using a fixed seed. With no training rows, the model predicts 0.5."""
        model = cls(np.zeros((n_features, 1 + rank), np.float32))
        if not len(rows):
            return model
        rng = np.random.default_rng(0)
        seen_ids = np.unique(rows.columns.values)
        model.parameters[seen_ids, 1:] = rng.normal(0, _INIT_STD, (len(seen_ids), rank))
        accumulator = np.full_like(model.parameters, _INITIAL_ACCUMULATOR)
        for batch in rng.integers(
            len(rows),
            size=(max(epochs * len(rows) // _BATCH_SIZE, _MIN_STEPS), _BATCH_SIZE),
        ):
            active_ids, gradient = model.gradient(rows.take(batch), labels[batch])
            gradient += _L2_PENALTY * model.parameters[active_ids]
            accumulator[active_ids] += gradient**2
            model.parameters[active_ids] -= (
                _LEARNING_RATE * gradient / np.sqrt(accumulator[active_ids])
            )
        return model

    def logits(self, rows: Features) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(
        self, rows: Features, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature ids and the gradient of the mean log loss with respect to their parameters."""
        logits, terms, sums = self._forward(rows)
        row_indices = rows.columns.owners
        logit_grads = sums[row_indices] - terms
        logit_grads[:, 0] = 1
        errors = ((sigmoid(logits) - labels) / len(rows))[row_indices] * rows.values
        active_ids, inverse = np.unique(rows.columns.values, return_inverse=True)
        return active_ids, np.column_stack(
            [np.bincount(inverse, errors * grad) for grad in logit_grads.T]
        )

    def _forward(self, rows: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, each sparse entry's parameters scaled by its value, and those terms summed per row."""
        terms = self.parameters.take(rows.columns.values, axis=0) * rows.values[:, None]
        sums = rows.columns.holding(terms).sums(np.float64)
        sum_of_squares = rows.columns.holding(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:])
        ).sums(np.float64)
        return (
            sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2,
            terms,
            sums,
        )
