"""A label model trained on noisy labeler votes, without ground truth (Raykar et al., 2010).

The prior probability that a candidate is positive is a logistic function of its features. Each labeler either
abstains or votes, and its reliability is the probability that its vote is correct. Expectation-maximisation
alternates between computing each candidate's posterior and updating the reliabilities and feature weights.
"""

from dataclasses import dataclass

import numpy as np

from tickermart.llm.arrays import sigmoid

# Priors: each labeler has a pseudo-count of 8 correct votes out of 10, and a candidate is unlikely to be positive.
_ASSUMED_RELIABILITY = 0.8
_ASSUMED_VOTES = 10
_ASSUMED_LOGIT = -1.0
# Labelers are assumed to be better than chance, which makes the two classes identifiable, but never perfect.
_RELIABILITY_RANGE = (0.55, 0.99)
# Scaled by the number of candidates, so that the features cannot dominate the votes on large datasets.
_L2_PENALTY = 0.01
_MAX_ROUNDS, _TOLERANCE = 500, 1e-8


@dataclass(frozen=True)
class SpanClassifier:
    """Models a span's log odds as the bias plus a weighted sum of its features and votes (1 or -1)."""

    bias: float
    trait_weights: np.ndarray
    reliabilities: np.ndarray

    @property
    def vote_weights(self) -> np.ndarray:
        return np.log(self.reliabilities / (1 - self.reliabilities))

    @classmethod
    def fit(
        cls, votes: np.ndarray, features: np.ndarray, counts: np.ndarray
    ) -> "SpanClassifier":
        """Fit on the distinct combinations of votes (0 means abstain) and features, weighted by candidate count."""
        design = np.column_stack([np.ones(len(features)), features])
        penalty = _L2_PENALTY * counts.sum() + _ASSUMED_VOTES
        # Using an upper bound on the Hessian guarantees that each step improves the fit.
        hessian_bound = (design.T * counts) @ design / 4 + penalty * np.eye(
            design.shape[1]
        )
        weights = np.zeros(design.shape[1])
        reliabilities = np.full(votes.shape[1], _ASSUMED_RELIABILITY)
        for _ in range(_MAX_ROUNDS):
            logits = _ASSUMED_LOGIT + design @ weights
            posterior = sigmoid(
                logits + votes @ np.log(reliabilities / (1 - reliabilities))
            )

            n_correct = (counts * posterior) @ (votes > 0) + (
                counts * (1 - posterior)
            ) @ (votes < 0)
            accuracies = (n_correct + _ASSUMED_RELIABILITY * _ASSUMED_VOTES) / (
                counts @ (votes != 0) + _ASSUMED_VOTES
            )
            reliability_delta = accuracies.clip(*_RELIABILITY_RANGE) - reliabilities
            step = np.linalg.solve(
                hessian_bound,
                (counts * (posterior - sigmoid(logits))) @ design - penalty * weights,
            )
            weights = weights + step
            reliabilities = reliabilities + reliability_delta
            if max(np.abs(step).max(), np.abs(reliability_delta).max()) < _TOLERANCE:
                break
        return cls(_ASSUMED_LOGIT + float(weights[0]), weights[1:], reliabilities)
