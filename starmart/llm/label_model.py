"""Weak supervision: fit a label model from labeler votes, without ground-truth spans.

Both steps use the corpus frequency of each vote pattern. The number of patterns is bounded by a
function of the number of labelers, regardless of corpus size.
"""

import numpy as np

from starmart.llm.arrays import sigmoid

# Prior accuracy of each labeler, and the strength of that prior as a pseudocount of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
# Assume labelers are imperfect but better than chance, which also makes the classes identifiable.
_RELIABILITY_RANGE = 0.55, 0.995
_L2_PENALTY = 1.0
_TOLERANCE = 1e-7


def compute_vote_weights(reliabilities: np.ndarray) -> np.ndarray:
    """Compute the contribution of each labeler's vote to the log-odds of PII."""
    return np.log(reliabilities / (1 - reliabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, known_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation (Dawid and Skene, 1979) on rows of votes weighted by `counts`.

    Returns each labeler's accuracy and the posterior probability that each row is positive. Rows
    flagged in `known_positive` are fixed at probability 1.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    n_votes = counts @ (votes != 0)
    while True:
        posterior = np.where(
            known_positive, 1, sigmoid(votes @ compute_vote_weights(reliabilities))
        )
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        updated = (n_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            n_votes + PRIOR_VOTES
        )
        updated = updated.clip(*_RELIABILITY_RANGE)
        if np.abs(updated - reliabilities).max() < _TOLERANCE:
            return updated, posterior
        reliabilities = updated


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights on soft targets, with L2 regularisation towards `prior`."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        cross_entropy = counts @ (np.logaddexp(0, logits) - targets * logits)
        return cross_entropy + _L2_PENALTY / 2 * ((weights - prior) ** 2).sum()

    weights = prior
    while True:
        predicted = sigmoid(features @ weights)
        gradient = (counts * (predicted - targets)) @ features + _L2_PENALTY * (
            weights - prior
        )
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(prior)), gradient)
        # Backtracking line search: halve the Newton step until the loss decreases.
        while np.abs(step).max() >= _TOLERANCE and compute_loss(
            weights - step
        ) >= compute_loss(weights):
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            return weights
        weights = weights - step
