"""Logistic regression for the small models that map an operator's features to a probability."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior: Sequence[float],
    pull: float,
) -> tuple[float, ...]:
    """Fit coefficients that minimize the weighted log loss with L2 regularization towards ``prior``.

    The penalty is ``pull / 2`` times the squared distance from ``prior``, so with no examples the result is the
    prior. Uses Newton's method with backtracking: each step is halved until it lowers the loss.
    """
    prior_coefs = np.array(prior, float)

    def compute_loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return weights @ (
            np.logaddexp(0, logits) - targets * logits
        ) + pull / 2 * np.sum((candidate - prior_coefs) ** 2)

    coefs = prior_coefs
    while True:
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        gradient = features.T @ (weights * (probs - targets)) + pull * (
            coefs - prior_coefs
        )
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + pull * np.eye(len(prior_coefs))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(coefs)
        while compute_loss(coefs - step) >= current_loss:
            if np.abs(step).max() < 1e-8:
                return tuple(coefs.round(6).tolist())
            step /= 2
        coefs = coefs - step
