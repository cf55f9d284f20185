"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

Sequences are concatenated in flat arrays, and ``offsets`` holds the start of each and the end of the last.
A labelling's score is the sum of the emissions at positions labelled 1, plus ``coupling`` per equal adjacent pair.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from deskmill.llm.fitting import minimize, sigmoid


class LinearChainCrf(NamedTuple):
    """CRF parameters: feature weights, the bias towards label 1 and the transition score for equal adjacent labels."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its full sequence."""
        emissions = features @ self.weights + self.bias
        return sigmoid(emissions + sum(messages(emissions, offsets, self.coupling)))


def messages(
    emissions: np.ndarray, offsets: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward and backward messages into each position, as log-odds of label 1."""
    backward = _forward(emissions[::-1], len(emissions) - offsets[::-1], coupling)
    return _forward(emissions, offsets, coupling), backward[::-1]


def _forward(emissions: np.ndarray, offsets: np.ndarray, coupling: float) -> np.ndarray:
    incoming = np.zeros(len(emissions))
    positions, ends = offsets[:-1] + 1, offsets[1:]
    while (active := positions < ends).any():
        positions, ends = positions[active], ends[active]
        belief = incoming[positions - 1] + emissions[positions - 1]
        incoming[positions] = np.logaddexp(belief + coupling, 0) - np.logaddexp(
            belief, coupling
        )
        positions = positions + 1
    return incoming


def log_likelihood(
    model: LinearChainCrf, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log-likelihood of the labels and its gradient with respect to weights, bias and coupling."""
    coupling = model.coupling
    emissions = features @ model.weights + model.bias
    forward, backward = messages(emissions, offsets, coupling)
    non_initial = np.setdiff1d(np.arange(len(labels)), offsets, assume_unique=True)

    # By the chain rule, each label is conditioned on the previous label and on the current and later emissions.
    conditional_logits = emissions + backward
    conditional_logits[non_initial] += coupling * (2 * labels[non_initial - 1] - 1)
    log_prob = -np.logaddexp(0, (1 - 2 * labels) * conditional_logits).sum()

    left = (emissions + forward)[non_initial - 1]
    right = (emissions + backward)[non_initial]
    agreement_probs = sigmoid(
        coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    )
    residuals = labels - sigmoid(emissions + forward + backward)
    coupling_gradient = (
        labels[non_initial] == labels[non_initial - 1]
    ).sum() - agreement_probs.sum()
    return log_prob, np.array(
        [*(residuals @ features), residuals.sum(), coupling_gradient]
    )


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float = 1.0
) -> LinearChainCrf:
    """Fit by maximum likelihood with an L2 ``penalty`` on standardised weights. Empty input yields zero weights."""
    num_samples, num_features = features.shape
    if not num_samples:
        return LinearChainCrf(np.zeros(num_features), 0.0, 0.0)
    # Floor the standard deviation so that near-constant features do not get very large weights.
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    standardised = (features - mean) / scale

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_prob, gradient = log_likelihood(
            LinearChainCrf(params[:-2], *params[-2:]), standardised, labels, offsets
        )
        return (penalty * params @ params / 2 - log_prob) / num_samples, (
            penalty * params - gradient
        ) / num_samples

    best_params = minimize(loss, np.zeros(num_features + 2))
    weights = best_params[:-2] / scale
    return LinearChainCrf(
        weights, float(best_params[-2] - weights @ mean), float(best_params[-1])
    )
