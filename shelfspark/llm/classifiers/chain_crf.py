"""A binary linear-chain conditional random field (CRF), vectorized over many chains.

Based on Lafferty, McCallum and Pereira (2001). The score of a label sequence is the sum of the
emission scores of items labelled 1, plus the transition weight ``cohesion`` for each adjacent pair
with the same label. An item's emission score is linear in its own features and those of the
previous and next items. With two labels, each forward or backward message is a scalar log odds.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from shelfspark.llm.arrays import sigmoid


class ChainLayout:
    """Chain boundaries and neighbour indices for a flat array of items."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        self._firsts = offsets[longest_first]
        self._lasts = offsets[longest_first + 1] - 1
        steps = np.arange(1, lengths.max(initial=0))
        self._unfinished = np.searchsorted(-lengths[longest_first], -steps)
        self.previous = np.arange(offsets[-1]) - 1
        self.next = np.arange(offsets[-1]) + 1
        self.previous[self._firsts], self.next[self._lasts] = self._firsts, self._lasts

    def with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """Append the previous and next items' features and a bias term to each item's features.

        At a chain boundary, the item's own features replace those of the missing neighbour.
        """
        bias = np.ones((len(features), 1), features.dtype)
        return np.hstack([features, features[self.previous], features[self.next], bias])

    def forward_backward(
        self, emissions: np.ndarray, cohesion: float
    ) -> list[np.ndarray]:
        """Return each item's forward and backward log odds, both including its own emission."""
        passes = []
        for starts, direction in ((self._firsts, 1), (self._lasts, -1)):
            log_odds = emissions.copy()
            for step, active_count in enumerate(self._unfinished):
                indices = starts[:active_count] + direction * step
                current = log_odds[indices]
                message = np.logaddexp(current + cohesion, 0) - np.logaddexp(
                    current, cohesion
                )
                log_odds[indices + direction] += message
            passes.append(log_odds)
        return passes


@dataclass(frozen=True)
class ChainCrf:
    """A fitted CRF with emission ``weights`` and the transition weight ``cohesion``."""

    weights: np.ndarray
    cohesion: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        l2: float = 1.0,
    ) -> "ChainCrf":
        """Maximize the conditional likelihood of the labels under a Gaussian prior (L2 penalty)."""
        chains = ChainLayout(offsets)
        inputs = chains.with_neighbours(features.astype(np.float64))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls(params[:-1], params[-1]).loss(inputs, labels, chains)
            return loss + l2 * params @ params / 2, gradient + l2 * params

        best_params = _minimise_bfgs(objective, np.zeros(inputs.shape[1] + 1))
        return cls(best_params[:-1], float(best_params[-1]))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1."""
        chains = ChainLayout(offsets)
        current, previous, following = (
            features @ w for w in self.weights[:-1].reshape(3, -1)
        )
        emissions = (
            current
            + previous[chains.previous]
            + following[chains.next]
            + self.weights[-1]
        )
        forward, backward = chains.forward_backward(emissions, self.cohesion)
        return sigmoid(forward + backward - emissions)

    def loss(
        self, inputs: np.ndarray, labels: np.ndarray, chains: ChainLayout
    ) -> tuple[float, np.ndarray]:
        """Return the negative log likelihood and its gradient (weights first, then cohesion)."""
        emissions = inputs @ self.weights
        cohesion = self.cohesion
        forward, backward = chains.forward_backward(emissions, cohesion)
        has_next = chains.next != np.arange(len(labels))
        left = np.flatnonzero(has_next)
        agreements = np.count_nonzero(labels[left] == labels[left + 1])
        log_partition = np.logaddexp(forward, cohesion * has_next).sum()

        alpha, beta = forward[left], backward[left + 1]
        agree_probs = sigmoid(
            cohesion + np.logaddexp(0, alpha + beta) - np.logaddexp(alpha, beta)
        )
        errors = sigmoid(forward + backward - emissions) - labels
        gradient = np.append(errors @ inputs, agree_probs.sum() - agreements)
        return log_partition - emissions @ labels - cohesion * agreements, gradient


def _minimise_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 300,
) -> np.ndarray:
    """Minimize a low-dimensional, strictly convex function by BFGS with backtracking line search."""
    value, gradient = objective(params)
    inverse_hessian = identity = np.eye(len(params))
    for _ in range(max_steps):
        step = -inverse_hessian @ gradient
        if -gradient @ step <= 1e-7 * max(value, 1):
            break
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 4
        gradient_delta = trial[1] - gradient
        projection = identity - np.outer(step, gradient_delta) / (step @ gradient_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T
        inverse_hessian += np.outer(step, step) / (step @ gradient_delta)
        params, (value, gradient) = params + step, trial
    return params
