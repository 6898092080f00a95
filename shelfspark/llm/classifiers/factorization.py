"""A factorization machine over sparse binary features, based on Rendle (2010).

An example's log odds are the sum of a bias, a weight for each active feature, and the dot product
of the latent factors of each pair of active features. The pairwise interactions are computed in
linear time as half the difference between the square of the sum and the sum of the squares.
"""

from dataclasses import dataclass

import numpy as np

from shelfspark.llm.arrays import list_sums, parent_indices, sigmoid


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorization machine.

    The penalties are L1 regularization strengths, in nats per unit of weight or factor. Each step
    randomly drops a ``dropout`` fraction of the features, so that a feature learns to be predictive
    without the features it usually co-occurs with.
    """

    rank: int = 4
    weight_penalty: float = 0.25
    factor_penalty: float = 1.0
    dropout: float = 0.3
    steps: int = 300
    learning_rate: float = 0.2


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model with a global bias, plus a weight and a latent factor vector per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        feature_count: int,
        config: TrainingConfig,
    ) -> "FactorizationMachine":
        """Minimize the logistic loss on examples given as a ragged array of feature indices.

        Each Adam update is followed by an L1 proximal step. This zeroes out most features, so long
        examples are not penalized for their length.
        """
        # Row 0 holds the bias; every other row holds a feature's weight followed by its factors.
        params = np.zeros((1 + feature_count, 1 + config.rank))
        params[0, 0] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        rng = np.random.default_rng(0)
        params[1:, 1:] = rng.normal(0, 0.1, (feature_count, config.rank))
        penalties = np.array(
            [config.weight_penalty] + [config.factor_penalty] * config.rank
        )
        example_ids = parent_indices(offsets)
        gradient = np.zeros_like(params)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)

        for step in range(1, config.steps + 1):
            model = cls(params[0, 0], params[1:, 0], params[1:, 1:])
            active = np.flatnonzero(rng.random(len(features)) >= config.dropout)
            active_features = features[active]
            active_examples = example_ids[active]
            log_odds, factor_sums = model._evaluate(
                active_features, np.searchsorted(active, offsets)
            )
            errors = sigmoid(log_odds) - labels
            gradient[0, 0] = errors.sum()
            for col, grads in enumerate([errors, *(errors * factor_sums.T)]):
                gradient[1:, col] = np.bincount(
                    active_features, grads[active_examples], feature_count
                )
            gradient[1:, 1:] -= gradient[1:, :1] * model.factors

            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            learning_rate = config.learning_rate * min(1, 2 - 2 * step / config.steps)
            step_sizes = learning_rate / (np.sqrt(second_moment / (1 - 0.99**step)) + 1)
            params -= step_sizes * first_moment / (1 - 0.9**step)
            shrinkage = step_sizes[1:] * penalties
            params[1:] -= params[1:].clip(-shrinkage, shrinkage)
        return cls(float(params[0, 0]), params[1:, 0], params[1:, 1:])

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each example's predicted probability of label 1."""
        return sigmoid(self._evaluate(features, offsets)[0])

    def _evaluate(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sums = list_sums(self.factors.take(features, axis=0), offsets)
        unary = self.weights - (self.factors**2).sum(axis=1) / 2
        return (
            self.bias + list_sums(unary[features], offsets) + (sums**2).sum(axis=1) / 2,
            sums,
        )
