"""Logistic regression with FTRL-proximal (McMahan et al., "Ad Click Prediction", 2013).

Per-coordinate learning rates let a rare feature learn as much from one example as a common feature
does from hundreds. L1 regularization keeps most weights at exactly 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_LOGIT = 35


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT)))


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters and update rule.

    The optimizer state is ``z`` (accumulated gradients) and ``n`` (accumulated squared gradients).
    The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``. ``l1`` is scaled by the number
    of passes so that additional passes do not weaken the regularization. Positive examples are
    weighted by ``positive_weight``.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 2.0
    positive_weight: float = 4.0

    def weights(self, z: np.ndarray, n: np.ndarray, n_passes: int) -> np.ndarray:
        penalty = self.l1 * n_passes
        return (
            (np.clip(z, -penalty, penalty) - z) * self.alpha / (self.beta + np.sqrt(n))
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        feature_values: np.ndarray,
        examples: Sequence[tuple[np.ndarray, bool]],
        pass_number: int,
    ) -> None:
        """Update the state in place with one pass over (active feature indices, label) examples.

        ``feature_values`` holds the value each feature takes when it is active.
        """
        for example_index in np.random.default_rng(pass_number).permutation(
            len(examples)
        ):
            indices, label = examples[example_index]
            old_z = z[indices]
            old_n = n[indices]
            values = feature_values[indices]
            weights = self.weights(old_z, old_n, pass_number)
            error = sigmoid((weights * values).sum()) - label
            gradient = error * (self.positive_weight if label else 1) * values
            n[indices] = new_n = old_n + gradient**2
            z[indices] = (
                old_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
            )
