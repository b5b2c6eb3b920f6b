"""Logistic regression on sparse features using FTRL-Proximal (McMahan et al., 2013)."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Ftrl(NamedTuple):
    """FTRL-Proximal optimizer.

    The per-coordinate learning rate is alpha / (beta + sqrt(sum of squared gradients)). The ``l1``
    penalty scales with the epoch count, so extra epochs refine weights without reducing sparsity.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.65
    l2: float = 0.0
    epochs: int = 6

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: Sequence[int],
        feature_values: np.ndarray,
    ) -> np.ndarray:
        """Fit and return weights. Each example holds indices into the shared ``feature_values``."""
        z, sqrt_n = np.zeros((2, len(feature_values)), np.float32)
        rng = np.random.default_rng(0)
        for epoch in range(self.epochs):
            for step, example_index in enumerate(rng.permutation(len(examples))):
                indices = examples[example_index].astype(np.intp)
                old_z = z[indices]
                old_sqrt_n = sqrt_n[indices]
                x = feature_values[indices]
                weights = self._weights(
                    old_z, old_sqrt_n, max(1, epoch + step / len(examples))
                )
                gradient = (sigmoid(float(weights @ x)) - labels[example_index]) * x
                new_sqrt_n = np.sqrt(old_sqrt_n * old_sqrt_n + gradient * gradient)
                z[indices] = (
                    old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
                )
                sqrt_n[indices] = new_sqrt_n
        return self._weights(z, sqrt_n, self.epochs)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray, epochs: float) -> np.ndarray:
        penalty = self.l1 * epochs
        return (z.clip(-penalty, penalty) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


def sigmoid(margin: float) -> float:
    odds = math.exp(-abs(margin))
    return (1 if margin >= 0 else odds) / (1 + odds)
