"""FTRL-proximal logistic regression over binary features (McMahan et al., "Ad click prediction", 2013)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reviewloom.llm.batches import generate_seeded_keys
from reviewloom.llm.training import sigmoid


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL optimizer with a per-coordinate learning rate of ``alpha / (beta + sqrt(sum of squared gradients))``.

    Rare features get large updates, while frequent ones get smaller updates over time. A weight stays exactly 0 until
    the magnitude of its accumulated gradient (``z`` in the paper) exceeds ``l1``.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01
    epochs: int = 5

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def fit(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, size: int
    ) -> tuple[np.ndarray, float]:
        """Fit and return ``size`` weights and the bias. ``offsets`` delimits each example's distinct ``features``."""
        features_with_bias = np.insert(features, offsets[1:], size)
        offsets = (offsets + np.arange(len(offsets))).tolist()
        z = np.zeros(size + 1)
        grad_sq_sum = np.zeros(size + 1)
        for epoch in range(self.epochs):
            for example in np.argsort(
                generate_seeded_keys(epoch, len(labels))
            ).tolist():
                active = features_with_bias[offsets[example] : offsets[example + 1]]
                old_sq_sum = grad_sq_sum[active]
                weights = self._weights(z[active], old_sq_sum)
                gradient = sigmoid(weights.sum()) - labels[example]
                grad_sq_sum[active] = new_sq_sum = old_sq_sum + gradient**2
                z[active] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
                )
        weights = self._weights(z, grad_sq_sum)
        return weights[:-1], float(weights[-1])
