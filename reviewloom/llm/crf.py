"""Binary linear-chain conditional random field (CRF), vectorized over many chains.

A label sequence scores ``emissions[t]`` for each item labeled 1, plus ``coupling`` for each adjacent pair with the same
label. An item's emission score is linear in its own features and those of both neighbors. With two labels, each forward
or backward message is a scalar: the log-odds of label 1.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from reviewloom.llm.training import sigmoid

MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 20
_TOLERANCE = 1e-6


class Chains:
    """Layout of chains concatenated in a flat array, where ``is_chain_start`` marks the first item of each chain."""

    def __init__(self, is_chain_start: np.ndarray):
        self.is_linked = ~is_chain_start[1:]
        starts = np.flatnonzero(is_chain_start)
        lengths = np.diff(starts, append=len(is_chain_start))
        longest_first = np.argsort(-lengths, kind="stable")
        self.starts = starts[longest_first]
        self.ends = (starts + lengths - 1)[longest_first]
        self.n_longer_than = len(starts) - np.cumsum(np.bincount(lengths))[:-1]

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the previous item's value for each item, or 0 at the start of a chain."""
        return np.append(0, values[:-1] * self.is_linked)

    def after(self, values: np.ndarray) -> np.ndarray:
        return np.append(values[1:] * self.is_linked, 0)

    def sweep(
        self, emissions: np.ndarray, coupling: float, direction: int
    ) -> np.ndarray:
        """Run the forward (``direction`` 1) or backward (``direction`` -1) pass.

        Returns each item's log-odds given its own emission score and all preceding or following ones, respectively.
        """
        beliefs = emissions.copy()
        origins = self.starts if direction > 0 else self.ends
        for offset, n_chains in enumerate(self.n_longer_than[1:].tolist(), 1):
            indices = origins[:n_chains] + direction * offset
            prev_beliefs = beliefs[indices - direction]
            beliefs[indices] += np.logaddexp(prev_beliefs + coupling, 0) - np.logaddexp(
                prev_beliefs, coupling
            )
        return beliefs


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF model. ``weights`` has one column each for the features of the previous, current and next item."""

    weights: np.ndarray
    coupling: float

    @classmethod
    def of(cls, parameters: np.ndarray) -> LinearChainCRF:
        return cls(parameters[:-1].reshape(-1, 3), float(parameters[-1]))

    @property
    def parameters(self) -> np.ndarray:
        return np.append(self.weights, self.coupling)

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, chains: Chains, l2: float
    ) -> LinearChainCRF:
        """Fit the maximum a posteriori (MAP) model under a Gaussian prior with precision ``l2``."""

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls.of(parameters).loss(features, labels, chains)
            return loss + l2 / 2 * parameters @ parameters, gradient + l2 * parameters

        initial_parameters = np.zeros(3 * features.shape[1] + 1)
        return cls.of(
            _minimize_lbfgs(objective, initial_parameters)
            if len(labels)
            else initial_parameters
        )

    def _messages(
        self, features: np.ndarray, chains: Chains
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prev_scores, own_scores, next_scores = (
            features @ self.weights.astype(features.dtype)
        ).T.astype(np.float64)
        emissions = chains.before(prev_scores) + own_scores + chains.after(next_scores)
        return (
            emissions,
            chains.sweep(emissions, self.coupling, 1),
            chains.sweep(emissions, self.coupling, -1),
        )

    def marginals(self, features: np.ndarray, chains: Chains) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole chain."""
        if not len(features):
            return np.empty(0)
        emissions, forward, backward = self._messages(
            features.astype(np.float64), chains
        )
        return sigmoid(forward + backward - emissions)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, chains: Chains
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of the labels and its gradient with respect to :attr:`parameters`."""
        emissions, forward, backward = self._messages(features, chains)
        n_agreeing = np.count_nonzero((labels[1:] == labels[:-1]) & chains.is_linked)
        log_partition = np.logaddexp(
            forward, self.coupling * np.append(chains.is_linked, False)
        ).sum()

        left, right = forward[:-1], backward[1:]
        agreement_probs = sigmoid(
            self.coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        errors = sigmoid(forward + backward - emissions) - labels
        score_gradients = np.column_stack(
            [chains.after(errors), errors, chains.before(errors)]
        ).astype(features.dtype)
        gradient = np.append(
            features.T @ score_gradients,
            agreement_probs @ chains.is_linked - n_agreeing,
        )
        return log_partition - emissions @ labels - self.coupling * n_agreeing, gradient


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a convex objective that returns ``(value, gradient)``, using L-BFGS with backtracking line search."""
    (value, gradient), history = objective(x), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (gradient, gradient * np.linalg.norm(gradient))
        )
        step = (
            step
            * (delta_x @ delta_grad)
            / max(delta_grad @ delta_grad, np.finfo(float).tiny)
        )
        for delta_x, delta_grad in history:
            step = (
                step
                + (alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
            )

        while -(gradient @ step) > _TOLERANCE * value:
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * gradient @ step:
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x
