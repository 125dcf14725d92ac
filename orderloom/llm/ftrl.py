"""Multinomial logistic regression by FTRL-Proximal (McMahan et al., 2013), and temperature calibration."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from orderloom.llm.tasks import sizes_to_offsets, expand_ranges

_TEMPERATURES = np.geomspace(0.05, 20, 121)


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` has the ``features`` and ``values`` from ``bounds[i]`` up to ``bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        _, entries = expand_ranges(self.bounds[rows], sizes)
        return SparseRows(
            sizes_to_offsets(sizes), self.features[entries], self.values[entries]
        )

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` (one per stored entry) by row."""
        sums = np.zeros(len(self.bounds) - 1)
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        sums[nonempty_rows] = np.add.reduceat(
            terms, self.bounds[nonempty_rows], dtype=np.float64
        )
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the rows by ``weights[class, feature]`` and return ``logits[row, class]``."""
        return np.stack(
            [self.row_sums(self.values * coefs[self.features]) for coefs in weights],
            axis=1,
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-coordinate learning rates ``alpha / (beta + sqrt(n))`` and an elastic net penalty."""

    alpha: float = 2.0
    beta: float = 0.3
    l1: float = 0.1
    l2: float = 0.01
    epochs: int = 3
    batch_rows: int = 64
    seed: int = 0

    def _leader(self, linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the cumulative regularised loss. The L1 penalty makes most exactly zero."""
        thresholded = np.sign(linear) * np.maximum(np.abs(linear) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def fit(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        classes: int,
        num_features: int,
        train_indices: np.ndarray,
    ) -> np.ndarray:
        """Train on the rows at ``train_indices`` and return ``weights[class, feature]``."""
        linear, grad_sq_sum = np.zeros((2, classes, num_features), np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            order = rng.permutation(train_indices)
            for start in range(0, len(order), self.batch_rows):
                batch_indices = order[start : start + self.batch_rows]
                batch = rows.take(batch_indices)
                active_features, local_ids = np.unique(
                    batch.features, return_inverse=True
                )
                old_sq_sum = grad_sq_sum[:, active_features]
                weights = self._leader(linear[:, active_features], old_sq_sum)
                errors = softmax(batch._replace(features=local_ids).times(weights))
                errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
                terms = (
                    np.repeat(errors.T, np.diff(batch.bounds), axis=1) * batch.values
                )
                gradient = np.stack(
                    [
                        np.bincount(local_ids, class_terms, len(active_features))
                        for class_terms in terms
                    ]
                )
                new_sq_sum = old_sq_sum + gradient**2
                linear[:, active_features] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
                )
                grad_sq_sum[:, active_features] = new_sq_sum
        return self._leader(linear, grad_sq_sum)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss on held-out rows, or 1 if there are none."""
    if not len(labels):
        return 1.0
    rows = np.arange(len(labels))
    losses = [
        -np.log(softmax(logits / temperature)[rows, labels] + 1e-12).mean()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
