"""Calibrated logistic regression for a bounded sample of sparse rows.

MLlib scales every feature to unit variance, which lets the many rare n-grams outweigh the few
informative ones. This implementation does not standardise features.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from orderloom.llm.arrays import batch_slices, lengths_to_offsets, segment_sums

_NUM_FOLDS = 3
_MAX_ITERATIONS = 40
_LBFGS_HISTORY_SIZE = 8
_VALUE_BATCH_SIZE = 2**18
# Additive smoothing: pseudo-rows per feature, with the same label distribution as the sample.
_PRIOR_ROWS = 4


@dataclass(frozen=True)
class CsrMatrix:
    """A matrix of ``width`` columns in compressed sparse row form."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def where(self, row_mask: np.ndarray) -> CsrMatrix:
        lengths = np.diff(self.offsets)
        value_mask = np.repeat(row_mask, lengths)
        offsets = lengths_to_offsets(lengths[row_mask])
        return CsrMatrix(
            offsets, self.columns[value_mask], self.values[value_mask], self.width
        )

    def scaled(self, scales: np.ndarray) -> CsrMatrix:
        """Multiply each column by its scale, dropping the entries whose scale is zero."""
        nonzero = np.flatnonzero((scales != 0)[self.columns])
        columns = self.columns[nonzero]
        offsets = np.searchsorted(nonzero, self.offsets)
        return CsrMatrix(
            offsets, columns, self.values[nonzero] * scales[columns], self.width
        )

    def _portions(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield (row slice, value slice, offsets) batches so products avoid copying the matrix."""
        for rows in batch_slices(self.offsets, _VALUE_BATCH_SIZE):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield rows, slice(offsets[0], offsets[-1]), offsets - offsets[0]

    def times(self, weights: np.ndarray) -> np.ndarray:
        weights = weights.astype(np.float32)
        result = np.zeros(len(self.offsets) - 1)
        for rows, entries, offsets in self._portions():
            result[rows] = segment_sums(
                weights.take(self.columns[entries]) * self.values[entries], offsets
            )
        return result

    def transposed_times(self, factors: np.ndarray) -> np.ndarray:
        result = np.zeros(self.width)
        for rows, entries, offsets in self._portions():
            scaled = np.repeat(factors[rows], np.diff(offsets)) * self.values[entries]
            np.add.at(result, self.columns[entries], scaled)
        return result


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_calibrated(
    features: CsrMatrix, labels: np.ndarray, ridge: float, log_odds_power: int = 0
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias such that the sigmoid of a row's margin is its probability of label 1.

    One model is fitted per fold. The out-of-fold margins determine a slope and an intercept (Platt
    scaling), which are applied to the averaged model. With fewer than two rows of either label
    nothing can be held out, and all rows get the smoothed positive rate.

    If a few rare features determine label 1, set ``log_odds_power``: each feature is then scaled by
    that power of its log odds ratio (Wang and Manning, "Baselines and bigrams", 2012).
    """
    n_pos = int(labels.sum())
    n_neg = int((~labels).sum())
    if min(n_pos, n_neg) < 2:
        return np.zeros(features.width), float(np.log((n_pos + 1) / (n_neg + 1)))
    folds = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % _NUM_FOLDS
    mean_model = np.zeros(features.width + 1)
    oof_margins = np.zeros(len(labels))
    for fold in range(_NUM_FOLDS):
        train_mask = folds != fold
        model = _fit_scaled(
            features.where(train_mask), labels[train_mask], ridge, log_odds_power
        )
        oof_margins[~train_mask] = (
            features.where(~train_mask).times(model[:-1]) + model[-1]
        )
        mean_model += model / _NUM_FOLDS
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    margins = CsrMatrix(
        np.arange(len(labels) + 1), np.zeros(len(labels), int), oof_margins, 1
    )
    slope, intercept = _fit(margins, targets, ridge=1e-3)
    return slope * mean_model[:-1], float(slope * mean_model[-1] + intercept)


def _fit_scaled(
    features: CsrMatrix, labels: np.ndarray, ridge: float, log_odds_power: int
) -> np.ndarray:
    if not log_odds_power:
        return _fit(features, labels, ridge)
    pos_counts, neg_counts = (
        np.bincount(features.where(mask).columns, minlength=features.width)
        / mask.mean()
        + _PRIOR_ROWS
        for mask in (labels, ~labels)
    )
    scales = (
        np.maximum(np.log(pos_counts / neg_counts), 0).astype(np.float32)
        ** log_odds_power
    )
    return _fit(features.scaled(scales), labels, ridge) * np.append(scales, 1)


def _fit(features: CsrMatrix, targets: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise log loss plus an L2 weight penalty, returning the weights followed by the bias."""

    def loss_and_gradient(model: np.ndarray) -> tuple[float, np.ndarray]:
        weights = model[:-1]
        margins = features.times(weights) + model[-1]
        errors = sigmoid(margins) - targets
        loss = np.sum(np.logaddexp(0, margins) - targets * margins)
        gradient = np.append(
            features.transposed_times(errors) + ridge * weights, errors.sum()
        )
        return loss + ridge / 2 * _dot(weights, weights), gradient

    return _minimise_lbfgs(loss_and_gradient, np.zeros(features.width + 1))


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product. Unlike ``@``, this starts no threads that compete with Spark's."""
    return float(np.einsum("i,i", left, right))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex objective using limited-memory BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = _lbfgs_direction(gradient, history)
        while True:
            expected_decrease = -_dot(gradient, step)
            if expected_decrease < 1e-4 * loss:
                return params
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            step /= 2
        gradient_delta = new_gradient - gradient
        if (curvature := _dot(step, gradient_delta)) > 0:
            history.append(
                (step.astype(np.float32), gradient_delta.astype(np.float32), curvature)
            )
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.sqrt(_dot(gradient, gradient)), 1e-9)
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= curvature / _dot(gradient_delta, gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += (alphas.pop() - _dot(gradient_delta, direction) / curvature) * step
    return direction
