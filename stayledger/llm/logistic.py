"""Logistic regression on hashed terms and a few dense features, fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

TERM_BUCKETS = 2**16
MAX_STEPS = 60
LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class Features:
    """A feature batch: flattened ``terms``, per-row term ``counts`` and dense ``measures``."""

    terms: np.ndarray
    counts: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray) -> Features:
        """Decode structs of ``terms`` (packed uint16) and ``measures`` (packed float32)."""
        terms, measures = (field.to_pylist() for field in rows.flatten())
        return cls(
            np.frombuffer(b"".join(terms), "<u2"),
            np.array([len(packed) // 2 for packed in terms], np.int64),
            np.frombuffer(b"".join(measures), "<f4").reshape(
                len(rows), len(measures[0]) // 4
            ),
        )

    def weighted_terms(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of ``weights`` with each row's L2-normalised term vector."""
        offsets = np.cumsum(self.counts) - self.counts
        sums = np.add.reduceat(np.append(weights[self.terms], 0), offsets)
        return np.where(self.counts > 0, sums, 0) / np.sqrt(np.maximum(self.counts, 1))

    def term_totals(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of the rows' L2-normalised term vectors, weighted by ``values``."""
        term_values = np.repeat(
            values / np.sqrt(np.maximum(self.counts, 1)), self.counts
        )
        return np.bincount(self.terms, term_values, TERM_BUCKETS)


@dataclass(frozen=True)
class LinearModel:
    term_weights: np.ndarray
    measure_weights: np.ndarray
    bias: float

    def log_odds(self, features: Features) -> np.ndarray:
        dense_scores = features.measures @ self.measure_weights
        return features.weighted_terms(self.term_weights) + dense_scores + self.bias


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit(
    features: Features, labels: np.ndarray, sample_weights: np.ndarray
) -> LinearModel:
    """Fit a model by minimising log loss, with a standard normal prior on standardised weights."""
    mean = features.measures.mean(axis=0)
    scale = features.measures.std(axis=0) + 1e-3
    scaled = replace(features, measures=(features.measures - mean) / scale)

    def build_model(weights: np.ndarray) -> LinearModel:
        return LinearModel(
            weights[:TERM_BUCKETS], weights[TERM_BUCKETS:-1], weights[-1]
        )

    def loss_fn(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(
            build_model(weights).log_odds(scaled), labels, sample_weights
        )
        gradients = (
            scaled.term_totals(residuals),
            residuals @ scaled.measures,
            [residuals.sum()],
        )
        return loss, np.concatenate(gradients)

    model = build_model(_minimise(loss_fn, TERM_BUCKETS + len(mean) + 1))
    weights = model.measure_weights / scale
    return LinearModel(model.term_weights, weights, model.bias - mean @ weights)


def calibrate(
    model: LinearModel, features: Features, labels: np.ndarray
) -> LinearModel:
    """Apply Platt scaling using held-out rows. Small samples change the model only slightly."""
    logits = model.log_odds(features)

    def loss_fn(delta: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(
            (1 + delta[0]) * logits + delta[1], labels, np.ones(len(logits))
        )
        return loss, np.array([residuals @ logits, residuals.sum()])

    scale, shift = _minimise(loss_fn, 2) + (1, 0)
    return LinearModel(
        scale * model.term_weights,
        scale * model.measure_weights,
        scale * model.bias + shift,
    )


def _log_loss(
    log_odds: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    loss = sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
    return loss, sample_weights * (probability(log_odds) - labels)


def _minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], n_weights: int
) -> np.ndarray:
    """Use L-BFGS to find the weights minimising ``loss_fn`` plus the L2 penalty ``||w||^2 / 2``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_fn(weights)
        return loss + weights @ weights / 2, gradient + weights

    weights, history = np.zeros(n_weights), []
    loss, gradient = objective(weights)
    for _ in range(MAX_STEPS):
        step = -_newton_step(gradient, history[-LBFGS_HISTORY_SIZE:])
        while (trial := objective(weights + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= 1e-5 * loss:
            break
        history = [*history[-LBFGS_HISTORY_SIZE:], (step, trial[1] - gradient)]
        weights, (loss, gradient) = weights + step, trial
    return weights


def _newton_step(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    step, alphas = gradient.copy(), []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(weight_delta @ step / (weight_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    weight_delta, grad_delta = history[-1]
    step *= weight_delta @ grad_delta / (grad_delta @ grad_delta)
    for weight_delta, grad_delta in history:
        step += (
            alphas.pop() - grad_delta @ step / (weight_delta @ grad_delta)
        ) * weight_delta
    return step
