"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS = 2000
BATCH_ROWS = 128
LEARNING_RATE = 0.003
WEIGHT_DECAY = 0.001

# Every nth example of each class is held out from training to calibrate the temperature.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.2, 20, 201)


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a logit output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    """The hidden layer's weights and biases, followed by the output layer's weights and bias."""
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds for each row.

        Uses ``einsum`` instead of matmul so that rounding does not depend on a row's position in
        the batch.
        """
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        hidden = (
            np.einsum(
                "ij,jk->ik", (features - self.centre) / self.scale, hidden_weights
            )
            + hidden_bias
        )
        return (np.maximum(hidden, 0) * output_weights).sum(axis=1) + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def train(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> MLPClassifier:
    """Fit the weights on 80% of each class and the temperature on the held-out 20%.

    If either class is missing, return a constant model that predicts the Laplace-smoothed positive
    rate.
    """
    num_features = features.shape[1]
    num_positives = int(labels.sum())
    if num_positives in (0, len(labels)):
        log_odds = np.log([(num_positives + 1) / (len(labels) - num_positives + 1)])
        weights = (np.zeros((num_features, 1)), np.zeros(1), np.zeros(1), log_odds)
        return MLPClassifier(np.zeros(num_features), np.ones(num_features), weights)

    rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(1 - labels))
    is_holdout = rank_in_class % CALIBRATION_STRIDE == 0
    mean = features[~is_holdout].mean(axis=0)
    std = features[~is_holdout].std(axis=0)
    # Smooth the scale so that a feature with near-zero training variance cannot blow up at inference.
    scale = std + (std.mean() or 1)
    weights = _train_with_adam(
        (features[~is_holdout] - mean) / scale, labels[~is_holdout], seed
    )
    model = MLPClassifier(mean, scale, weights)
    if not is_holdout.any():
        return model
    temperature = fit_temperature(
        model.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(model, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises the negative log-likelihood.

    Labels are smoothed as in Platt scaling to avoid overconfidence on separable data.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum() for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _train_with_adam(
    inputs: np.ndarray, labels: np.ndarray, seed: int
) -> tuple[np.ndarray, ...]:
    """Minimise the cross-entropy with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = (
        rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        batch_indices = rng.integers(len(inputs), size=BATCH_ROWS)
        gradients = _compute_gradients(
            weights, inputs[batch_indices], labels[batch_indices]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return weights


def _compute_gradients(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    output_errors = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(
        labels
    )
    hidden_errors = np.outer(output_errors, output_weights) * (hidden > 0)
    return (
        inputs.T @ hidden_errors + WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ output_errors + WEIGHT_DECAY * output_weights,
        output_errors.sum(keepdims=True),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
