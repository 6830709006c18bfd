"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 2000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
_CALIBRATION_STRIDE = 5


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss (Guo et al., 2017), or 1 for empty input.

    Labels are smoothed as in Platt scaling; otherwise a perfectly classified set would drive the
    temperature to zero.
    """
    if not len(labels):
        return 1.0
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    temperatures = np.geomspace(1 / 16, 16, 161)
    scaled = logits / temperatures[:, None]
    return float(
        temperatures[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


@dataclass(frozen=True)
class Network:
    """Multilayer perceptron with mean-centred inputs, one ReLU hidden layer and one output.

    All features share one scale factor, since scaling each to unit variance would amplify noise.
    """

    centre: np.ndarray
    spread: float
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(
            np.einsum("ij,jk", inputs, self.hidden_weights) + self.hidden_bias, 0
        )
        return (
            inputs,
            hidden,
            np.einsum("ij,j", hidden, self.output_weights) + self.output_bias,
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[2]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        inputs, hidden, logits = self._layers(features)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, self.output_weights) * (hidden > 0)
        return [
            np.einsum("ij,ik", inputs, grad_hidden)
            + _WEIGHT_DECAY * self.hidden_weights,
            grad_hidden.sum(axis=0),
            grad_logits @ hidden + _WEIGHT_DECAY * self.output_weights,
            grad_logits.sum(keepdims=True),
        ]

    def _descend(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ):
        """Run Adam on random mini-batches, decaying the learning rate linearly to zero."""
        parameters = [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for step in range(1, _TRAINING_STEPS + 1):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            gradients = self._gradients(features[batch], labels[batch])
            step_size = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, (first_moment, second_moment), grad in zip(
                parameters, moments, gradients
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, hidden_units: int = 24
    ) -> "Network":
        """Train on 80% of the rows and calibrate on the rest. With no rows, always predict 0.5."""
        rng = np.random.default_rng(0)
        num_features = features.shape[1]
        untrained = cls(
            centre=np.zeros(num_features),
            spread=1.0,
            hidden_weights=rng.normal(
                0, num_features**-0.5, (num_features, hidden_units)
            ),
            hidden_bias=np.zeros(hidden_units),
            output_weights=np.zeros(hidden_units),
            output_bias=np.zeros(1),
        )
        if not len(labels):
            return untrained
        is_holdout = np.zeros(len(labels), bool)
        label_order = np.argsort(labels, kind="stable")
        is_holdout[label_order[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True
        scale = float(np.sqrt(features.var(axis=0).max())) or 1.0
        network = replace(untrained, centre=features.mean(axis=0), spread=scale)
        network._descend(features[~is_holdout], labels[~is_holdout], rng)
        temperature = fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        )
        return replace(network, temperature=temperature)
