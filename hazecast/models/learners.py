"""Pluggable training components: models, loss functions and optimizers. Callers can supply their own.

All three operate on flat NumPy vectors, so Spark can checkpoint, resume and average any of them.
They are pickled and sent to the executors, like any Spark function.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np

from hazecast.models.lstm import BackwardFn, Lstm


@dataclass(frozen=True)
class ModelSpec:
    """Hyperparameters of one model, as passed to its task. ``seed`` is specific to the series."""

    n_inputs: int
    sequence_length: int
    hidden_size: int
    num_layers: int
    dropout: float
    learning_rate: float
    max_epochs: int
    patience: int
    batch_size: int
    seed: int


class Model(Protocol):
    """A trainable model. Implementing ``stack`` and ``stack_width``, as the LSTM does, enables stacked training."""

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Return the initial weights as a flat vector."""

    def forward(
        self, weights: np.ndarray, x: np.ndarray, rng: np.random.Generator | None = None
    ) -> tuple[np.ndarray, BackwardFn]:
        """See :meth:`hazecast.models.lstm.Lstm.forward`."""


class Optimizer(Protocol):
    def initial_state(self, weights: np.ndarray) -> np.ndarray:
        """Return the initial optimizer state as a flat vector."""

    def step(
        self, weights: np.ndarray, gradient: np.ndarray, state: np.ndarray
    ) -> None:
        """Update ``weights`` and ``state`` in place."""


# Takes (outputs, targets) and returns the batch loss and its gradient with respect to the outputs.
Loss = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]


def squared_error(output: np.ndarray, target: np.ndarray) -> tuple[float, np.ndarray]:
    error = output - target
    return float(np.square(error).sum()) / len(error), error * (2 / len(error))


def huber_error(output: np.ndarray, target: np.ndarray) -> tuple[float, np.ndarray]:
    """Huber (1964) loss: quadratic up to an error of 1 and linear beyond, which limits the influence of outliers."""
    error = output - target
    clipped = np.minimum(np.maximum(error, -1), 1)
    return float(
        np.add.reduce(clipped * (error - clipped / 2)) / len(error)
    ), clipped / len(error)


@dataclass(frozen=True)
class Adam:
    """Adam optimizer (Kingma and Ba, 2015). The state holds the step count, then the first and second moments."""

    rate: float
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8

    def initial_state(self, weights: np.ndarray) -> np.ndarray:
        return np.zeros(1 + 2 * len(weights), weights.dtype)

    def step(
        self, weights: np.ndarray, gradient: np.ndarray, state: np.ndarray
    ) -> None:
        state[0] += 1
        steps, (first_moment, second_moment) = float(state[0]), state[1:].reshape(2, -1)
        first_moment += (1 - self.beta1) * (gradient - first_moment)
        second_moment += (1 - self.beta2) * (gradient * gradient - second_moment)
        denom = np.sqrt(second_moment / (1 - self.beta2**steps)) + self.epsilon
        weights -= self.rate / (1 - self.beta1**steps) * first_moment / denom


@dataclass(frozen=True)
class Momentum:
    """Gradient descent with momentum."""

    rate: float
    decay: float = 0.9

    def initial_state(self, weights: np.ndarray) -> np.ndarray:
        return np.zeros_like(weights)

    def step(
        self, weights: np.ndarray, gradient: np.ndarray, state: np.ndarray
    ) -> None:
        state += (1 - self.decay) * (gradient - state)
        weights -= self.rate * state


@dataclass(frozen=True)
class Autoregression:
    """Linear autoregressive model with an intercept, initialized to the persistence forecast."""

    steps: int

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        return np.eye(1, self.steps + 1, self.steps - 1)[0]

    def forward(
        self, weights: np.ndarray, x: np.ndarray, rng: np.random.Generator | None = None
    ) -> tuple[np.ndarray, BackwardFn]:
        levels = x[:, :, 0]

        def backward(d_output: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [d_output @ levels, np.add.reduce(d_output, keepdims=True)]
            )

        return levels @ weights[:-1] + weights[-1], backward


@dataclass(frozen=True)
class Learner:
    """A model, loss and optimizer. Checkpoints are matched by ``name``, so a modified learner needs a new name."""

    name: str
    model: Callable[[ModelSpec], Model]
    loss: Loss
    optimizer: Callable[[ModelSpec], Optimizer]


LSTM = Learner(
    name="LSTM",
    model=lambda spec: Lstm(
        spec.n_inputs, spec.hidden_size, spec.num_layers, spec.dropout
    ),
    loss=squared_error,
    optimizer=lambda spec: Adam(spec.learning_rate),
)

ROBUST_AUTOREGRESSION = Learner(
    name="ROBUST_AR",
    model=lambda spec: Autoregression(spec.sequence_length),
    loss=huber_error,
    optimizer=lambda spec: Momentum(spec.learning_rate),
)
