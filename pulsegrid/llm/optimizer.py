"""Sigmoid activation and Adam optimizer shared by the two small trained models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MOMENTUM_DECAY = 0.9
_SCALE_DECAY = 0.95
_EPSILON = 1e-8


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - _SCALE_DECAY**self._steps) ** 0.5 / (
            1 - _MOMENTUM_DECAY**self._steps
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _MOMENTUM_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SCALE_DECAY) * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
