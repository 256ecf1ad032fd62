"""The Adam optimiser for small NumPy models."""

from __future__ import annotations

import numpy as np


class Adam:
    """Updates named parameter arrays in place from their gradients."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for k, gradient in gradients.items():
            self.mean[k] += 0.1 * (gradient - self.mean[k])
            self.square[k] += 0.001 * (gradient ** 2 - self.square[k])
            self.parameters[k] -= rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5
