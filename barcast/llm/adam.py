"""The Adam optimizer (Kingma and Ba, 2015), used to fit small models on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Updates ``parameters`` in place. ``betas`` are the decay rates of the first and second moment estimates."""

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        learning_rate: float,
        betas: tuple[float, float] = (0.9, 0.999),
    ):
        self._parameters = parameters
        self._learning_rate = learning_rate
        self._decays = betas
        self._steps = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        beta1, beta2 = self._decays
        step_size = (
            self._learning_rate
            * (1 - beta2**self._steps) ** 0.5
            / (1 - beta1**self._steps)
        )
        for param, grad, mean, mean_sq in zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        ):
            mean += (1 - beta1) * (grad - mean)
            mean_sq += (1 - beta2) * (grad**2 - mean_sq)
            param -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)
