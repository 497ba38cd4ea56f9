"""Optimizers for small models trained on bounded samples."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.99


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay. Updates the parameters in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, num_steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._learning_rate = learning_rate
        self._steps = num_steps
        self._taken = 0

    def step(self, *gradients: np.ndarray) -> None:
        learning_rate = self._learning_rate * (1 - self._taken / self._steps)
        self._taken += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _BETA1) * (gradient - first_moment)
            second_moment += (1 - _BETA2) * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - _BETA2**self._taken)) + 1e-12
            param -= (
                learning_rate * first_moment / (1 - _BETA1**self._taken) / denominator
            )


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian_diag: np.ndarray,
    max_iter: int,
    history_size: int = 30,
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS, starting from the origin.

    ``objective`` returns the loss and its gradient. ``hessian_diag`` is a rough estimate of the Hessian's diagonal.
    """
    x = np.zeros(len(hessian_diag))
    history = deque(maxlen=history_size)
    gamma = 1.0
    loss, gradient = objective(x)
    for _ in range(max_iter):
        direction, alphas = gradient, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        direction = gamma * direction / hessian_diag
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction = direction + (alpha - y @ direction / (s @ y)) * s
        if gradient @ direction < 1e-6:
            break
        while (trial := objective(x - direction))[
            0
        ] > loss - 1e-4 * gradient @ direction:
            direction = direction / 2
        s, y = -direction, trial[1] - gradient
        history.append((s, y))
        x, (loss, gradient), gamma = x + s, trial, s @ y / (y @ (y / hessian_diag))
    return x
