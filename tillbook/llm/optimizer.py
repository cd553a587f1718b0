"""The Adam optimizer (Kingma and Ba, 2015) for models trained in NumPy."""

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_FLOOR = 1e-14


class Adam:
    """Adam optimizer that updates ``parameters`` in place. ``rate`` is the learning rate."""

    def __init__(self, parameters: np.ndarray, rate: float) -> None:
        self._parameters = parameters
        self._rate = rate
        self._n_steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimization step given the gradient of the loss."""
        self._n_steps += 1
        # ``_FLOOR`` keeps zero-gradient entries from decaying into subnormals, which are very slow.
        self._mean += (1 - _MEAN_DECAY) * (gradient + _FLOOR - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (
            gradient * gradient + _FLOOR - self._square
        )
        bias_correction = (1 - _SQUARE_DECAY**self._n_steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._n_steps
        )
        self._parameters -= (
            self._rate * bias_correction * self._mean / np.sqrt(self._square)
        )
