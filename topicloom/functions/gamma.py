"""The logarithm of the gamma function and its derivative, for arrays of positive numbers.

Both series are exact to double precision from 8 on; smaller numbers are moved up by 8.
"""

from __future__ import annotations

import numpy as np

_STEPS = 8


def log_gamma(x: np.ndarray | float) -> np.ndarray:
    y = np.asarray(x, float) + _STEPS
    z = 1 / (y * y)
    series = (1 / 12 - z * (1 / 360 - z * (1 / 1260 - z * (1 / 1680 - z * (1 / 1188 - z * 691 / 360360))))) / y
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - sum(np.log(y - i) for i in range(1, _STEPS + 1))


def digamma(x: np.ndarray | float) -> np.ndarray:
    y = np.asarray(x, float) + _STEPS
    z = 1 / (y * y)
    series = z * (1 / 12 - z * (1 / 120 - z * (1 / 252 - z * (1 / 240 - z * (1 / 132 - z * 691 / 32760)))))
    return np.log(y) - 0.5 / y - series - sum(1 / (y - i) for i in range(1, _STEPS + 1))
