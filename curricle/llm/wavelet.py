"""Order questions about stretches of an array, many at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """The values of an array, split bit by bit from the highest on.

    Level by level, values with a zero bit move before those with a one bit. Counts of the
    zeros before each place then lead a stretch of the array to its parts below.
    """

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(len(values)).bit_length())):
            zero = values >> bit & 1 == 0
            self.levels.append((bit, np.append(0, np.cumsum(zero, dtype=np.int32))))
            values = np.concatenate([values[zero], values[~zero]])

    def count_less(self, first: np.ndarray, last: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values at places ``first`` to before ``last`` are under ``limit``."""
        less = np.zeros(len(first), np.int64)
        for bit, zeros in self.levels:
            one = limit >> bit & 1 == 1
            a, b = zeros[first], zeros[last]
            less += np.where(one, b - a, 0)
            first, last = np.where(one, zeros[-1] + first - a, a), np.where(one, zeros[-1] + last - b, b)
        return less

    def successor(self, first: np.ndarray, last: np.ndarray, less: np.ndarray) -> np.ndarray:
        """The value at places ``first`` to before ``last`` that follows the ``less`` smallest."""
        value = np.zeros(len(first), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[first], zeros[last]
            one = less >= b - a
            value |= one.astype(np.int64) << bit
            less = less - np.where(one, b - a, 0)
            first, last = np.where(one, zeros[-1] + first - a, a), np.where(one, zeros[-1] + last - b, b)
        return value
