"""Numpy helpers for rows of different lengths stored one after another."""

from __future__ import annotations

from itertools import chain

import numpy as np


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches ``values[start:start + size]``, joined."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Pool:
    """Arrays of token ids filed under numbers, in one growing array."""

    def __init__(self, dtype: type):
        self.values, self.starts, self.sizes = np.zeros(1 << 16, dtype), np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int64)
        self.used = self.count = 0

    def add(self, lists: list) -> None:
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = np.fromiter(chain.from_iterable(lists), self.values.dtype, int(sizes.sum()))
        while self.used + len(flat) > len(self.values):
            self.values = np.concatenate((self.values, np.zeros_like(self.values)))
        while self.count + len(lists) > len(self.starts):
            self.starts = np.concatenate((self.starts, np.zeros_like(self.starts)))
            self.sizes = np.concatenate((self.sizes, np.zeros_like(self.sizes)))
        new = slice(self.count, self.count + len(lists))
        self.values[self.used:self.used + len(flat)] = flat
        self.starts[new], self.sizes[new] = self.used + np.cumsum(sizes) - sizes, sizes
        self.used, self.count = self.used + len(flat), self.count + len(lists)

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids filed under each number, joined, and how many each has."""
        sizes = self.sizes[numbers]
        return gather(self.values, self.starts[numbers], sizes), sizes
