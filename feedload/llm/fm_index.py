"""FM-index over word sequences: find phrases by backward search."""

from __future__ import annotations

import numpy as np

from feedload.llm.wavelet import WaveletMatrix


def suffix_array(values: np.ndarray) -> np.ndarray:
    """Suffixes in order by prefix doubling; every 0 is smaller than those after it and unlike them."""
    size = len(values)
    ends = values == 0
    rank = np.where(ends, np.cumsum(ends) - 1, values.astype(np.int64) + ends.sum())
    order, step = np.argsort(rank, kind="stable"), 1
    while size:
        after = np.zeros(size, np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + size + 2) + after
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        new = np.cumsum(np.concatenate([[0], sorted_key[1:] != sorted_key[:-1]]))
        rank = np.empty(size, np.int64)
        rank[order] = new
        if new[-1] == size - 1:
            break
        step *= 2
    return order


class FMIndex:
    """Index of a sequence of positive symbols in which 0 ends each stretch.

    Keeps the last column as a wavelet matrix, and the text position of every
    ``every``-th suffix and of each stretch's first.
    """

    def __init__(self, values: np.ndarray, width: int, every: int = 16):
        values = np.concatenate([[0], values, [0]])
        order = suffix_array(values)
        before = np.roll(values, 1)
        self.last = WaveletMatrix.build(before[order], width)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << width))])
        sampled = (order % every == 0) | (before[order] == 0)
        self.places = order[sampled] - 1
        self.sampled = np.concatenate([[0], np.cumsum(sampled)])
        self.size = len(values)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that begin with each phrase (one per line, all as long)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size)
        for symbols in phrases.T[::-1]:
            low = self.starts[symbols] + self.last.rank(symbols, low)
            high = self.starts[symbols] + self.last.rank(symbols, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row's suffix: steps back to the next sampled one."""
        places, steps = np.zeros(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            known = self.sampled[rows + 1] > self.sampled[rows]
            places[left[known]] = self.places[self.sampled[rows[known]]] + steps
            left, rows = left[~known], rows[~known]
            symbols = self.last.access(rows)
            rows = self.starts[symbols] + self.last.rank(symbols, rows)
            steps += 1
        return places
