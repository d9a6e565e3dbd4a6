"""Wavelet matrix: integer sequences as bit planes with rank and select.

One plane per bit, highest bit first.  Below each plane the values are
stably parted into those with a 0 bit and those with a 1 bit, so that every
query touches one or two places per plane.  All queries take arrays.
"""

from __future__ import annotations

import struct

import numpy as np

_MAGIC = b"WVM1"


class _Plane:
    """One bit plane with running counts of ones per 64-bit word."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size
        self.before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        self.zeros = size - int(self.before[-1])

    @classmethod
    def pack(cls, bits: np.ndarray) -> _Plane:
        packed = np.packbits(bits, bitorder="little")
        padded = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        padded[:len(packed)] = packed
        return cls(padded.view("<u8"), len(bits))

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=self.size,
                             bitorder="little").view(bool)

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)

    def find(self, nth: np.ndarray, one: bool) -> np.ndarray:
        """Positions of the nth (from 0) ones, or zeros."""
        counts = self.before if one else np.arange(len(self.before)) * 64 - self.before
        word = np.searchsorted(counts, nth, side="right") - 1
        bits = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little") == one
        seen = np.cumsum(bits, axis=1)
        return word * 64 + np.argmax(seen == (nth - counts[word] + 1)[:, None], axis=1)


class WaveletMatrix:
    def __init__(self, planes: list[_Plane], size: int):
        self.planes, self.size = planes, size

    @classmethod
    def build(cls, values: np.ndarray, width: int) -> WaveletMatrix:
        """From non-negative integers below ``2 ** width``."""
        planes = []
        for level in range(width - 1, -1, -1):
            bits = (values >> level) & 1 == 1
            planes.append(_Plane.pack(bits))
            values = np.concatenate([values.take(np.flatnonzero(~bits)),
                                     values.take(np.flatnonzero(bits))])
        return cls(planes, len(values))

    def decode(self, dtype=np.uint32) -> np.ndarray:
        """The whole sequence, joined again from the lowest plane up."""
        values = np.zeros(self.size, dtype)
        for level, plane in enumerate(reversed(self.planes)):
            bits, joined = plane.bits(), np.empty_like(values)
            joined[np.flatnonzero(~bits)] = values[:plane.zeros]
            joined[np.flatnonzero(bits)] = values[plane.zeros:] | dtype(1 << level)
            values = joined
        return values

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at some positions."""
        at = np.asarray(at, np.int64)
        values = np.zeros(len(at), np.int64)
        for plane in self.planes:
            one = (plane.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            ones = plane.ones_before(at)
            at = np.where(one, plane.zeros + ones, at - ones)
            values = values * 2 + one
        return values

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, plane in zip(range(len(self.planes) - 1, -1, -1), self.planes, strict=True):
            ones = plane.ones_before(at)
            at = np.where((symbols >> level) & 1 == 1, plane.zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        symbols, at = np.asarray(symbols, np.int64), np.asarray(at, np.int64)
        return self._down(symbols, at) - self._down(symbols, np.zeros_like(at))

    def count(self, symbol: int) -> int:
        return int(self.rank(np.array([symbol]), np.array([self.size]))[0])

    def occurrences(self, symbol: int) -> np.ndarray:
        """Every position of a symbol, ascending."""
        one = np.array([symbol])
        first = int(self._down(one, np.array([0]))[0])
        at = first + np.arange(self.count(symbol))
        for level, plane in enumerate(reversed(self.planes)):
            bit = bool((symbol >> level) & 1)
            at = plane.find(at - plane.zeros if bit else at, bit)
        return at

    def to_bytes(self) -> bytes:
        head = _MAGIC + struct.pack("<BQ", len(self.planes), self.size)
        return head + b"".join(p.words.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != _MAGIC:
            raise ValueError("not a wavelet matrix")
        width, size = struct.unpack_from("<BQ", data, 4)
        words, start = size // 64 + 1, 13
        return cls([_Plane(np.frombuffer(data, "<u8", words, start + 8 * words * i), size)
                    for i in range(width)], size)
