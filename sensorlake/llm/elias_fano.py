"""Elias-Fano coding of a non-decreasing sequence of integers.

Each number is split into low bits, stored as they are, and a high part, stored
as a unary bit string with one set bit per number.  n numbers up to u take
about 2 + log2(u / n) bits each.  `select` finds one number without decoding
the others: the place of every 256th set bit is kept as a directory.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QqQI")  # count, least number, bytes of the high part, low bits
STEP = 256


class EliasFano:
    def __init__(self, n: int, least: int, low_bits: int, low: np.ndarray, high: np.ndarray, directory: np.ndarray):
        self.n, self.least, self.low_bits = n, least, low_bits
        self._low, self._high, self._directory = low, high, directory

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        numbers = np.asarray(numbers, np.int64)
        n = len(numbers)
        if not n:
            return cls(0, 0, 0, np.empty(0, np.uint8), np.empty(0, np.uint8), np.empty(0, np.uint64))
        if (numbers[1:] < numbers[:-1]).any():
            raise ValueError("the numbers must not decrease")
        least = int(numbers[0])
        rest = numbers.astype(np.uint64) - np.uint64(least % 2**64)  # wraps, so any two int64 have a distance
        low_bits = max(0, (int(rest[-1]) // n).bit_length() - 1)
        bits = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return cls(n, least, low_bits, np.packbits(bits.astype(np.uint8), bitorder="little"), np.packbits(high, bitorder="little"), ones[::STEP].astype(np.uint64))

    def to_bytes(self) -> bytes:
        return b"".join((HEADER.pack(self.n, self.least, len(self._high), self.low_bits), self._directory.tobytes(), self._high.tobytes(), self._low.tobytes()))

    @classmethod
    def from_bytes(cls, data: bytes | memoryview, at: int = 0) -> tuple[EliasFano, int]:
        """The sequence stored at `at`, and where its bytes end."""
        n, least, size, low_bits = HEADER.unpack_from(data, at)
        at += HEADER.size
        directory = np.frombuffer(data, np.uint64, -(-n // STEP), at)
        at += directory.nbytes
        high = np.frombuffer(data, np.uint8, size, at)
        at += size
        low = np.frombuffer(data, np.uint8, -(-n * low_bits // 8), at)
        return cls(n, least, low_bits, low, high, directory), at + low.nbytes

    def _lows(self, first: int, last: int) -> np.ndarray:
        a, b = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self._low[a // 8 : -(-b // 8)], bitorder="little")[a % 8 :][: b - a]
        return (bits.reshape(last - first, self.low_bits).astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """Number i, read from a few bytes around it."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start = int(self._directory[i // STEP])
        left, at, width = i % STEP, start // 8, 64
        while True:
            ones = np.flatnonzero(np.unpackbits(self._high[at : at + width], bitorder="little"))
            ones = ones[ones >= start - at * 8]
            if len(ones) > left:
                high = at * 8 + int(ones[left]) - i
                return self._signed((high << self.low_bits) + int(self._lows(i, i + 1)[0]))
            width *= 4

    def all(self) -> np.ndarray:
        """The whole sequence as int64."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        rest = ((ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)) + self._lows(0, self.n)
        return (rest + np.uint64(self.least % 2**64)).astype(np.int64)

    def _signed(self, rest: int) -> int:
        return (rest + self.least + 2**63) % 2**64 - 2**63
