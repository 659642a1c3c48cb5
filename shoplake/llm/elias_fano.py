"""Elias-Fano coding of ascending whole numbers, with access to single entries.

Each number is split: its low bits are stored as they are, its high part as
the place of a one in a bit string. n numbers below u take about
n * (2 + log2(u / n)) bits. The place of every 256th one is kept, so that an
entry is found by reading at most a short stretch of the bit string.
"""

from __future__ import annotations

import struct

import numpy as np

EVERY = 256
_HEADER = struct.Struct("<qqqB")  # numbers, bytes of high bits, samples, low bits


def pack(values: np.ndarray) -> bytes:
    """Code non-negative ascending numbers (repeats allowed)."""
    values = np.asarray(values, np.int64)
    n = len(values)
    low = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
    places = (values >> low) + np.arange(n)
    bits = np.zeros(int(places[-1]) + 1 if n else 0, bool)
    bits[places] = True
    high = np.packbits(bits, bitorder="little")
    lows = np.packbits(((values[:, None] >> np.arange(low)) & 1).astype(bool).ravel(), bitorder="little")
    samples = places[::EVERY].astype("<u4" if len(bits) < 2**32 else "<u8")
    return _HEADER.pack(n, len(high), len(samples), low) + bytes([samples.itemsize]) + samples.tobytes() + high.tobytes() + lows.tobytes()


class EliasFano:
    """Reads coded numbers: `ef[i]` one of them, `ef.part(i, j)` a stretch, `ef.all()` all."""

    def __init__(self, data: bytes):
        self.n, n_high, n_samples, self.low = _HEADER.unpack_from(data)
        width, at = data[_HEADER.size], _HEADER.size + 1
        self.samples = np.frombuffer(data, f"<u{width}", n_samples, at)
        at += n_samples * width
        self.high = np.frombuffer(data, np.uint8, n_high, at)
        at += n_high
        self.lows = np.frombuffer(data, np.uint8, (self.n * self.low + 7) // 8, at)
        self.size = at + len(self.lows)

    def __len__(self) -> int:
        return self.n

    def _low(self, start: int, count: int) -> np.ndarray:
        first = start * self.low
        stretch = np.unpackbits(self.lows[first // 8 : (first + count * self.low + 7) // 8], bitorder="little")
        bits = stretch[first % 8 : first % 8 + count * self.low].reshape(count, self.low)
        return bits.astype(np.int64) @ (1 << np.arange(self.low, dtype=np.int64))

    def _place(self, i: int) -> int:
        """Select: where the one of number `i` stands in the bit string."""
        place, left = int(self.samples[i // EVERY]), i % EVERY
        byte = place // 8
        window = self.high[byte : byte + 1] >> (place % 8) << (place % 8)
        seen = 0
        while (ones := int(np.bitwise_count(window).sum())) <= left - seen:
            seen += ones
            byte += len(window)
            window = self.high[byte : byte + 64]
        return byte * 8 + int(np.flatnonzero(np.unpackbits(window, bitorder="little"))[left - seen])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        return (self._place(i) - i << self.low) + int(self._low(i, 1)[0])

    def part(self, start: int, stop: int) -> np.ndarray:
        """Numbers `start` to `stop - 1`; only their stretch of the bit string is read."""
        if start >= stop:
            return np.zeros(0, np.int64)
        first, last = self._place(start), self._place(stop - 1)
        bits = np.unpackbits(self.high[first // 8 : last // 8 + 1], bitorder="little")
        places = np.flatnonzero(bits[first % 8 :])[: stop - start] + first
        return (places - np.arange(start, stop) << self.low) + self._low(start, stop - start)

    def all(self) -> np.ndarray:
        return self.part(0, self.n)
