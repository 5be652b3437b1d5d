"""Elias-Fano code of a rising sequence, such as the document boundaries of an id array.

Each number is split: its low bits are stored as they are, the high bits in unary, as
gaps between ones.  That takes about ``2 + log2(last / count)`` bits a number.  The
positions of every 64th one let :meth:`EliasFano.select` find any number without
decoding the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Ones between two remembered positions.
STRIDE = 64


@dataclass
class EliasFano:
    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Code of non-negative integers that never fall."""
        values = np.asarray(values, dtype=np.int64)
        count = len(values)
        if not count:
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, int(values[-1] // count).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
        high[ones] = 1
        return cls(
            count,
            low_bits,
            np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            ones[::STRIDE].astype("<u4").tobytes(),
        )

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, dtype=np.int64)
        begin, end = first * self.low_bits, last * self.low_bits
        some = np.frombuffer(self.low, dtype=np.uint8)[begin // 8 : (end + 7) // 8]
        bits = np.unpackbits(some, bitorder="little")[begin % 8 :][: end - begin].reshape(-1, self.low_bits)
        return bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, index: int) -> int:
        """The number at ``index``."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        samples = np.frombuffer(self.samples, dtype="<u4")
        start = int(samples[index // STRIDE])
        stop = int(samples[index // STRIDE + 1]) + 1 if index // STRIDE + 1 < len(samples) else 8 * len(self.high)
        some = np.frombuffer(self.high, dtype=np.uint8)[start // 8 : (stop + 7) // 8]
        ones = np.flatnonzero(np.unpackbits(some, bitorder="little")[start % 8 :])
        high = start + int(ones[index % STRIDE]) - index
        return (high << self.low_bits) | int(self._low(index, index + 1)[0])

    def values(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, dtype=np.uint8), bitorder="little"))
        return ((ones - np.arange(self.count)) << self.low_bits) | self._low(0, self.count)
