"""Texts of an Arrow batch as flat byte arrays, and their words as 64-bit hashes.

Tasks receive texts in Arrow batches.  Working on the concatenated bytes of many texts
at once keeps the cost at a few array operations per byte, whatever the texts' lengths.
A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken together up to this many bytes; a longer text forms a block alone.
BLOCK_BYTES = 1 << 18

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, kept for the next block."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        factors = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
        if size > 4 * BLOCK_BYTES:
            del _powers[base]
    return known[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can order or group."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs at least twice."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice


@dataclass
class TextBlock:
    """Texts ``first`` up to ``last`` of a batch: their bytes and where each begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        out = np.zeros(len(self), dtype=np.int64)
        filled = np.flatnonzero(np.diff(self.offsets))
        if len(filled):
            out[filled] = np.add.reduceat(per_byte, self.offsets[filled], dtype=np.int64)
        return out

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of marked bytes; no run crosses texts."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """Hash of the bytes of each span; ``lower`` takes A-Z as a-z."""
        sums = self._lower_sums if lower else self._sums
        return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(self.data) + 1)[starts])

    def _running(self, table: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(table[self.data] * _power_table(_BASE, len(self.data)), out=sums[1:])
        return sums

    @cached_property
    def _sums(self) -> np.ndarray:
        return self._running(_BYTE_VALUES)

    @cached_property
    def _lower_sums(self) -> np.ndarray:
        return self._running(_LOWER_VALUES)

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        return self.spans(~SPACE[self.data])

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Index of the first word of each text, and the number of words at the end."""
        return np.searchsorted(self.word_spans[0], self.offsets)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of an Arrow column in blocks of bounded size; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def run_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the 64-bit items of each span."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(items * _power_table(_BASE, len(items)), dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(items) + 1)[starts])


def windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` neighbouring items, and the index where it starts.

    ``offsets`` separates the items of one text from those of the next.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + hashes[i : i + count]
    whole = np.ones(len(hashes) + 1, dtype=bool)
    for i in range(1, width):
        crossing = offsets[1:] - i
        whole[crossing[crossing >= 0]] = False
    starts = np.flatnonzero(whole[:count])
    # A text shorter than the window lies wholly before the next one's first item.
    ends = np.searchsorted(offsets, starts, side="right")
    starts = starts[starts + width <= offsets[np.minimum(ends, len(offsets) - 1)]]
    return mix(out[starts]), starts
