"""Token ids of distinct words, remembered within a task."""

from __future__ import annotations

import ctypes
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 200_000


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges ``starts[i] .. starts[i] + lengths[i]``."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def together(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Neighbouring rows whose sizes add up to at most ``most``; a larger row stands alone."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield first, last
        first = last


def release_memory() -> None:
    """Give memory that is free again back to the machine.

    Spark keeps its Python processes for later tasks, and what they hold back is missing
    for the executor beside them.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


class WordIds:
    """Looks words up, and has ``learn`` encode those not met before.

    ``learn`` takes distinct words and returns their ids, one word after the other, and
    how many ids each has.
    """

    def __init__(self, learn: Callable[[list[Hashable]], tuple[np.ndarray, np.ndarray]], most: int = REMEMBERED):
        self.learn, self.most = learn, most
        self.forget()

    def forget(self) -> None:
        # A word not met before gets the next number as it is looked up.
        self.known: defaultdict[Hashable, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def __call__(self, words: list[Hashable]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > self.most:
            self.forget()
        before = len(self.known)
        used = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        if new := list(islice(reversed(self.known), len(self.known) - before))[::-1]:
            try:
                ids, counts = self.learn(new)
            except BaseException:
                self.forget()
                raise
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.lengths = np.concatenate([self.lengths, counts])
            self.ids = np.concatenate([self.ids, ids])
        return self.ids[ragged(self.starts[used], self.lengths[used])], self.lengths[used]
