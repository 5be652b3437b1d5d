"""Counts of hashes in a fixed number of slots, added up over the cluster.

The table has the same size for any corpus.  It tells frequent items from rare ones; it
never decides whether two items are equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLOTS, _IN_ROW = 1 << 20, 1 << 14


def slots(hashes: np.ndarray) -> np.ndarray:
    """The slot of each 64-bit hash."""
    return (hashes >> np.uint64(44)).astype(np.int64)


def count_in_slots(counts: np.ndarray, hashes: np.ndarray) -> None:
    np.add.at(counts, slots(hashes), 1)


def slot_rows(counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """A task's counts as the columns ``row`` (int) and ``counts`` (array<long>)."""
    rows = SLOTS // _IN_ROW
    return pa.array(range(rows), pa.int32()), pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * _IN_ROW, pa.array(counts))


def _add(table: pa.Table) -> pa.Table:
    total = np.zeros(_IN_ROW, dtype=np.int64)
    for counts in table["counts"]:
        total += counts.values.to_numpy()
    return pa.table({"row": table["row"][:1], "counts": pa.array([total], pa.list_(pa.int64()))})


def add_slot_rows(rows: DataFrame) -> np.ndarray:
    """The sum of all tasks' :func:`slot_rows`: one 32-bit number a slot."""
    total = np.zeros(SLOTS, dtype=np.int32)
    for r in rows.groupBy("row").applyInArrow(_add, "row int, counts array<long>").toLocalIterator():
        total[r.row * _IN_ROW :][:_IN_ROW] = np.minimum(r.counts, np.iinfo(np.int32).max)
    return total
