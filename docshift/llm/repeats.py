"""Removing passages that an earlier document already has.

A byte goes when it lies in a string of 50 bytes that also starts in a document with a
smaller id.  Sorting all suffixes of a corpus would show that, but most of them match
nothing, so first those that may are found:

1. each 50-byte window is known by its *anchor*, the least hash of the strings of 16
   bytes in it.  Equal windows have equal anchors, and neighbouring windows mostly share
   theirs, so few hashes stand for all windows.  Strings that very many documents hold
   serve as anchors only where a window has no other, which keeps a common passage from
   gathering everything around it in one task;
2. a run of windows with one anchor that an earlier document has byte for byte goes at
   once.  Where documents share an anchor but not the whole run, the first run of each
   kind is sent, with its bytes, to a task chosen by the anchor;
3. there the windows are put in suffix order, equal ones by document.  In that order the
   previous smaller position of a window with an earlier copy lies in its own run of
   equal windows; its longest previous factor then has 50 bytes or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.llm.blocks import TextBlock, text_blocks
from docshift.llm.slots import SLOTS, add_slot_rows, count_in_slots, slot_rows, slots
from docshift.llm.words import ragged

#: Bytes of a passage that counts as repeated, and of the strings that anchor it.
PASSAGE, ANCHOR = 50, 16
#: A string is common when its slot counts this many times the mean, and this much at least.
COMMON_TIMES, COMMON_LEAST = 20, 1_000
#: Bytes of input for each task that compares windows.
BYTES_IN_CELL = 500_000

#: Stands for a null id.
_LAST = (1 << 63) - 1
_SALT = np.uint64(0xD6E8FEB86659FD93)


def _anchored_runs(block: TextBlock, common: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each run of windows with one anchor."""
    count = len(block.data) - PASSAGE + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(len(block.data) - ANCHOR + 1)
    least = block.hashes(at, at + ANCHOR)
    if common is not None:
        least = (least >> np.uint64(1)) | (common[slots(least)].astype(np.uint64) << np.uint64(63))
    width, reach = 1, PASSAGE - ANCHOR + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    whole = np.ones(count, dtype=bool)
    edges = block.offsets[1:]
    near = ragged(np.maximum(edges - PASSAGE + 1, 0), np.minimum(edges, PASSAGE - 1))
    whole[near[near < count]] = False
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (least[1:] != least[:-1])
    # A text ends with windows that aren't whole, so a run never crosses into the next.
    starts = np.flatnonzero(new)
    total = np.concatenate([[0], np.cumsum(whole)])
    return least[starts], starts, np.diff(np.append(total[starts], total[-1]))


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, size = np.zeros(SLOTS, dtype=np.int64), 0
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            count_in_slots(counts, _anchored_runs(block, None)[0])
            size += len(block.data)
    rows, lists = slot_rows(counts)
    yield pa.RecordBatch.from_arrays([rows, lists, pa.array([size, *[0] * (len(rows) - 1)])], names=["row", "counts", "size"])


def _pack_runs(anchors: np.ndarray, runs: np.ndarray, ids: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row for each part that the runs' anchors fall into.

    An anchor keeps 32 bits beside its part.  Where two fall together, more bytes are
    compared later; the runs' own hashes stay whole.
    """
    part = (anchors % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    numbers, first = np.unique(part[order], return_index=True)
    stops = np.append(first, len(order))
    columns = [
        pa.Array.from_buffers(pa.large_binary(), len(numbers), [None, pa.py_buffer(stops * x.itemsize), pa.py_buffer(x[order])])
        for x in ((anchors // np.uint64(parts)).astype(np.uint32), runs, ids)
    ]
    return pa.RecordBatch.from_arrays([pa.array(numbers), *(c.cast(pa.binary()) for c in columns)], names=["part", "anchors", "runs", "ids"])


def _unpack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in zip(*(batch.column(c) for c in ("anchors", "runs", "ids")), strict=True):
            columns = [np.frombuffer(x.as_buffer(), dtype) for x, dtype in zip(packed, (np.int32, np.int64, np.int64), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["anchor", "run", "__id"])


def _shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that an earlier document has whole (``copied``), and the first of each kind where
    documents share an anchor but not the run.

    Rows come sorted by anchor, run and id.  Of an anchor that goes on in the next batch
    only the undecided rows are held, and those that tell what it has had so far.
    """
    held, sent = [np.zeros(0, t) for t in (np.int32, np.int64, np.int64)], np.zeros(0, dtype=bool)
    for batch in batches:
        if not len(batch):
            continue
        anchor, run, ids = (np.concatenate([x, y.to_numpy()]) for x, y in zip(held, batch.columns, strict=True))
        sent = np.concatenate([sent, np.zeros(len(batch), dtype=bool)])
        new = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        groups, heads = np.flatnonzero(new), np.flatnonzero(new | np.concatenate([[True], run[1:] != run[:-1]]))
        copied = ids > np.repeat(ids[heads], np.diff(np.append(heads, len(ids))))
        last = np.append(groups[1:], len(ids)) - 1
        mixed = (run[groups] != run[last]) & (np.minimum.reduceat(ids, groups) < np.maximum.reduceat(ids, groups))
        wanted = ~sent & (copied | np.repeat(mixed, last - groups + 1))
        yield pa.RecordBatch.from_arrays([pa.array(x[wanted]) for x in (run, ids, copied)], names=["run", "__id", "copied"])
        sent |= wanted
        start = groups[-1]
        telling = [start, start + ids[start:].argmin(), start + ids[start:].argmax(), heads[-1]]
        keep = np.unique(np.concatenate([telling, start + np.flatnonzero(~sent[start:])]))
        held, sent = [x[keep] for x in (anchor, run, ids)], sent[keep]


def _earlier_copies(table: pa.Table) -> pa.Table:
    """Runs of windows that a document with a smaller id also has."""
    known = table.filter(pc.is_null(table["bytes"]))
    table = table.filter(pc.is_valid(table["bytes"])).sort_by([("id", "ascending"), ("start", "ascending")])
    known = known.select(["id", "variant", "start", "end"])
    if not len(table):
        return known
    texts = table["bytes"].combine_chunks().cast(pa.large_binary())
    ids, begin = table["id"].to_numpy(), table["start"].to_numpy()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    counts = np.diff(offsets) - PASSAGE + 1
    starts, owner = ragged(offsets[:-1], counts), np.repeat(np.arange(len(ids)), counts)
    windows = np.lib.stride_tricks.sliding_window_view(data, PASSAGE)[starts].view(f"V{PASSAGE}").ravel()
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    head = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    first = np.repeat(ids[owner[order[head]]], np.diff(np.append(head, len(order))))
    copied = np.zeros(len(order), dtype=bool)
    copied[order] = first < ids[owner[order]]
    new = copied.copy()
    new[1:] &= ~copied[:-1] | (owner[1:] != owner[:-1])
    last = copied.copy()
    last[:-1] &= ~copied[1:] | (owner[1:] != owner[:-1])
    new, last = np.flatnonzero(new), np.flatnonzero(last)
    place = begin[owner[new]] + starts[new] - offsets[owner[new]]
    found = {"id": ids[owner[new]], "variant": table["variant"].to_numpy()[owner[new]], "start": place, "end": place + last - new + PASSAGE}
    return pa.concat_tables([known, pa.table(found)])


def find_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``repeats``: the parts of its text to remove, as an array of
    ``start`` and ``end`` in UTF-8 bytes, in order and apart from one another.

    Matches never cross documents, and rows with equal ids are not earlier than one
    another.  A null id counts as the largest.  A null text, like one under 50 bytes, has
    no repeats.
    """
    counted = docs.select(text).mapInArrow(_count_anchors, "row int, counts array<long>, size long")
    counted = counted.persist()
    size = counted.agg(F.sum("size")).first()[0] or 0
    counts = add_slot_rows(counted.select("row", "counts"))
    counted.unpersist()
    common = counts > max(COMMON_LEAST, COMMON_TIMES * counts.mean())
    cells = max(1, -(-size // BYTES_IN_CELL))

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, all_runs = batch.column(0).to_numpy(), []
            for block in text_blocks(batch.column(1)):
                found, starts, counts = _anchored_runs(block, common)
                runs, owner = block.hashes(starts, starts + counts + PASSAGE - 1), block.text_of(starts)
                once = np.sort(np.unique(runs + owner.astype(np.uint64) * _SALT, return_index=True)[1])
                all_runs.append((found[once], runs[once], ids[owner[once] + block.first]))
            if all_runs:
                yield _pack_runs(*map(np.concatenate, zip(*all_runs, strict=True)), parts)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, variants, texts = (batch.column(c) for c in ("__id", "__variant", text))
            ids, variants, lists = ids.to_numpy(), variants.to_numpy(), [batch.column(c) for c in ("__copied", "__open")]
            for block in text_blocks(texts):
                found, starts, counts = _anchored_runs(block, common)
                owner = block.text_of(starts)
                runs = block.hashes(starts, starts + counts + PASSAGE - 1) + owner.astype(np.uint64) * _SALT
                copied, open_ = (np.isin(runs, _salted(some.slice(block.first, len(block)))) for some in lists)
                # Copied runs that touch go as one span, the others with their bytes.
                ends, whole, open_ = starts + counts + PASSAGE - 1, np.flatnonzero(copied), np.flatnonzero(open_ & ~copied)
                apart = (starts[whole][1:] > ends[whole][:-1]) | (owner[whole][1:] != owner[whole][:-1])
                sent = np.concatenate([whole[:1], whole[1:][apart], open_])
                ends = ends[np.concatenate([whole[:-1][apart], whole[-1:], open_])]
                lengths = np.where(copied[sent], 0, ends - starts[sent])
                stops = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                data = pa.py_buffer(block.data[ragged(starts[sent], lengths)].tobytes())
                none = pa.py_buffer(np.packbits(lengths > 0, bitorder="little").tobytes())
                begin = block.offsets[owner[sent]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((found[sent] % np.uint64(cells)).astype(np.int32)),
                        pa.array(ids[owner[sent] + block.first]), pa.array(variants[owner[sent] + block.first]),
                        pa.array(starts[sent] - begin), pa.array(ends - begin),
                        pa.Array.from_buffers(pa.binary(), len(lengths), [none, pa.py_buffer(stops), data]),
                    ],
                    names=["cell", "id", "variant", "start", "end", "bytes"],
                )

    # Both joins take the same rows dealt out by id, so Spark shuffles the texts once.
    keyed = docs.withColumns({"__id": F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)), "__variant": F.xxhash64(text)})
    runs = keyed.select("__id", text).mapInArrow(anchors, "part int, anchors binary, runs binary, ids binary")
    runs = runs.repartitionById(parts, "part").mapInArrow(_unpack_runs, "anchor int, run long, __id long")
    runs = runs.sortWithinPartitions("anchor", "run", "__id").mapInArrow(_shared_runs, "run long, __id long, copied boolean")
    shared = runs.groupBy("__id").agg(
        F.collect_list(F.when(F.col("copied"), F.col("run"))).alias("__copied"),
        F.collect_list(F.when(~F.col("copied"), F.col("run"))).alias("__open"),
    )
    sent = keyed.join(shared, "__id").mapInArrow(passages, "cell int, id long, variant long, start long, end long, bytes binary")
    found = sent.groupBy("cell").applyInArrow(_earlier_copies, "id long, variant long, start long, end long")
    parts = found.groupBy(F.col("id").alias("__id")).agg(F.collect_list(F.struct("start", "end", "variant")).alias("__parts"))
    joined = keyed.join(parts, "__id", "left")
    merged = F.arrow_udf(_merge_spans, "array<struct<start:bigint,end:bigint>>")
    mine = F.filter("__parts", lambda p: p["variant"] == F.col("__variant"))
    return joined.withColumn("repeats", merged(mine)).drop("__id", "__variant", "__parts")


def _salted(lists: pa.Array) -> np.ndarray:
    """All numbers of the lists, told apart by the list they are in."""
    owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()).astype(np.uint64)
    return lists.flatten().to_numpy().view(np.uint64) + owner * _SALT


def _merge_spans(parts: pa.Array) -> pa.Array:
    """Spans in order, with those that touch or overlap made one; none for null."""
    counts, all_starts, all_ends = [0], [], []
    for row in parts:
        if row.values is not None and len(row.values):
            starts, ends = (row.values.field(i).to_numpy() for i in (0, 1))
            order = np.argsort(starts, kind="stable")
            starts, reach = starts[order], np.maximum.accumulate(ends[order])
            new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
            all_starts.append(starts[new])
            all_ends.append(reach[np.append(new[1:], len(starts)) - 1])
            counts.append(len(new))
        else:
            counts.append(0)
    empty = np.zeros(0, np.int64)
    spans = pa.StructArray.from_arrays(
        [pa.array(np.concatenate([empty, *c]), pa.int64()) for c in (all_starts, all_ends)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.cumsum(counts).astype(np.int32), spans)


def without(text: Column, spans: Column) -> Column:
    """The UTF-8 bytes of ``text`` outside ``spans``, as :func:`find_repeats` gives them."""
    return F.arrow_udf(_cut, "binary")(text, spans)


def text_without(text: Column, spans: Column) -> Column:
    """Like :func:`without`, as text: characters cut in two are left out."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        return pa.array([t.decode("utf-8", "ignore") for t in _cut(texts, lists).to_pylist()], pa.string())

    return cut(text, spans)


def _cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
    out = []
    for value, row in zip(texts, lists, strict=True):
        data, parts, at = (value.as_py() or "").encode(), [], 0
        for span in row.as_py() or []:
            parts.append(data[at : span["start"]])
            at = span["end"]
        out.append(b"".join([*parts, data[at:]]))
    return pa.array(out, pa.binary())
