"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two sets with a similarity of at least 0.75 share one of their rarest quarter of
shingles.  So:

1. every text gets its set's size and signature; equal sets are one *class* from here on;
2. each class sends its rarest shingles; classes that meet under one are tied together
   unless their sizes or a small outline of their sets rule out a link, which gives
   clusters that no link can leave;
3. each cluster's sets meet in one task, or, if it is large, in one task for each pair of
   its blocks.  There prefix, length, positional and suffix filters pick candidates, and
   each remaining pair is compared once;
4. links between classes, and the classes' copies, make the components.

Within a task a search runs from document to document and compares each only with those
not reached yet: a group of thousands of near copies costs a few comparisons a document,
not one for each pair.  No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.blocks import TextBlock, mix, text_blocks, windows
from docshift.llm.components import connected_components
from docshift.llm.slots import SLOTS, add_slot_rows, count_in_slots, slot_rows, slots
from docshift.llm.words import ragged, release_memory
from docshift.session import materialize

SHINGLE_WORDS = 5
#: Shingles that one task compares with as many others.
CELL_SHINGLES = 1_000_000
#: Classes under one shingle whose outlines are compared; more are tied by size alone.
COMPARED = 4_096


def shingle_sets(block: TextBlock) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes.

    A text with fewer words than a shingle has its whole word sequence as the only one; a
    text without words has none.
    """
    words, sizes = block.hashes(*block.word_spans, lower=True), np.diff(block.word_offsets)
    found, at = windows(words, block.word_offsets, SHINGLE_WORDS)
    cut = np.searchsorted(at, block.word_offsets)
    sets = [np.unique(found[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True)]
    for i in np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS)):
        own = words[block.word_offsets[i] : block.word_offsets[i + 1]]
        sets[i] = windows(own, np.array([0, len(own)]), len(own))[0] + np.uint64(len(own))
    return sets


def _signature(shingles: np.ndarray) -> int:
    total = np.array([mix(shingles).sum(dtype=np.uint64)]) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def _least_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fewest common shingles with which sets of sizes ``a`` and ``b`` reach 0.75."""
    return -(-3 * (a + b) // 7)


def _prefix(size: int) -> int:
    """How many of a set's rarest shingles must hold one of any similar set's."""
    return size - -(-3 * size // 4) + 1


def _outline(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each of some bins, about eight in each.

    The differences of two outlines add up to no more than that of the sets.
    """
    bins = 1 << max(4, int(len(shingles) // 8).bit_length())
    return np.minimum(np.bincount((shingles & np.uint64(bins - 1)).astype(np.int64), minlength=bins), 255).astype(np.uint8).tobytes()


def _halved(outlines: np.ndarray) -> np.ndarray:
    """The outlines with half as many bins."""
    half = outlines.shape[-1] // 2
    return outlines[..., :half] + outlines[..., half:]


def _in_order(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Shingles from the rarest to the commonest; ties by hash."""
    return shingles[np.argsort(counts[slots(shingles)], kind="stable")]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and signature of each text's set; at the end, how often shingles fell in each slot."""
    counts = np.zeros(SLOTS, dtype=np.int64)
    schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("class", pa.int64()), ("variant", pa.int64()), ("outline", pa.binary()), ("row", pa.int32()), ("counts", pa.list_(pa.int64()))])
    for batch in batches:
        sizes, classes, outlines = [], [], []
        for block in text_blocks(batch.column(1)):
            sets = shingle_sets(block)
            count_in_slots(counts, np.concatenate(sets))
            sizes += map(len, sets)
            classes += [_signature(s) if len(s) else None for s in sets]
            outlines += [_outline(s) for s in sets]
        n = len(sizes)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), batch.column(2), pa.array(outlines, pa.binary()),
                pa.nulls(n, pa.int32()), pa.nulls(n, schema.field("counts").type),
            ],
            schema=schema,
        )
    rows, lists = slot_rows(counts)
    empty = pa.nulls(len(rows), pa.int64())
    yield pa.RecordBatch.from_arrays([empty, empty, empty, empty, pa.nulls(len(rows), pa.binary()), rows, lists], schema=schema)
    release_memory()


def _ties(classes: np.ndarray, sizes: np.ndarray, outlines: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Ties that join all classes between which a link is possible."""
    levels = np.array([len(o) for o in outlines])
    tables = {}
    for level in np.unique(levels):
        rows = np.flatnonzero(levels == level)
        table = np.stack([outlines[i] for i in rows]).astype(np.int32)
        tables[int(level)] = rows, table, _halved(table)
    place = np.zeros(len(classes), dtype=np.int64)
    for rows, _, _ in tables.values():
        place[rows] = np.arange(len(rows))
    waiting = np.ones(len(classes), dtype=bool)
    for first in range(len(classes)):
        if not waiting[first]:
            continue
        waiting[first], queue = False, [first]
        while queue:
            i = queue.pop()
            level = int(levels[i])
            _, table, halved = tables[level]
            # Sets of similar size have as many bins, or half or twice as many.
            for other, own, column in ((level, table, 1), (level // 2, halved, 1), (2 * level, table, 2)):
                if other not in tables:
                    continue
                rows = tables[other][0]
                j = np.flatnonzero(waiting[rows] & (4 * np.minimum(sizes[rows], sizes[i]) >= 3 * np.maximum(sizes[rows], sizes[i])))
                apart = np.abs(tables[other][column][j] - own[place[i]]).sum(axis=1)
                j = rows[j]
                j = j[apart <= sizes[j] + sizes[i] - 2 * _least_common(sizes[j], sizes[i])]
                waiting[j] = False
                queue += j.tolist()
                yield from ((int(classes[i]), int(classes[k])) for k in j)


def _tie_groups(table: pa.Table) -> pa.Table:
    table = table.sort_by("group")
    groups, classes, sizes = (table[c].to_numpy() for c in ("group", "class", "size"))
    outlines = [np.frombuffer(o.as_buffer(), dtype=np.uint8) for o in table["outline"]]
    starts = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1)) if len(groups) else []
    ties = [t for a, b in zip(starts, [*starts[1:], len(groups)], strict=True) for t in _ties(classes[a:b], sizes[a:b], outlines[a:b])]
    a, b = np.array(ties, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _links(classes: np.ndarray, sides: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the documents of a cell as all its similar pairs would.

    ``sets`` are in common order.  With two sides only pairs across them count.
    """
    sizes = np.array([len(s) for s in sets])
    starts, flat = np.cumsum(sizes) - sizes, np.concatenate(sets)
    prefixes = np.array([_prefix(n) for n in sizes])
    entries = ragged(starts, prefixes)
    owner, place = np.repeat(np.arange(len(sets)), prefixes), entries - np.repeat(starts, prefixes)
    order = np.argsort(flat[entries], kind="stable")
    keys, owner, place = flat[entries][order], owner[order], place[order]
    # Shingles by the top bits of their hash: sets that differ there can't be similar.
    spread = np.zeros((len(sets), 16), dtype=np.int64)
    np.add.at(spread, (np.repeat(np.arange(len(sets)), sizes), (flat & np.uint64(15)).astype(np.int64)), 1)

    across = len(np.unique(sides)) > 1
    waiting, found = np.ones(len(sets), dtype=bool), []
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        waiting[first], queue = False, [first]
        while queue:
            i = queue.pop()
            own = sets[i]
            low = np.searchsorted(keys, own[: prefixes[i]])
            count = np.searchsorted(keys, own[: prefixes[i]], side="right") - low
            met = ragged(low, count)
            j, at_i, at_j = owner[met], np.repeat(np.arange(prefixes[i]), count), place[met]
            fits = waiting[j] & (4 * np.minimum(sizes[j], sizes[i]) >= 3 * np.maximum(sizes[j], sizes[i]))
            if across:
                fits &= sides[j] != sides[i]
            j, at_i, at_j = j[fits], at_i[fits], at_j[fits]
            if not len(j):
                continue
            # Common shingles so far, and at most the rest of the shorter remainder.
            common, last_i, last_j = np.bincount(j, minlength=len(sets)), np.zeros(len(sets), np.int64), np.zeros(len(sets), np.int64)
            np.maximum.at(last_i, j, at_i)
            np.maximum.at(last_j, j, at_j)
            j = np.flatnonzero(common)
            least = _least_common(sizes[j], sizes[i])
            fits = common[j] + np.minimum(sizes[i] - 1 - last_i[j], sizes[j] - 1 - last_j[j]) >= least
            fits &= np.abs(spread[j] - spread[i]).sum(axis=1) <= sizes[j] + sizes[i] - 2 * least
            j, least = j[fits], least[fits]
            if not len(j):
                continue
            theirs, ranked = flat[ragged(starts[j], sizes[j])], np.sort(own)
            hit = ranked[np.minimum(np.searchsorted(ranked, theirs), len(ranked) - 1)] == theirs
            near = j[np.add.reduceat(hit, np.cumsum(sizes[j]) - sizes[j], dtype=np.int64) >= least]
            waiting[near] = False
            queue += near.tolist()
            found.append((np.full(len(near), i), near))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
    return classes[a], classes[b]


def _link_cell(table: pa.Table) -> pa.Table:
    # A class may have come more than once.
    classes, rows = np.unique(table["class"].to_numpy(), return_index=True)
    sets = [table["shingles"][int(i)].values.to_numpy().view(np.uint64) for i in rows]
    a, b = _links(classes, table["block"].to_numpy()[rows], sets)
    return pa.table({"a": a, "b": b})


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the documents whose shingle sets have a similarity of 0.75 or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id``, the smallest id that links lead to, its own included, and
    ``variant``, Spark's hash of the text, which tells rows with equal ids apart.  Case of
    A-Z is ignored.  Null, empty and blank texts have no shingles and link with nothing.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("variant"))
    described = materialize(
        own.mapInArrow(_describe, "doc_id long, size long, class long, variant long, outline binary, row int, counts array<long>")
    )
    sets = described.where("row is null").select("doc_id", "size", "class", "variant", "outline")
    counts = add_slot_rows(described.where("row is not null").select("row", "counts"))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                new = [(c, s) for s in shingle_sets(block) if len(s) and (c := _signature(s)) not in seen and not seen.add(c)]
                if new:
                    kept = [_prefix(len(s)) for _, s in new]
                    shingles = np.concatenate([_in_order(s, counts)[:n] for (_, s), n in zip(new, kept, strict=True)])
                    per = lambda values: pa.array(np.repeat(np.array(values, dtype=np.int64), kept))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shingles.view(np.int64)), per([c for c, _ in new]), per([len(s) for _, s in new]).cast(pa.int32())],
                        names=["shingle", "class", "size"],
                    )
        release_memory()

    prefixes = own.select("text").mapInArrow(rarest, "shingle long, class long, size int")
    own_shingle = Window.partitionBy("shingle")
    met = prefixes.select("shingle", "class", "size", F.min("class").over(own_shingle).alias("least"), F.max("class").over(own_shingle).alias("most"))
    met = met.where("least < most").select("shingle", "class", "size", F.count(F.lit(1)).over(own_shingle).alias("n"))
    met = materialize(met)
    # Near copies meet under many shingles: each set of classes is looked at once.
    groups = met.where(F.col("n") <= COMPARED).groupBy("shingle").agg(F.array_sort(F.collect_set("class")).alias("classes"))
    groups = groups.select("classes").distinct().select(F.xxhash64("classes").alias("group"), F.explode("classes").alias("class"))
    # One row stands for its class; its hash covers id and text, as ids may repeat or be null.
    first = sets.where("class is not null").groupBy("class").agg(
        F.min(F.xxhash64("doc_id", "variant")).alias("row"), F.first("size").alias("size"), F.first("outline").alias("outline")
    )
    outlined = groups.join(first.select("class", "size", "outline"), "class")
    task = F.pmod("group", F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    tied = outlined.groupBy(task).applyInArrow(_tie_groups, "a long, b long")
    # Under a very common shingle, a link needs a chain of classes whose sizes differ by a quarter at most.
    order = own_shingle.orderBy("size", "class")
    chained = met.where(F.col("n") > COMPARED).select(
        "class", "size", F.lag("class").over(order).alias("before"), F.lag("size").over(order).alias("size_before")
    )
    tied = tied.union(chained.where("4 * size_before >= 3 * size").select("class", "before"))
    clusters = connected_components(tied)
    roots = clusters.select(F.col("root").alias("class"), "root").distinct()
    members = clusters.select(F.col("node").alias("class"), "root").union(roots)

    # The cells of a cluster: all in one, or every pair of its blocks.
    members = materialize(members.join(first.drop("outline"), "class"))
    volumes = members.groupBy("root").agg(F.sum("size").alias("volume"))
    total = volumes.agg(F.sum("volume")).first()[0] or 0
    blocks = F.ceil(F.col("volume") / CELL_SHINGLES).cast("int")
    dealt = members.join(volumes, "root").withColumn("blocks", blocks)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    together = F.pmod(F.xxhash64("root"), F.lit(max(1, total // CELL_SHINGLES)))
    cell = F.when(F.col("blocks") == 1, F.struct(together.alias("x"), F.lit(-1).alias("y"), F.lit(-1).alias("z"))).otherwise(
        F.struct(F.col("root").alias("x"), F.least("block", "other").alias("y"), F.greatest("block", "other").alias("z"))
    )
    dealt = dealt.groupBy("row", "class", "block").agg(F.collect_set(cell).alias("cells"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                found = [_in_order(s, counts).view(np.int64) for s in shingle_sets(block)]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                rest = [batch.column(i).slice(block.first, len(block)) for i in (1, 2, 3)]
                shingles = pa.ListArray.from_arrays(ends, np.concatenate(found))
                yield pa.RecordBatch.from_arrays([*rest, shingles], names=["class", "block", "cells", "shingles"])
        release_memory()

    spec = "class long, block int, cells array<struct<x:long,y:int,z:int>>, shingles array<long>"
    # This list grows with the corpus: never broadcast it.
    rows = own.select(F.xxhash64("doc_id", "variant").alias("row"), "text")
    compared = rows.hint("merge").join(dealt, "row").select("text", "class", "block", "cells").mapInArrow(compare, spec)
    cells = compared.select(F.explode("cells").alias("cell"), "class", "block", "shingles")
    links = cells.groupBy("cell").applyInArrow(_link_cell, "a long, b long")
    components = connected_components(links)

    placed = sets.join(components, F.col("class") == F.col("node"), "left").select(
        "doc_id", "size", "variant", F.coalesce("root", "class").alias("component")
    )
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "variant"
    )
