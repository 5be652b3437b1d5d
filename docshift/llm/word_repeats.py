"""Removing passages of words that stand earlier in the corpus.

A word goes when it lies in a window of 20 words that also starts earlier: in a document
with a smaller id, or further up in its own.  Suffix automata tell how long a passage has
been seen before, word for word.  One automaton of the whole corpus would fit no machine,
so the corpus is cut into shards between which no window is shared:

1. each window is known by its *anchor*, the least hash of the runs of 6 words in it.
   Equal windows have equal anchors, and neighbouring windows mostly share theirs.  Word
   runs that very many documents hold serve only where a window has no other;
2. a stretch of windows with one anchor that stands earlier as a whole goes at once.
   Where different stretches share an anchor, the first of each kind is sent with its
   words to the shard of that anchor;
3. there all stretches of an anchor stream through one growing suffix automaton, earliest
   first.  The state reached after each word gives the matching statistic: how many of
   the last words stand earlier.  Where that is 20 or more, they go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.blocks import TextBlock, run_hashes, text_blocks, windows
from docshift.llm.slots import SLOTS, add_slot_rows, count_in_slots, slot_rows, slots
from docshift.llm.words import ragged

#: Words of a passage that counts as repeated, and of the runs that anchor it.
WINDOW, ANCHOR = 20, 6
#: A run of words is common when its slot counts this many times the mean, and this much at least.
COMMON_TIMES, COMMON_LEAST = 20, 1_000
#: Words of the corpus for each shard, and words that one automaton holds at most.
SHARD_WORDS, AUTOMATON_WORDS = 200_000, 200_000

#: Stands for a null id.
_LAST = (1 << 63) - 1
_PLACE = ["id", "variant", "start"]
_SENT = "shard int, anchor long, id long, variant int, start int, end int, words array<long>"
_PASSAGES = pa.schema(
    [("shard", pa.int32()), ("anchor", pa.int64()), ("id", pa.int64()), ("variant", pa.int32())]
    + [("start", pa.int32()), ("end", pa.int32()), ("words", pa.list_(pa.int64()))]
)


class SuffixAutomaton:
    """The passages fed so far; each word costs a few steps, however much was fed before."""

    def __init__(self) -> None:
        self.after: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _split(self, state: int, word: int, shorter: int) -> int:
        """A state for the strings that end in ``shorter`` and ``word``, taken from a longer one."""
        new, after, link = len(self.link), self.after, self.link
        long = after[state][word]
        after.append(after[long].copy())
        link.append(link[long])
        self.length.append(shorter + 1)
        link[long] = new
        while state >= 0 and after[state].get(word) == long:
            after[state][word] = new
            state = link[state]
        return new

    def feed(self, passage: list[int]) -> list[int]:
        """Add a passage; after each of its words, how many of the last ones stood earlier,
        in a passage fed before or further up in this one."""
        after, link, length = self.after, self.link, self.length
        last, seen = 0, []
        for word in passage:
            if (known := after[last].get(word)) is not None:
                # All of the passage up to here stands in an earlier one.
                last = known if length[known] == length[last] + 1 else self._split(last, word, length[last])
                seen.append(length[last])
                continue
            new, state = len(link), last
            after.append({})
            length.append(length[last] + 1)
            link.append(0)
            while state >= 0 and word not in after[state]:
                after[state][word] = new
                state = link[state]
            if state >= 0:
                known = after[state][word]
                link[new] = known if length[known] == length[state] + 1 else self._split(state, word, length[state])
            last = new
            seen.append(length[link[new]])
        return seen


def _stretches(block: TextBlock, common: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """The words' hashes, and the anchor, first window, number of windows of each stretch,
    and whether its anchor stands in it twice."""
    words, offsets = block.hashes(*block.word_spans), block.word_offsets
    found, at = windows(words, offsets, ANCHOR)
    if common is not None:
        found = (found >> np.uint64(1)) | (common[slots(found)].astype(np.uint64) << np.uint64(63))
    runs = np.zeros(len(words), dtype=np.uint64)
    runs[at] = found
    whole = np.arange(len(words)) + WINDOW <= np.repeat(offsets[1:], np.diff(offsets))
    count, reach = len(words) - WINDOW + 1, WINDOW - ANCHOR + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return words, runs[:0], none, none, none > 0
    least = np.lib.stride_tricks.sliding_window_view(runs, reach)[:count].min(axis=1)
    new = whole[:count].copy()
    new[1:] &= ~whole[: count - 1] | (least[1:] != least[:-1])
    # A text ends with windows that aren't whole, so a stretch never crosses into the next.
    starts, total = np.flatnonzero(new), np.concatenate([[0], np.cumsum(whole)])
    counts = np.diff(np.append(total[starts], total[-1]))
    anchors = least[starts]
    inside = runs[ragged(starts, counts + reach - 1)] == np.repeat(anchors, counts + reach - 1)
    twice = np.add.reduceat(inside, np.cumsum(counts + reach - 1) - counts - reach + 1, dtype=np.int64) > 1 if len(starts) else starts > 0
    return words, anchors, starts, counts, twice


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, size = np.zeros(SLOTS, dtype=np.int64), 0
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            words, anchors, *_ = _stretches(block, None)
            count_in_slots(counts, anchors)
            size += len(words)
    rows, lists = slot_rows(counts)
    yield pa.RecordBatch.from_arrays([rows, lists, pa.array([size, *[0] * (len(rows) - 1)])], names=["row", "counts", "size"])


def _repeated_windows(passages: list[np.ndarray]) -> list[np.ndarray]:
    """Which windows of each passage stand earlier, in it or in one before it."""
    if sum(map(len, passages)) <= AUTOMATON_WORDS:
        automaton = SuffixAutomaton()
        return [np.array(automaton.feed(p.tolist())[WINDOW - 1 :]) >= WINDOW for p in passages]
    # Too much for one automaton: each takes some of the windows, equal ones together.
    sizes, flat = np.array([len(p) for p in passages]), np.concatenate(passages)
    keys, at = windows(flat.view(np.uint64), np.concatenate([[0], np.cumsum(sizes)]), WINDOW)
    order, repeated = np.argsort(keys, kind="stable"), np.zeros(len(keys), dtype=bool)
    new = np.flatnonzero(np.diff(keys[order], append=keys[order[-1:]] + np.uint64(1))) + 1
    full = np.arange(0, len(keys), max(1, AUTOMATON_WORDS // WINDOW))
    for turn in np.split(order, np.unique(new[np.searchsorted(new, full[1:])])):
        automaton = SuffixAutomaton()
        for i in turn:
            repeated[i] = automaton.feed(flat[at[i] : at[i] + WINDOW].tolist())[-1] >= WINDOW
    return np.split(repeated, np.cumsum(sizes - WINDOW + 1)[:-1])


def _match_shard(table: pa.Table) -> pa.Table:
    """Spans of words that stand earlier, for all passages of a shard."""
    known = table.filter(pc.is_null(table["words"])).select(["id", "variant", "start", "end"])
    table = table.filter(pc.is_valid(table["words"])).sort_by([(c, "ascending") for c in ("anchor", *_PLACE)])
    anchor, *place = (table[c].to_numpy() for c in ("anchor", *_PLACE))
    # Rows that share id, text and place are one document's.
    fresh = np.any([np.diff(x, prepend=x[:1] + 1) != 0 for x in (anchor, *place)], axis=0)
    rows = np.flatnonzero(fresh)
    words = table["words"].combine_chunks()
    found = []
    for group in np.split(rows, np.flatnonzero(np.diff(anchor[rows])) + 1) if len(rows) else []:
        for row, repeated in zip(group, _repeated_windows([words[int(i)].values.to_numpy() for i in group]), strict=True):
            edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
            found += [(row, a, b + WINDOW - 1) for a, b in edges.reshape(-1, 2)]
    row, first, last = np.array(found, dtype=np.int64).reshape(-1, 3).T
    ids, variants, starts = (x[row] for x in place)
    return pa.concat_tables([known, pa.table([ids, variants, starts + first, starts + last], names=known.column_names).cast(known.schema)])


def remove_repeated_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``: the words that stay, in order,
    joined by one space.

    Words are separated by white space of ASCII and compare exactly.  All windows are
    judged on the texts as they come, not on what is left of them.  A null id counts as the
    largest; rows with equal ids go by a hash of their texts, and rows with equal ids and
    texts are one document.  A null or empty text has no words.
    """
    counted = docs.select(text).mapInArrow(_count_anchors, "row int, counts array<long>, size long")
    counted = counted.persist()
    n_words = counted.agg(F.sum("size")).first()[0] or 0
    counts = add_slot_rows(counted.select("row", "counts"))
    counted.unpersist()
    common = counts > max(COMMON_LEAST, COMMON_TIMES * counts.mean())
    shards = max(1, -(-n_words // SHARD_WORDS))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                words, anchors, starts, counts, twice = _stretches(block, common)
                owner = np.searchsorted(block.word_offsets, starts, side="right") - 1
                kinds = run_hashes(words, starts, starts + counts + WINDOW - 1)
                ids, variants = (pc.take(batch.column(i), pa.array(owner + block.first)) for i in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchors.view(np.int64)), pa.array(kinds.view(np.int64)), ids, variants,
                        pa.array((starts - block.word_offsets[owner]).astype(np.int32)), pa.array(counts.astype(np.int32)), pa.array(twice),
                    ],
                    names=["anchor", "kind", *_PLACE, "count", "twice"],
                )

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                words, out = block.hashes(*block.word_spans).view(np.int64), []
                for i in range(len(block)):
                    found = batch.column("__found")[block.first + i].values
                    anchors, starts, counts, copied = (found.field(c).to_numpy(zero_copy_only=False) for c in range(4))
                    place, begin = [batch.column(c)[block.first + i].as_py() for c in ("__id", "__variant")], block.word_offsets[i]
                    ends = starts + counts + WINDOW - 1
                    order = np.flatnonzero(copied)[np.argsort(starts[copied])]
                    apart = np.flatnonzero(starts[order][1:] > ends[order][:-1])
                    for a, b in zip(starts[order][np.append(0, apart + 1)] if len(order) else [], ends[order][np.append(apart, -1)] if len(order) else [], strict=True):
                        out.append((place[0] % shards, None, *place, a, b, None))
                    for k in np.flatnonzero(~copied):
                        out.append((anchors[k] % shards, anchors[k], *place, starts[k], ends[k], words[begin + starts[k] : begin + ends[k]]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), _PASSAGES.types, strict=True)], schema=_PASSAGES)

    # Both joins take the same rows dealt out by id and text, so Spark shuffles the texts once.
    keyed = docs.withColumns({"__id": F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)), "__variant": F.hash(text)})
    found = keyed.select("__id", "__variant", text).mapInArrow(
        stretches, "anchor long, kind long, id long, variant int, start int, count int, twice boolean"
    )
    place, of_anchor = F.struct(*_PLACE), Window.partitionBy("anchor")
    found = found.repartition("anchor").withColumn("earliest", F.min(place).over(Window.partitionBy("anchor", "kind")))
    found = found.withColumn("mixed", F.min("kind").over(of_anchor) < F.max("kind").over(of_anchor)).withColumn("copied", place > F.col("earliest"))
    shared = found.where("copied or mixed or twice").groupBy(F.col("id").alias("__id"), F.col("variant").alias("__variant"))
    shared = shared.agg(F.collect_list(F.struct("anchor", "start", "count", "copied")).alias("__found"))
    sent = keyed.join(shared, ["__id", "__variant"]).mapInArrow(passages, _SENT)
    spans = sent.groupBy("shard").applyInArrow(_match_shard, "id long, variant int, start int, end int")
    spans = spans.groupBy(F.col("id").alias("__id"), F.col("variant").alias("__variant")).agg(F.collect_list(F.struct("start", "end")).alias("__spans"))
    cut = F.arrow_udf(_cut, "struct<n_words:bigint,n_removed:bigint,kept:string>")
    left = keyed.join(spans, ["__id", "__variant"], "left").withColumn("__left", cut(text, "__spans"))
    return left.select(*(F.col(f"`{c}`") for c in docs.columns), "__left.*")


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    counts, removed, kept = [], [], []
    for text, found in zip(texts, spans, strict=True):
        words = (text.as_py() or "").encode().split()
        counts.append(len(words))
        if found.is_valid:
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(edges, found.values.field(0).to_numpy(), 1)
            np.add.at(edges, found.values.field(1).to_numpy(), -1)
            words = [w for w, gone in zip(words, np.cumsum(edges[:-1]).tolist(), strict=True) if not gone]
        removed.append(counts[-1] - len(words))
        kept.append(b" ".join(words).decode())
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])
