"""Ranked search of a corpus for many texts at once, by scanning the corpus.

No index of the documents is kept.  The terms of all searched items form one Aho-Corasick
automaton, each guarded by a boundary on both sides, which every task runs over whole
texts: that finds how often each document has each term.  The terms lead back to the items
that hold them, and each task keeps only an item's best documents.

A term is a run of letters, digits and characters beyond ASCII; A-Z are taken as a-z.  A
document's score for an item adds up, over the item's distinct terms, the term's weight
times its saturated frequency.  Apart from the weights' logarithm all numbers are 64-bit
integers, so that reruns and other layouts of the data give the same ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.blocks import text_blocks
from docshift.llm.words import ragged, together
from docshift.session import materialize

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Terms that one scan looks for at most; more take further scans.  One item's terms stay together.
SCANNED_TERMS = 200_000
#: Pairs of a document and an item that are scored at once.
SCORED = 1 << 21

#: Every byte of a term as it counts, any other as a space.
_PLAIN = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8)
#: Stands for a null id.
_LAST = (1 << 63) - 1


@dataclass
class SearchedItems:
    """Items and their terms: term ``terms[i]`` leads to ``items[starts[i]:starts[i + 1]]``."""

    ids: list[int | None]
    terms: list[str]
    starts: np.ndarray
    items: np.ndarray

    @staticmethod
    def of(rows: list[tuple[int | None, list[str]]]) -> SearchedItems:
        numbers: dict[str, int] = {}
        pairs = np.array([(numbers.setdefault(t, len(numbers)), i) for i, (_, terms) in enumerate(rows) for t in terms]).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        return SearchedItems([r[0] for r in rows], list(numbers), np.searchsorted(pairs[:, 0], np.arange(len(numbers) + 1)), pairs[:, 1])

    def automaton(self) -> ahocorasick.Automaton:
        """Finds the number of every term, with a space before and after."""
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term} ", number)
        found.make_automaton()
        return found


def _searched(items: DataFrame, item_id: str, text: str) -> Iterator[SearchedItems]:
    """The items in parts of a bounded number of terms, from the smallest id on."""
    lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = items.select(F.col(item_id).cast("long").alias("item"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))
    part, size = [], 0
    for item, rows in groupby(terms.distinct().orderBy("item", "term").toLocalIterator(), key=lambda r: r.item):
        own = [r.term for r in rows]
        if part and size + len(own) > SCANNED_TERMS:
            yield SearchedItems.of(part)
            part, size = [], 0
        part.append((item, own))
        size += len(own)
    if part:
        yield SearchedItems.of(part)


def count_terms(docs: DataFrame, automaton: ahocorasick.Automaton) -> DataFrame:
    """``doc_id``, ``n_terms`` and, for each term of the automaton that the text holds, its
    number (``terms``) and how often it occurs (``times``).

    ``docs`` has the columns ``doc_id`` and ``text``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                plain = _PLAIN[block.data]
                n_terms = np.diff(np.searchsorted(block.spans(plain != 32)[0], block.offsets))
                # A space before, between and after the texts; the automaton counts characters.
                spaced = np.insert(plain, block.offsets, 32)
                ends = np.cumsum((spaced & 0xC0) != 0x80)[block.offsets[1:] + np.arange(1, len(block) + 1)] - 1
                matches = chain.from_iterable(shared.value.iter(spaced.tobytes().decode()))
                at, term = np.fromiter(matches, dtype=np.int64).reshape(-1, 2).T
                keys, times = np.unique((np.searchsorted(ends, at) << 32) | term, return_counts=True)
                stops = np.searchsorted(keys >> 32, np.arange(len(block) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(block)), pa.array(n_terms, pa.int64()),
                        pa.ListArray.from_arrays(stops, pa.array(keys & 0xFFFFFFFF, pa.int32())),
                        pa.ListArray.from_arrays(stops, pa.array(times, pa.int64())),
                    ],
                    names=["doc_id", "n_terms", "terms", "times"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, n_terms long, terms array<int>, times array<long>")


def _frequencies(counted: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs."""
    found = np.zeros(n_terms, dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        found[term] = n
    return found


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` highest scores of each item, equal ones by document, in order."""
    order = np.lexsort((doc, -score, item))
    ranked = item[order]
    first = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < most]
    return item[first], score[first], doc[first]


def _search_part(docs: DataFrame, part: SearchedItems, most: int) -> DataFrame:
    counted = materialize(count_terms(docs, part.automaton()))
    n_docs, n_all = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in _frequencies(counted, len(part.terms)).tolist()])
    reach, n_items = np.diff(part.starts), len(part.ids)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.zeros(0, np.int64),) * 3
        least = np.ones(n_items)
        for batch in batches:
            ids = batch.column(0).fill_null(_LAST).to_numpy()
            length = 10 + 90 * batch.column(1).to_numpy() * n_docs // max(1, n_all)
            terms, times = (batch.column(i).flatten().to_numpy() for i in (2, 3))
            stops = np.concatenate([[0], np.cumsum(batch.column(2).value_lengths().to_numpy())])
            led = np.concatenate([[0], np.cumsum(reach[terms])])[stops]
            for a, b in together(np.maximum(n_items, np.diff(led)), SCORED):
                own = slice(stops[a], stops[b])
                term, n, doc = terms[own], times[own], np.repeat(np.arange(b - a), np.diff(stops[a : b + 1]))
                gain = weights[term] * (1_000_000_000 * n // (1000 * n + 8 * length[a:b][doc]))
                item = part.items[ragged(part.starts[term], reach[term])]
                # Sums of whole numbers this small are exact as floats.
                scores = np.bincount(np.repeat(doc, reach[term]) * n_items + item, np.repeat(gain, reach[term]), (b - a) * n_items)
                doc, item = np.nonzero(scores.reshape(b - a, n_items) >= least)
                found = item, scores[doc * n_items + item].astype(np.int64), ids[a:b][doc]
                best = _best(*map(np.concatenate, zip(best, found, strict=True)), most)
                full = np.flatnonzero(np.bincount(best[0], minlength=n_items) == most)
                least[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
        item, score, doc = best
        yield pa.RecordBatch.from_arrays(
            [pa.array([part.ids[i] for i in item], pa.int64()), pa.array(doc, mask=doc == _LAST), pa.array(score)], names=["item_id", "doc_id", "score"]
        )

    return counted.mapInArrow(rank, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``most`` best documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Equal scores go by ascending ``doc_id``, null last.  Only documents that share a term
    of positive weight with the item are ranked, so an item without terms has no rows.
    Items that share an id, null included, are one item with the terms of all.  Each row of
    ``docs`` is a document of its own, whatever its id.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for part in _searched(items, item_id, text):
        found = found.union(_search_part(texts, part, most))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
