"""Byte-level BPE encoding and decoding from a file of merge ranks.

Texts repeat most of their words, so a task encodes each distinct run between spaces once
and looks it up afterwards.  New words are merged together: words of similar length form
a padded matrix of ids, and in every round each row merges its leftmost pair of lowest
rank, found through a hash table of pairs; finished rows leave the matrix.  Very long
words, for which rounds over whole rows would cost the square of their length, take a
priority queue that merges the same pairs in the same order.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from docshift.llm.words import WordIds, ragged, release_memory, together

#: How texts are cut before merging; no merge crosses a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest word, in bytes, that is merged in a matrix.
MATRIX_BYTES = 128
#: Rows of one matrix.
MATRIX_ROWS = 1 << 15

_NONE = np.int32(np.iinfo(np.int32).max)
_FREE = np.uint32(0xFFFFFFFF)
#: White space followed by a space: there the text can't be cut at the space.
_WIDE_GAP = regex.compile(r"\s ")


class PairTable:
    """Hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.mask = (1 << max(4, int(8 * len(merged)).bit_length())) - 1
        self.keys = np.full(self.mask + 1, _FREE, dtype=np.uint32)
        self.values = np.full(self.mask + 1, _NONE, dtype=np.int32)
        keys = self._key(left, right)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == _FREE
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], (slots[~placed] + 1) & self.mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint32) << np.uint32(16)) | right.astype(np.uint32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(32)).astype(np.int64) & self.mask

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids; the largest 32-bit integer where the pair has none or an id is negative."""
        out = np.full(left.shape, _NONE, dtype=np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        keys = self._key(left.ravel()[open_], right.ravel()[open_])
        slots, flat = self._slot(keys), out.ravel()
        while len(open_):
            found = self.keys[slots]
            hit = found == keys
            flat[open_[hit]] = self.values[slots[hit]]
            more = ~hit & (found != _FREE)
            open_, keys, slots = open_[more], keys[more], (slots[more] + 1) & self.mask
        return flat.reshape(left.shape)


class ByteBpe:
    """Encoder and decoder of one rank file (base64 token and rank on each line)."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        if max(self.ranks.values()) >= 1 << 16:
            raise ValueError("token ids must be below 65,536")
        self.split = regex.compile(pattern).findall
        triples = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        self.pairs = PairTable(*np.array(triples, dtype=np.int32).reshape(-1, 3).T)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.lengths = np.zeros(max(self.ranks.values()) + 1, dtype=np.int64)
        tokens = [b""] * len(self.lengths)
        for token, rank in self.ranks.items():
            tokens[rank], self.lengths[rank] = token, len(token)
        self.spelled = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.words = WordIds(self._learn)

    def _merge_matrix(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of at most ``MATRIX_BYTES`` bytes: flat, and how many each has."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        ids = np.full((len(pieces), width), -1, dtype=np.int32)
        inside = np.arange(width) < lengths[:, None]
        ids[inside] = self.bytes[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        done = ids.copy()
        counts = lengths.copy()
        rows = np.arange(len(pieces))
        merged = self.pairs(ids[:, :-1], ids[:, 1:])
        while merged.shape[1]:
            at = merged.argmin(axis=1)
            rank = merged[np.arange(len(rows)), at]
            alive = rank != _NONE
            if not alive.all():
                done[rows[~alive], : ids.shape[1]] = ids[~alive]
                done[rows[~alive], ids.shape[1] :] = -1
                counts[rows[~alive]] = (ids[~alive] >= 0).sum(axis=1)
                rows, ids, merged, at, rank = rows[alive], ids[alive], merged[alive], at[alive], rank[alive]
                if not len(rows):
                    return done[done >= 0], counts
            every = np.arange(len(rows))
            ids[every, at] = rank
            column = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, column + (column > at[:, None]), axis=1)
            column = column[:-1]
            merged = np.take_along_axis(merged, column + (column > at[:, None] - 1), axis=1) if len(column) else merged[:, :0]
            for near in (at - 1, at):
                fits = (near >= 0) & (near < merged.shape[1])
                r, c = every[fits], near[fits]
                merged[r, c] = self.pairs(ids[r, c], ids[r, c + 1])
        done[rows, : ids.shape[1]] = ids
        done[rows, ids.shape[1] :] = -1
        counts[rows] = (ids >= 0).sum(axis=1)
        return done[done >= 0], counts

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one piece of any length: pairs leave a queue by rank, then position."""
        ids = self.bytes[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranks = self.pairs(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        queue = [(rank, i) for i, rank in enumerate(ranks) if rank != _NONE]
        heapq.heapify(queue)
        pair = lambda a, b: int(self.pairs(np.array([a]), np.array([b]))[0])
        while queue:
            rank, i = heapq.heappop(queue)
            if ids[i] < 0 or ranks[i] != rank:
                continue
            j = after[i]
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                ranks[i] = pair(rank, ids[after[i]])
                if ranks[i] != _NONE:
                    heapq.heappush(queue, (ranks[i], i))
            else:
                ranks[i] = int(_NONE)
            if (h := before[i]) >= 0:
                ranks[h] = pair(ids[h], rank)
                if ranks[h] != _NONE:
                    heapq.heappush(queue, (ranks[h], h))
        return np.array([i for i in ids if i >= 0], dtype=np.int32)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every piece, merged apart from the others: flat, and how many each has."""
        sizes = np.array([len(p) for p in pieces])
        parts: list[np.ndarray] = []
        order, counts = [], []
        buckets = np.digitize(sizes, [3, 5, 7, 9, 12, 16, 24, 32, 48, 64, 96, MATRIX_BYTES + 1])
        for bucket in np.unique(buckets):
            members = np.flatnonzero(buckets == bucket)
            if sizes[members[0]] > MATRIX_BYTES:
                found = [self._merge_long(pieces[i]) for i in members]
                order.append(members)
                parts += found
                counts.append(np.array([len(f) for f in found]))
                continue
            for k in range(0, len(members), MATRIX_ROWS):
                some = members[k : k + MATRIX_ROWS]
                ids, lengths = self._merge_matrix([pieces[i] for i in some])
                order.append(some)
                parts.append(ids)
                counts.append(lengths)
        flat, order, counts = np.concatenate(parts), np.concatenate(order), np.concatenate(counts)
        starts = np.cumsum(counts) - counts
        back = np.argsort(order)
        return flat[ragged(starts[back], counts[back])], counts[back]

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [self.split(word) for word in words]
        pieces = {piece: i for i, piece in enumerate(dict.fromkeys(p for s in split for p in s))}
        ids, counts = self.merge([p.encode() for p in pieces])
        starts = np.cumsum(counts) - counts
        used = np.array([pieces[p] for s in split for p in s])
        per_word = np.add.reduceat(counts[used], np.cumsum([0, *(len(s) for s in split)])[:-1])
        return ids[ragged(starts[used], counts[used])], per_word

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each has."""
        cut: list[str] = []
        sizes = []
        for text in texts:
            if not text:
                words = []
            elif _WIDE_GAP.search(text):
                words = self.split(text)
            else:
                first, *rest = text.split(" ")
                words = [" " + w for w in rest]
                if first:
                    words.insert(0, first)
            cut += words
            sizes.append(len(words))
        ids, lengths = self.words(cut)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *sizes])]
        return ids, np.diff(ends)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` spell."""
        return self.spelled[ragged(self.starts[ids], self.lengths[ids])]


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteBpe:
    """The tokenizer of a rank file, loaded once per Python worker."""
    return ByteBpe(path)


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a rank file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: Texts are encoded together up to this many characters.
_TOGETHER = 1 << 20


def encode_text(text: Column, path: str) -> Column:
    """Token ids of a text column, as ``array<int>``; a null or empty text has none.

    ``path`` names the rank file on every executor.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tokenizer(path)
        for column in texts:
            sizes = np.array([0 if n is None else n for n in pa.compute.binary_length(column).to_pylist()], dtype=np.int64)
            parts = [
                bpe.encode([t or "" for t in column.slice(a, b - a).to_pylist()]) for a, b in together(sizes, _TOGETHER)
            ]
            ids = np.concatenate([np.zeros(0, np.int32), *(p[0] for p in parts)])
            ends = np.cumsum(np.concatenate([[0], *(p[1] for p in parts)]))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
        bpe.words.forget()
        release_memory()

    return encode(text)


def decode_ids(ids: Column, path: str) -> Column:
    """The UTF-8 bytes that a column of token ids spells; null ids spell nothing."""

    @F.arrow_udf("binary")
    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tokenizer(path)
        for column in lists:
            lengths = np.array([0 if n is None else n for n in pa.compute.list_value_length(column).to_pylist()], dtype=np.int64)
            values = column.flatten().to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            out: list[bytes] = []
            for a, b in together(lengths, _TOGETHER):
                some = values[ends[a] : ends[b]]
                text = bpe.decode(some).tobytes()
                stops = np.concatenate([[0], np.cumsum(bpe.lengths[some])])[ends[a : b + 1] - ends[a]].tolist()
                out += [text[i:j] for i, j in zip(stops[:-1], stops[1:], strict=True)]
            yield pa.array(out, pa.binary())

    return decode(ids)
