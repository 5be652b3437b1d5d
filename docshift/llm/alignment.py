"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text into tokens that lie end to end over the same bytes.  Where a
token of each ends at the same byte, the text falls into *groups*: the smallest stretches
that both spell with whole tokens.  A *link* is a pair of tokens that end together; how
often two ids are linked over the whole corpus tells which ids stand for each other.

Neither tokenizer merges across a space that follows a character other than white space.
So texts are cut there, and each distinct piece of a block of texts is tokenized and
aligned once: all tokens of all pieces are sorted by where they start, and a group ends
wherever a token starts at or after the furthest end so far.  Blocks are saved with the
distinct pairs they link; the corpus-wide counts then come back to each block by a join.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from docshift.llm.byte_bpe import SPLIT_PATTERN
from docshift.llm.words import ragged, together
from docshift.session import materialize

#: Bytes of text that share one table of pieces; a longer text forms a block alone.
BLOCK_BYTES = 3 << 20

#: A space to cut at.
_CUT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
#: Texts that have other spaces too: at either end or after white space.  Empty texts fit as well.
_OTHER_SPACE = r"^$|^ | $|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}] "

#: ``packed`` holds the documents and pieces of a block as compressed Arrow data.
_BLOCKS = "block long, packed binary, pairs array<long>, n_linked array<long>"
_DOCUMENTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _shown_bytes() -> dict[str, int]:
    """The character by which a byte-level vocabulary shows each byte.

    Printable Latin-1 characters stand for themselves, the rest take those from U+0100.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Spelling:
    """The bytes of every token id of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged(self.starts[ids], self.lengths[ids])]


def _per_row(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, of which ``counts`` follow one another."""
    ends = np.cumsum(counts)
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[ends] - total[ends - counts]


def coalesce(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the intervals by start, and the group of each interval in that order.

    A group breaks where an interval starts at or after the furthest end so far.
    """
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    new = starts[order] >= np.concatenate([[np.iinfo(np.int64).min], reach[:-1]])
    return order, np.cumsum(new) - 1


def overlaps(a_starts: np.ndarray, a_ends: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all overlapping pairs of two rows of intervals, each in order and without gaps."""
    low = np.searchsorted(b_ends, a_starts, side="right")
    count = np.searchsorted(b_starts, a_ends) - low
    return np.repeat(np.arange(len(a_starts)), count), ragged(low, count)


class Aligner:
    """A byte-level BPE tokenizer (A) beside a sentence-piece one (B)."""

    def __init__(self, byte_level: str, sentence_piece: str):
        shown = _shown_bytes()
        with open(byte_level, encoding="utf-8") as file:
            # Ids follow the order of the merges, so they serve as ranks.
            ranks = {bytes(shown[c] for c in token): i for token, i in json.load(file)["model"]["vocab"].items()}
        self.a = Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=sentence_piece)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.a_bytes = _Spelling(tokens)
        self.b_bytes = _Spelling([self._piece(i) for i in range(self.b.get_piece_size())])
        self.numbers = _Spelling([b"%d," % i for i in range(max(len(tokens), self.b.get_piece_size()))])

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _tokens(self, pieces: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, _Spelling]]:
        encode = self.a.encode_ordinary
        for found, spelling in (([encode(" " + p) for p in pieces], self.a_bytes), (self.b.encode(pieces, num_threads=1), self.b_bytes)):
            counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            yield np.fromiter(chain.from_iterable(found), dtype=np.int64, count=int(counts.sum())), counts, spelling

    def align(self, pieces: pa.StringArray) -> dict[str, np.ndarray | pa.Array]:
        """Token, group and link counts of every piece, its groups as text, and its links.

        The text has a comma after each token but the last of A's, which a bar follows, and
        the last of a group, which a semicolon follows.

        ``good`` tells whether both tokenizers spell a space and the piece; the others
        have no tokens.
        """
        sizes, pieces = pc.binary_length(pieces).to_numpy().astype(np.int64) + 1, pieces.to_pylist()
        data = np.frombuffer(" ".join(["", *pieces]).encode(), dtype=np.uint8)
        begin = np.cumsum(sizes) - sizes
        good, found = np.ones(len(pieces), dtype=bool), list(self._tokens(pieces))
        for ids, counts, spelling in found:
            same = _per_row(spelling.lengths[ids], counts) == sizes
            if len(at := np.flatnonzero(same)):
                equal = spelling(ids[np.repeat(same, counts)]) == data[ragged(begin[at], sizes[at])]
                same[at] = _per_row(equal, sizes[at]) == sizes[at]
            good &= same

        ids, owner, starts, ends = [], [], [], []
        for (own, counts, spelling) in found:
            of = np.repeat(np.arange(len(pieces)), counts)
            own, of = own[good[of]], of[good[of]]
            lengths = spelling.lengths[own]
            first = np.cumsum(np.where(good, sizes, 0)) - np.where(good, sizes, 0)
            # Good pieces lie end to end, so their tokens do.
            stop = np.cumsum(lengths)
            assert not len(stop) or stop[-1] == first[-1] + (sizes[-1] if good[-1] else 0)
            ids, owner, starts, ends = [*ids, own], [*owner, of], [*starts, stop - lengths], [*ends, stop]

        left, right = overlaps(starts[0], ends[0], starts[1], ends[1])
        linked = ends[0][left] == ends[1][right]
        left, right = left[linked], right[linked]

        side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
        order, group = coalesce(np.concatenate(starts), np.concatenate(ends))
        # Within a group A's tokens come first, each kind in order.
        inner = np.lexsort((side[order], group))
        order, group = order[inner], group[inner]
        tokens, of, side = np.concatenate(ids)[order], np.concatenate(owner)[order], side[order]
        stops = np.cumsum(self.numbers.lengths[tokens])
        spelled = self.numbers(tokens)
        spelled[stops[:-1][side[1:] != side[:-1]] - 1] = ord("|")
        spelled[stops[np.flatnonzero(np.diff(group, append=-1))] - 1] = ord(";")
        of_piece = np.concatenate([[0], stops])[np.cumsum([0, *np.bincount(of, minlength=len(pieces))])]
        return {
            "good": good,
            "a_tokens": np.bincount(owner[0], minlength=len(pieces)),
            "b_tokens": np.bincount(owner[1], minlength=len(pieces)),
            "groups": np.bincount(of[np.flatnonzero(np.diff(group, prepend=-1))], minlength=len(pieces)),
            "spelled": pa.StringArray.from_buffers(len(pieces), pa.py_buffer(of_piece.astype(np.int32)), pa.py_buffer(spelled)),
            "links": np.bincount(owner[0][left], minlength=len(pieces)),
            "pairs": (ids[0][left] << 32) | ids[1][right],
        }


@lru_cache(maxsize=1)
def aligner(byte_level: str, sentence_piece: str) -> Aligner:
    """The tokenizers of two files, loaded once per Python worker."""
    return Aligner(byte_level, sentence_piece)


def tokenizer_files(folder: str | None = None, byte_level: str = "byte_bpe_50k.json", sentence_piece: str = "piece_bpe_32k.model") -> tuple[str, str]:
    """Paths of both tokenizers; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, byte_level), os.path.join(folder, sentence_piece)


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _cut(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """The parts of the texts that no token crosses, without the space before each: an order
    of the texts, how many parts each has in that order, and all parts."""
    other = pc.match_substring_regex(texts, _OTHER_SPACE)
    simple = pc.split_pattern(texts.filter(pc.invert(other)), " ")
    rest = [_CUT.split(t) if t else [] for t in texts.filter(other).to_pylist()]
    order = np.argsort(other.to_numpy(zero_copy_only=False), kind="stable")
    counts = np.concatenate([simple.value_lengths().to_numpy(), np.array([len(x) for x in rest], dtype=np.int32)]).astype(np.int64)
    return order, counts, pa.concat_arrays([simple.flatten(), pa.array(chain.from_iterable(rest), pa.string())])


def _align_block(tools: Aligner, doc_ids: pa.Array, texts: pa.StringArray, block: int) -> pa.RecordBatch:
    order, counts, pieces = _cut(texts)
    pieces = pieces.dictionary_encode()
    used, pieces = pieces.indices.to_numpy(), pieces.dictionary
    found = tools.align(pieces)
    # A text with a piece that one tokenizer spells otherwise has no tokens.
    whole = _per_row(~found.pop("good")[used], counts) == 0
    used, counts = used[np.repeat(whole, counts)], np.where(whole, counts, 0)
    pairs, linked = np.unique(found.pop("pairs"), return_inverse=True)
    times = np.repeat(np.bincount(used, minlength=len(pieces)), found["links"])
    n_linked = np.bincount(linked, weights=times, minlength=len(pairs)).astype(np.int64)
    lists = {"doc_id": doc_ids.take(pa.array(order)), "n_pieces": counts, "pieces": used, "linked": linked, **found}
    packed = pa.RecordBatch.from_pydict({k: _one_list(x if isinstance(x, pa.Array) else pa.array(x, pa.int32())) for k, x in lists.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, packed.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(packed)
    return pa.RecordBatch.from_arrays(
        [pa.array([block]), pa.array([sink.getvalue().to_pybytes()]), _one_list(pa.array(pairs)), _one_list(pa.array(n_linked))],
        names=["block", "packed", "pairs", "n_linked"],
    )


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed, rated in zip(batch.column("packed"), batch.column("rated"), strict=True):
            value = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
            value = {name: value.column(name)[0].values for name in value.schema.names}
            used, counts, links, linked = (value[c].to_numpy().astype(np.int64) for c in ("pieces", "n_pieces", "links", "linked"))
            count = best = np.zeros(0, dtype=np.int64)
            if rated.is_valid:
                # Pairs are numbered in ascending order.
                order = np.argsort(rated.values.field(0).to_numpy())
                count, best = (rated.values.field(i).to_numpy(zero_copy_only=False)[order] for i in (1, 2))
            per_piece = [*(value[c].to_numpy() for c in ("a_tokens", "b_tokens", "groups")), links, _per_row(best[linked], links), _per_row(count[linked], links)]
            sums = [_per_row(x[used], counts) for x in per_piece]
            spelled, stops, used = value["spelled"].to_pylist(), np.cumsum(counts), used.tolist()
            # The text of all groups is several times as long as the documents: hand it on in parts.
            for a, b in together(counts, 1 << 17):
                texts = ["".join(map(spelled.__getitem__, used[j - n : j]))[:-1] for n, j in zip(counts[a:b].tolist(), stops[a:b].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [value["doc_id"][a:b], *(pa.array(s[a:b]) for s in sums), pa.array(texts, pa.string())],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
                )


def align_tokenizers(docs: DataFrame, byte_level: str, sentence_piece: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a sentence-piece one (B).

    Both read a space before the text; special tokens are never made.  Returns one row per
    row of ``docs``: ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair of ids is linked as often as any pair with
    the same B id), ``count_sum`` (how often the pair of each link is linked over all
    documents, added up) and ``groups``, the ids of each group as in ``a1,a2|b1;a3|b2``.

    A null or empty text, and one that a tokenizer does not give back byte for byte, has
    no tokens: zeros and an empty ``groups``.  The paths name files on every executor.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, block = aligner(byte_level, sentence_piece), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.array([n or 0 for n in pc.binary_length(batch.column(1)).to_pylist()], dtype=np.int64)
            for a, b in together(sizes, BLOCK_BYTES):
                yield _align_block(tools, batch.column(0)[a:b], batch.column(1)[a:b].fill_null(""), block)
                block += 1

    saved = materialize(docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(blocks, _BLOCKS))
    linked = saved.select(F.explode(F.arrays_zip("pairs", "n_linked")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
    linked = linked.agg(F.sum("p.n_linked").alias("count")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    most = linked.groupBy("b").agg(F.max("count").alias("most"))
    rated = linked.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    wanted = saved.select("block", F.explode("pairs").alias("pair")).join(rated, "pair")
    wanted = wanted.groupBy("block").agg(F.collect_list(F.struct("pair", "count", "best")).alias("rated"))
    return saved.select("block", "packed").join(wanted, "block", "left").mapInArrow(_finish, _DOCUMENTS)
