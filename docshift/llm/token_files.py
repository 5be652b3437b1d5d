"""Tokenized corpora in files that training jobs can read at any offset.

A token folder holds blocks in ascending document order.  A block is the ids of its
documents, one after the other, in two bytes each where the vocabulary allows it, with
the documents' boundaries in an Elias-Fano code.  Blocks are rows of Parquet files, so
any store that Spark reaches can hold them, and a lost executor leaves no half-written
block behind.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docshift.llm.elias_fano import EliasFano
from docshift.llm.words import WordIds, release_memory, together

#: A block closes once it holds this many ids; a document is never split.
BLOCK_IDS = 2 << 20
#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Words encoded as one text; the library needs some hundred bytes for each.
LEARNED_TOGETHER = 20_000

BLOCKS = (
    "part int, block int, n_docs long, n_tokens long, doc_ids array<bigint>, id_bytes int, ids binary, "
    "low_bits int, low binary, high binary, samples binary"
)
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


#: Where an ASCII letter meets a mark other than an apostrophe: always a token's edge.
_EDGE = re.compile(rb"([a-z])(?=[!-&(-/:-@\[-`{-~])")
_BETWEEN = b"\x07"


class WordTokenizer:
    """A ``tokenizers`` file that lower-cases and whose splitter never looks past white
    space or mixes letters with marks."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.id_bytes = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.between = self._ids(_BETWEEN.decode())[0]
        self.words = WordIds(self._learn, REMEMBERED)

    def _learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, one word after the other, and how many each has."""
        parts = [self._learn_some(words[i : i + LEARNED_TOGETHER]) for i in range(0, len(words), LEARNED_TOGETHER)]
        ids, counts = zip(*parts, strict=True)
        return np.concatenate(ids), np.concatenate(counts)

    def _learn_some(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words: encoded as one text, with a mark between them that no
        word holds, which is much faster than a call or a result for each."""
        lone = [w for w in words if _BETWEEN in w]
        found = np.array(self._ids(f" {_BETWEEN.decode()} ".join(w.decode() for w in words)), dtype=np.int32)
        cuts = np.flatnonzero(found == self.between)
        if lone or len(cuts) != len(words) - 1:
            ids = [self._ids(w.decode()) for w in words]
            return np.array([i for some in ids for i in some], dtype=np.int32), np.array([len(i) for i in ids])
        return np.delete(found, cuts), np.diff(np.concatenate([[-1], cuts, [len(found)]])) - 1

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each has."""
        cut: list[bytes] = []
        sizes = [0]
        for text in texts:
            cut += _EDGE.sub(rb"\1 ", text.encode().lower()).split()
            sizes.append(len(cut))
        ids, lengths = self.words(cut)
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[sizes])


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _block(part: int, block: int, doc_ids: list, ids: list[np.ndarray], counts: list[np.ndarray], id_bytes: int) -> pa.RecordBatch:
    flat, counts = np.concatenate(ids), np.concatenate(counts)
    bounds = EliasFano.encode(np.concatenate([[0], np.cumsum(counts)]))
    row = {
        "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
        "n_docs": pa.array([len(doc_ids)], pa.int64()), "n_tokens": pa.array([len(flat)], pa.int64()),
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())), "id_bytes": pa.array([id_bytes], pa.int32()),
        "ids": pa.array([flat.astype(f"<u{id_bytes}").tobytes()], pa.binary()),
        "low_bits": pa.array([bounds.low_bits], pa.int32()), "low": pa.array([bounds.low], pa.binary()),
        "high": pa.array([bounds.high], pa.binary()), "samples": pa.array([bounds.samples], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(row)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` to it, and write the token folder ``path``.

    Documents are written in ascending id order, null ids first, equal ids in the order of
    their texts.  A null or empty text holds only the end id; an empty table gives a
    folder without blocks.  ``tokenizer`` names the tokenizer file on every executor.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, ids, counts = [], [], []
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1)
            sizes = np.array([n or 0 for n in pa.compute.binary_length(texts).to_pylist()])
            for a, b in together(sizes, 6 << 20):
                found, lengths = encoder.encode([t or "" for t in texts.slice(a, b - a).to_pylist()])
                ids.append(np.insert(found, np.cumsum(lengths), end_id))
                counts.append(lengths + 1)
                doc_ids += keys[a:b]
                if sum(map(len, ids)) >= BLOCK_IDS:
                    yield _block(part, block, doc_ids, ids, counts, encoder.id_bytes)
                    doc_ids, ids, counts, block = [], [], [], block + 1
        if doc_ids:
            yield _block(part, block, doc_ids, ids, counts, encoder.id_bytes)
        doc_ids, ids, counts = [], [], []
        release_memory()

    pairs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ranged = pairs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ranged.mapInArrow(pack, BLOCKS).write.parquet(path)


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token folder, with the count ``first`` of ids in the blocks before."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per block of two million ids, without the ids.
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    return blocks.join(starts, ["part", "block"])


def _bounds(block: dict[str, pa.Scalar]) -> EliasFano:
    code = (block[name].as_py() for name in ("low_bits", "low", "high", "samples"))
    return EliasFano(block["n_docs"].as_py() + 1, *code)


def read_chosen_documents(path: str, chosen: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents of a token folder whose ids stand in ``chosen``, as :func:`read_token_files`
    returns them.

    Where a document lies comes from the boundary code itself, two numbers a document, so
    the rest of its block is not decoded.  Ids that are null or not in the folder give no
    row; an id that several documents share gives them all, once.
    """
    blocks = _blocks(chosen.sparkSession, path)
    wanted = chosen.select(F.col(doc_id).cast("long").alias("doc_id"))
    places = blocks.select("part", "block", F.posexplode("doc_ids").alias("place", "doc_id")).join(wanted, "doc_id", "left_semi")
    places = places.groupBy("part", "block").agg(F.sort_array(F.collect_list("place")).alias("places"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                bounds, first = _bounds(block), block["first"].as_py()
                ids = np.frombuffer(block["ids"].as_buffer(), dtype=f"<u{block['id_bytes'].as_py()}")
                found = []
                for place in block["places"].as_py():
                    start, end = bounds.select(place), bounds.select(place + 1)
                    own = ids[start:end].astype("<u4").tobytes()
                    found.append((block["doc_ids"].values[place].as_py(), first + start, end - start, own))
                columns = zip(*found, strict=True)
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.join(places, ["part", "block"]).mapInArrow(pick, DOCUMENTS)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder.

    ``start`` counts the ids of all documents before; ``ids`` are the document's own, as
    unsigned 32-bit little-endian integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row] for name in batch.schema.names}
                bounds = _bounds(value).values()
                ids = np.frombuffer(value["ids"].as_buffer(), dtype=f"<u{value['id_bytes'].as_py()}")
                doc_ids, starts = value["doc_ids"].values, value["first"].as_py() + bounds[:-1]
                for a, b in together(np.diff(bounds), 1 << 20):
                    some = pa.py_buffer(ids[bounds[a] : bounds[b]].astype("<u4").tobytes())
                    ends = pa.py_buffer((4 * (bounds[a : b + 1] - bounds[a])).astype(np.int32).tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [
                            doc_ids[a:b], pa.array(starts[a:b], pa.int64()), pa.array(np.diff(bounds)[a:b], pa.int64()),
                            pa.Array.from_buffers(pa.binary(), b - a, [None, ends, some]),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    return _blocks(spark, path).mapInArrow(unpack, DOCUMENTS)
