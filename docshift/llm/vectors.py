"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs of their coordinates after rotations learned on a
sample so that signs lose little.  Codes are cut into substrings, each with an index of
its own.  Two codes within a Hamming radius must agree, up to the radius divided by the
number of substrings, in at least one of them; so probing every index at that small
distance finds all codes within the radius.  Those are ranked by their real distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.sampling import lowest_hashes
from docshift.llm.words import ragged

#: Bits of a code at least, and of one substring.
CODE_BITS = 256
SUBSTRING_BITS = 8
#: Vectors read for learning the rotations and the radius.
SAMPLE = 10_000
#: Share of the sample's true neighbours that must lie within the radius.
WITHIN = 0.98
#: Vectors and queries that one task compares.
VECTORS_IN_CELL, QUERIES_IN_CELL = 50_000, 2_000

_POPCOUNT = np.array([bin(i).count("1") for i in range(1 << SUBSTRING_BITS)], dtype=np.uint8)


@dataclass
class Coder:
    """Binary codes of vectors, and the Hamming radius that holds true neighbours."""

    center: np.ndarray
    rotations: np.ndarray
    radius: int = 0

    @classmethod
    def learn(cls, sample: np.ndarray, neighbours: int, seed: int = 7) -> Coder:
        """Rotate the principal axes so that signs are close to the rotated values."""
        center, rng = sample.mean(axis=0), np.random.default_rng(seed)
        moved, dims = sample - center, sample.shape[1]
        rotations = []
        for _ in range(-(-CODE_BITS // dims)):
            turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
            for _ in range(20):
                u, _, v = np.linalg.svd(np.sign(moved @ turn).T @ moved)
                turn = (u @ v).T
            rotations.append(turn)
        coder = cls(center, np.concatenate(rotations, axis=1)[:, : -(-dims // 8) * 8 * len(rotations)])
        probes = sample[:: max(1, len(sample) // 200)]
        codes, near = coder(sample), []
        for vector, code in zip(probes, coder(probes), strict=True):
            order = np.argsort(((sample - vector) ** 2).sum(axis=1))[1 : neighbours + 1]
            near.append(_POPCOUNT[codes[order] ^ code].sum(axis=1))
        if near and len(near[0]):
            coder.radius = int(np.quantile(np.concatenate(near), WITHIN))
        return coder

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.center) @ self.rotations > 0, axis=1)


class SubstringIndex:
    """An inverted index for each substring of a set of codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        values = np.arange(1 << SUBSTRING_BITS)
        self.orders = np.argsort(codes, axis=0, kind="stable").T
        ranked = np.take_along_axis(codes, self.orders.T, axis=0).T
        self.starts = np.stack([np.searchsorted(row, values) for row in ranked])
        self.counts = np.stack([np.bincount(row, minlength=len(values)) for row in ranked])

    def within(self, code: np.ndarray, radius: int, least: int) -> np.ndarray:
        """Rows within ``radius`` of ``code``; a wider radius if fewer than ``least`` are."""
        while True:
            reach = radius // len(code)
            met = np.zeros(len(self.codes), dtype=bool)
            for order, starts, counts, own in zip(self.orders, self.starts, self.counts, code, strict=True):
                probed = np.flatnonzero(_POPCOUNT[np.arange(len(_POPCOUNT)) ^ int(own)] <= reach)
                met[order[ragged(starts[probed], counts[probed])]] = True
            rows = np.flatnonzero(met)
            rows = rows[_POPCOUNT[self.codes[rows] ^ code].sum(axis=1, dtype=np.int64) <= radius]
            if len(rows) >= min(least, len(self.codes)) or radius >= 8 * len(code):
                return rows
            radius += max(len(code), radius // 4)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``, by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score, the exact distance; equal distances
    rank the smaller id first.  A row is never a neighbour of its own id.  Null and zero
    vectors, those with null or non-finite components and those whose length differs from
    the commonest take no part.  With no more than ``k`` candidates all are returned.
    """
    own = lambda df: df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = own(vectors).where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & sound)
    sizes = usable.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").limit(1).collect()
    result = "query_id long, rank int, vec_id long, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], result)
    dims, total = sizes[0]
    usable = usable.where(F.size("v") == dims)
    asked = own(queries).where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & sound & (F.size("v") == dims))

    picked = lowest_hashes(usable, F.col("vec_id"), SAMPLE).select("v").collect()
    coder = Coder.learn(np.array([r.v for r in picked]), k)
    shards, blocks = -(-total // VECTORS_IN_CELL), max(1, -(-asked.count() // QUERIES_IN_CELL))

    def search(near: pa.Table, asked: pa.Table) -> pa.Table:
        matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy().reshape(-1, dims)
        out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if near.num_rows and asked.num_rows:
            points, ids = matrix(near), near["vec_id"].to_numpy()
            index, questions = SubstringIndex(coder(points)), matrix(asked)
            for query, vector, code in zip(asked["vec_id"].to_numpy(), questions, coder(questions), strict=True):
                rows = index.within(code, coder.radius, k + 1)
                rows = rows[ids[rows] != query]
                score = np.sqrt(((points[rows] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[rows], score))[:k]
                out.append((np.full(len(best), query), ids[rows][best], score[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    # Every block of queries meets every shard of vectors once.
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = usable.withColumn("shard", part(shards)).withColumn("block", every(blocks)).groupBy("shard", "block")
    right = asked.withColumn("block", part(blocks)).withColumn("shard", every(shards)).groupBy("shard", "block")
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
