"""URL filter: rules first, a character language model for what no rule covers.

URLs that the rules accept or reject train two variable-order Markov models of
characters.  A URL without a rule is accepted when its log-likelihood under the first
exceeds that under the second, per character, by more than a threshold that is
calibrated on rule-covered URLs kept from training.

The models keep every string that they counted, so they grow with the URLs.  They stay on
the cluster: URLs are scored in blocks, and each block is sent the counts of its strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.llm.blocks import BLOCK_BYTES, text_blocks
from docshift.session import materialize

#: Characters before a character that its probability may depend on.
ORDER = 5
#: Weight of the shorter context's estimate, in characters.
SMOOTHING = 4.0
#: Width of the bins in which scores are counted for calibration, and their reach.
BIN, REACH = 0.02, 5.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, else null.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own, _, start = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _strings(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The string of ``length`` bytes ending at each byte, as a number, and whether it lies within the URL."""
    code = np.full(len(data), length, dtype=np.int64)
    for back in range(length - 1, -1, -1):
        code <<= 8
        code[back:] |= data[: len(data) - back]
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return code, place >= length - 1


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        accepted = np.array(batch.column(1).to_pylist(), dtype=bool)
        for block in text_blocks(batch.column(0)):
            good = np.repeat(accepted[block.first : block.last], np.diff(block.offsets))
            codes, sides = [], []
            for length in range(1, ORDER + 2):
                code, whole = _strings(block.data, block.offsets, length)
                codes.append(code[whole])
                sides.append(good[whole])
            unique, place = np.unique(np.concatenate(codes), return_inverse=True)
            good = np.bincount(place, weights=np.concatenate(sides), minlength=len(unique)).astype(np.int64)
            bad = np.bincount(place, minlength=len(unique)) - good
            yield pa.RecordBatch.from_arrays([pa.array(unique), pa.array(good), pa.array(bad)], names=["code", "good", "bad"])


def _list_strings(urls: pa.Table) -> pa.Table:
    """The distinct strings of the URLs of a block."""
    codes = []
    for block in text_blocks(urls["url"].combine_chunks()):
        strings = (_strings(block.data, block.offsets, length) for length in range(1, ORDER + 2))
        codes.append(np.unique(np.concatenate([code[whole] for code, whole in strings])))
    unique = np.unique(np.concatenate(codes))
    return pa.table({"block": np.full(len(unique), urls["block"][0].as_py()), "code": unique})


class UrlModel:
    """Counts of strings in accepted and rejected URLs, and of all characters of either."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, totals: np.ndarray):
        order = np.argsort(codes)
        self.codes, self.counts = codes[order], counts[order].astype(np.float64)
        self.totals = np.maximum(totals, 1.0)

    def _count(self, codes: np.ndarray, known: np.ndarray) -> np.ndarray:
        out = np.zeros((len(codes), 2))
        if len(self.codes):
            place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            hit = known & (self.codes[place] == codes)
            out[hit] = self.counts[place[hit]]
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log-likelihood ratio per character of each URL; 0 for an empty one."""
        before = np.broadcast_to(self.totals, (len(data), 2))
        chance = np.full((len(data), 2), 1 / 256)
        for length in range(1, ORDER + 2):
            code, whole = _strings(data, offsets, length)
            count = self._count(code, whole)
            chance = np.where(before > 0, (count + SMOOTHING * chance) / (before + SMOOTHING), chance)
            # The strings that end here are the contexts of the next character.
            before = np.zeros((len(data), 2))
            before[1:] = count[:-1]
            starts = offsets[:-1][np.diff(offsets) > 0]
            before[starts] = 0
        ratio = np.concatenate([[0.0], np.cumsum(np.log(np.minimum(chance, 1.0)) @ np.array([1.0, -1.0]))])
        sizes = np.diff(offsets)
        return (ratio[offsets[1:]] - ratio[offsets[:-1]]) / np.maximum(sizes, 1)


def fit(urls: DataFrame) -> DataFrame:
    """Train on ``urls`` (url, accepted): how often each string occurs in accepted and in
    rejected ones."""
    return materialize(
        urls.select("url", "accepted").mapInArrow(_count_strings, "code long, good long, bad long")
        .groupBy("code").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )


def score_urls(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Each distinct ``url`` with its ``score``: how much likelier, per character, it is
    among accepted than rejected ones.  Null and empty URLs are left out."""
    single = F.shiftright("code", 8) == 1
    totals = np.array(counts.where(single).agg(F.sum("good"), F.sum("bad")).first(), dtype=np.float64)
    totals = np.nan_to_num(totals)

    def score(urls: pa.Table, found: pa.Table) -> pa.Table:
        model = UrlModel(found["code"].to_numpy(), np.stack([found["good"].to_numpy(), found["bad"].to_numpy()], axis=1), totals)
        column = urls["url"].combine_chunks()
        return pa.table({"url": column, "score": np.concatenate([model.score(b.data, b.offsets) for b in text_blocks(column)])})

    urls = materialize(urls.select("url").where("url != ''").distinct())
    size = urls.agg(F.sum(F.octet_length("url").cast("long"))).first()[0] or 0
    # The number of blocks follows the URLs, not how they are dealt over partitions.
    blocks = urls.withColumn("block", F.pmod(F.xxhash64("url"), F.lit(size // BLOCK_BYTES + 1))).groupBy("block")
    found = blocks.applyInArrow(_list_strings, "block long, code long").join(counts, "code")
    return materialize(blocks.cogroup(found.groupBy("block")).applyInArrow(score, "url string, score double"))


def calibrate(scored: DataFrame) -> float:
    """The threshold on ``score`` that best parts ``accepted`` from rejected URLs, both
    counting alike; 0 when one kind is missing."""
    bins = F.round(F.greatest(F.least(F.col("score"), F.lit(REACH)), F.lit(-REACH)) / BIN).cast("int")
    rows = scored.groupBy(bins.alias("bin")).agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    table = np.array(sorted(map(tuple, rows.collect())), dtype=np.float64).reshape(-1, 3)
    good, bad = table[:, 1], table[:, 2]
    if not good.sum() or not bad.sum():
        return 0.0
    # Errors when every bin up to the i-th is rejected.
    errors = np.concatenate([[0], np.cumsum(good)]) / good.sum() + 1 - np.concatenate([[0], np.cumsum(bad)]) / bad.sum()
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    edges = np.concatenate([[table[0, 0] - 1], (table[:-1, 0] + table[1:, 0]) / 2, [table[-1, 0] + 1]])
    return float(edges[best].mean() * BIN)


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  The verdict is that of the
    longest rule that fits, else the model's, which reads the whole URL.  Null and empty URLs score 0.
    """
    host, path = host_and_path(F.col(url))
    parted = pages.withColumns({"host": host, "path": path})
    parted = parted.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    whole = F.col(url)
    covered = parted.where("rule is not null").select(whole.alias("url"), (verdicts[F.col("rule")] == "allow").alias("accepted"))
    kept_apart = F.crc32(F.col("url").cast("binary")) % 4 == 0
    scores = score_urls(parted.select(whole.alias("url")), fit(covered.where(~kept_apart)))
    threshold = calibrate(covered.where(kept_apart).join(scores, "url"))
    judged = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    scores = scores.select(F.col("url").alias("_scored"), F.col("score").alias("_score"))
    scored = parted.join(scores, whole == F.col("_scored"), "left").withColumn("score", F.coalesce("_score", F.lit(0.0)))
    return scored.drop("_scored", "_score").withColumn("verdict", F.coalesce(verdicts[F.col("rule")], judged))
