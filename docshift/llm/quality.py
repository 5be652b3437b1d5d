"""Quality rules whose cut-offs follow the corpus.

A first pass measures every text.  Mergeable quantile sketches (KLL) of the measures per
language and source then give each group its own limits: a text is kept when every
measure lies within a few interquartile ranges of its group's middle half.  Groups with
few texts use the merged sketch of their language, and small languages that of the whole
corpus, so that a handful of texts never sets a limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.llm.blocks import SPACE, repeated, text_blocks, windows
from docshift.session import materialize, scratch_dir

#: Words in a window, for finding passages that a text repeats.
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Measure: (smallest spread that counts, whether low values are also a fault).  The
#: spread keeps a group whose texts all agree from rejecting every small deviation.
MEASURES = {
    "symbol_share": (0.01, False),
    "upper_share": (0.05, False),
    "mark_share": (0.03, False),
    "word_length": (0.75, True),
    "stutter_share": (0.02, False),
    "dup_line_share": (0.15, False),
}
#: Interquartile ranges beyond the quartiles at which a measure becomes a fault.
REACH = 3.0
#: A group needs this many texts to set limits of its own.
MIN_GROUP = 200

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_marks long, n_stutters long"

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_MARK = np.isin(np.arange(256), list(rb"""!"'()+,-./:;=?@[\]^_`{}~"""))
_SALT = np.uint64(0xD6E8FEB86659FD93)
_CODE_POINT = ((np.arange(256) & 0xC0) != 0x80) & ~SPACE


def _measure(column: pa.Array) -> list[np.ndarray]:
    """The counts of ``COUNTS`` for each text of an Arrow column."""
    parts = []
    for block in text_blocks(column):
        n_words = np.diff(block.word_offsets)
        starts, ends = block.spans(block.data != 10)
        blank = np.concatenate([[0], np.cumsum(~SPACE[block.data])])
        filled = blank[ends] > blank[starts]
        starts, ends = starts[filled], ends[filled]
        text = block.text_of(starts)
        once = np.unique(block.hashes(starts, ends) + text.astype(np.uint64) * _SALT, return_index=True)[1]
        n_dup_lines = np.bincount(text, minlength=len(block)) - np.bincount(text[once], minlength=len(block))

        words = block.hashes(*block.word_spans)
        same = np.zeros(len(words) + 1, dtype=np.int64)
        same[2:] = np.cumsum(words[1:] == words[:-1])
        first = np.minimum(block.word_offsets[:-1] + 1, block.word_offsets[1:])
        n_stutters = same[block.word_offsets[1:]] - same[first]

        found, at = windows(words, block.word_offsets, REPEAT_WORDS)
        owner = np.searchsorted(block.word_offsets, at, side="right").astype(np.uint64)
        again = at[repeated(found + owner * _SALT)]
        size = len(words) + 1
        edge = np.bincount(again, minlength=size) - np.bincount(again + REPEAT_WORDS, minlength=size)
        covered = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
        n_repeat = covered[block.word_offsets[1:]] - covered[block.word_offsets[:-1]]
        sums = [block.sums(table[block.data]) for table in (_CODE_POINT, _SYMBOL, _UPPER, _MARK)]
        parts.append([n_words, sums[0], sums[1], n_dup_lines, n_repeat, sums[2], sums[3], n_stutters])
    return [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 8


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``counts`` of the fields of ``COUNTS``.

    A null or empty text counts zero everywhere.  An existing column named ``counts`` is
    replaced.
    """

    @F.arrow_udf(f"struct<{COUNTS.replace(' long', ': bigint')}>")
    def counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [c.split()[0] for c in COUNTS.split(", ")]
        for column in texts:
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in _measure(column)], names)

    # Otherwise a filter on the counts moves below them and measures every text a second time.
    return docs.withColumn("counts", counts.asNondeterministic()(F.col(text)))


def base_failed(counts: Column) -> Column:
    """Fewer than 20 words, or over 30 % of the words in passages that the text repeats."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def _measures(counts: Column) -> dict[str, Column]:
    chars = F.greatest(counts["word_chars"], F.lit(1)).cast("double")
    words = F.greatest(counts["n_words"], F.lit(1)).cast("double")
    return {
        "symbol_share": counts["n_symbols"] / chars,
        "upper_share": counts["n_upper"] / chars,
        "mark_share": counts["n_marks"] / chars,
        "word_length": counts["word_chars"] / words,
        "stutter_share": counts["n_stutters"] / words,
        "dup_line_share": 10 * counts["n_dup_lines"] / words,
    }


def _limits(sketches: dict[str, Column]) -> Column:
    """Lowest and highest accepted value of each measure, from its quartiles."""
    fields = []
    for name, (spread, two_sided) in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(sketches[name], F.lit(q)) for q in (0.25, 0.75))
        reach = REACH * F.greatest(high - low, F.lit(spread))
        fields += [(low - reach if two_sided else F.lit(float("-inf"))).alias(f"{name}_min"), (high + reach).alias(f"{name}_max")]
    return F.struct(*fields)


def adaptive_limits(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per language and source of ``measured`` (see :func:`text_counts`): its ``limits``.

    Texts that fail the base rules take no part.  Null languages and sources form groups
    of their own.
    """
    counts = F.col("counts")
    usable = measured.where(~base_failed(counts)).select(
        F.col(lang).alias("lang"), F.col(source).alias("source"), *(c.alias(n) for n, c in _measures(counts).items())
    )
    # Saved, as three steps read the sketches: the texts are measured for them once.
    groups = materialize(
        usable.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(n).alias(n) for n in MEASURES))
    )
    groups = groups.select("lang", "source", F.col("n").alias("n_source"), F.struct(*MEASURES).alias("by_source"))
    sketches = groups.select("lang", "n_source", *(F.col(f"by_source.{n}").alias(n) for n in MEASURES))
    merged = [F.kll_merge_agg_double(n).alias(n) for n in MEASURES]
    languages = sketches.groupBy("lang").agg(F.sum("n_source").alias("n_lang"), *merged)
    languages = languages.select(F.col("lang").alias("key"), "n_lang", F.struct(*MEASURES).alias("by_lang"))
    corpus = sketches.agg(*merged).select(F.struct(*MEASURES).alias("by_corpus"))
    joined = groups.join(languages, F.col("lang").eqNullSafe(F.col("key")), "left").join(F.broadcast(corpus), how="left")
    pick = (
        F.when(F.col("n_source") >= MIN_GROUP, F.col("by_source"))
        .when(F.col("n_lang") >= MIN_GROUP, F.col("by_lang"))
        .otherwise(F.col("by_corpus"))
    )
    return joined.withColumn("pick", pick).select(
        "lang", "source", _limits({n: F.col(f"pick.{n}") for n in MEASURES}).alias("limits")
    )


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` with the columns ``counts``, ``base_failed`` and ``kept``.

    ``kept`` is false for texts that fail the base rules, and for those with a measure
    outside the limits of their language and source.  The limits are saved in the shared
    checkpoint folder: one row per group, so the join with them broadcasts or not by
    their measured size.  Equal texts of one group get equal verdicts; an empty table
    stays empty.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "quality-limits")
    adaptive_limits(text_counts(docs.select(text, lang, source), text), lang, source).write.parquet(path)
    limits = spark.read.parquet(path).select(
        F.col("lang").alias("__lang"), F.col("source").alias("__source"), F.col("limits").alias("__limits")
    )
    judged = text_counts(docs, text).join(
        limits, F.col(lang).eqNullSafe(F.col("__lang")) & F.col(source).eqNullSafe(F.col("__source")), "left"
    )
    failed, inside = base_failed(F.col("counts")), F.lit(True)
    for name, value in _measures(F.col("counts")).items():
        inside &= value.between(F.col(f"__limits.{name}_min"), F.col(f"__limits.{name}_max"))
    return judged.withColumns({"base_failed": failed, "kept": ~failed & F.coalesce(inside, F.lit(True))}).drop(
        "__lang", "__source", "__limits"
    )
