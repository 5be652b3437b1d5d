"""Mixing sources to target weights.

Every source's documents are shuffled into a stream of words and cut into blocks of equal
size.  The mix is a row of slots: slot ``k`` belongs to the source in whose share of the
weights the fractional part of ``k`` times the golden ratio falls, so that any stretch of
the mix holds the sources close to their weights.  The n-th slot of a source takes its
n-th block; a source that gives more than it has starts over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.blocks import text_blocks
from docshift.session import materialize

#: Relative weights of the sources in ascending order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input.
VOLUME = 1.5
#: A source is taken this many times at most.
REPEATS = 2
#: Most slots of a mix, and fewest words in one.
SLOTS = 1 << 17
SLOT_WORDS = 64
#: Documents whose order and place in the stream one task works out together.
SHUFFLE_GROUP = 100_000

_GOLDEN = 0.6180339887498949


def word_count(text: Column) -> Column:
    """Number of words of a text column; 0 for null."""

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *(np.diff(b.word_offsets) for b in text_blocks(column))]))

    return count(text)


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME) -> DataFrame:
    """``totals`` (source, source_size and others) with ``rank``, the place of the source
    in ascending order, and ``target``, the words that the mix takes of it.

    Targets follow the weights but stop at ``REPEATS`` times the source; what a source
    can't give goes to the others by weight.  That is one level for all: with the sources
    ordered by how soon they run out, it is set by the first that doesn't.
    """
    ranked = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("rank") % len(weights) + 1).cast("double")
    most = F.col("source_size") * REPEATS
    ranked = ranked.withColumn("weight", weight).withColumn("runs_out", most / F.col("weight"))
    soonest = Window.orderBy("runs_out", "rank")
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    after = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rest = volume * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(most).over(before), F.lit(0))
    ranked = ranked.withColumn("level", rest / F.sum("weight").over(after))
    capped = F.col("level") >= F.col("runs_out")
    level = F.min(F.when(~capped, F.struct("runs_out", "rank", "level"))).over(Window.partitionBy())["level"]
    target = F.when(capped, most.cast("double")).otherwise(level * F.col("weight"))
    return ranked.withColumn("target", target).drop("weight", "runs_out", "level")


def _schedule(targets: DataFrame) -> DataFrame:
    """rank, block, n_blocks and slot of every slot of the mix.

    A source that no point falls on gets a slot at the end, so that none is left out.
    """
    total = F.sum("target").over(Window.partitionBy())
    upto = F.sum("target").over(Window.orderBy("rank"))
    shares = targets.where("target >= 1").select(
        "rank", ((upto - F.col("target")) / total).alias("low"), (upto / total).alias("high"),
        F.least(F.lit(SLOTS), F.ceil(total / SLOT_WORDS)).alias("slots"),
    )
    points = targets.sparkSession.range(SLOTS).select(
        F.col("id").alias("slot"), ((F.col("id") + 0.5) * _GOLDEN % 1.0).alias("point")
    )
    hit = (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")) & (F.col("slot") < F.col("slots"))
    own = Window.partitionBy("rank")
    return shares.join(points, hit, "left").select(
        "rank", F.coalesce("slot", F.lit(SLOTS)).alias("slot"),
        (F.row_number().over(own.orderBy("slot")) - 1).cast("long").alias("block"), F.count(F.lit(1)).over(own).alias("n_blocks"),
    )


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME,
) -> DataFrame:
    """What the mix takes of each document: one row per row of ``docs``.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of
    its source), ``taken`` (words, repeats counted) and ``slots`` (where each repeat
    begins in the mix; empty if nothing is taken).  Null sources form one source, the
    last; documents without words are never taken.  Equal inputs give equal mixes.
    """
    sizes = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = materialize(source_targets(totals, weights, volume))
    schedule = materialize(_schedule(targets))
    plans = targets.join(schedule.select("rank", "n_blocks").distinct(), "rank", "left").select(
        F.col("source").alias("plan_source"), "rank", "source_size", "target", F.floor("target").alias("words"), "n_blocks",
        F.ceil(F.col("n_docs") / SHUFFLE_GROUP).alias("groups"),
    )

    # A random order of each source: groups by hash, then documents by hash within them.
    dealt = sizes.join(plans, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
    dealt = dealt.withColumn("key", F.xxhash64("doc_id", "size")).withColumn("group", F.pmod(F.hash("key"), F.col("groups")))
    earlier = Window.partitionBy("rank").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    begins = dealt.groupBy("rank", "group").agg(F.sum("size").alias("n"))
    begins = begins.select("rank", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    order = Window.partitionBy("rank", "group").orderBy("key", "doc_id")
    upto = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = dealt.join(begins, ["rank", "group"]).withColumns(
        {"row": F.row_number().over(order), "at": F.col("begin") + upto - F.col("size")}
    )

    # Each pass over the source meets the document once; cut the overlap into blocks.
    repeat = F.explode(F.sequence(F.lit(0), F.lit(REPEATS - 1)))
    passes = placed.withColumn("pass", repeat).withColumn("first", F.col("at") + F.col("pass") * F.col("source_size"))
    passes = passes.withColumn("end", F.least(F.col("first") + F.col("size"), "words"))
    block_of = lambda word: F.expr(f"({word}) * n_blocks div words")
    cut = passes.withColumn(
        "block",
        F.explode_outer(F.when(F.col("first") < F.col("end"), F.sequence(block_of("first"), block_of("end - 1")))),
    )
    joined = cut.join(schedule.drop("n_blocks"), ["rank", "block"], "left")
    keys = ["rank", "group", "row"]
    from_word = F.greatest("first", F.expr("(block * words + n_blocks - 1) div n_blocks"))
    to_word = F.least("end", F.expr("((block + 1) * words + n_blocks - 1) div n_blocks"))
    per_pass = joined.groupBy(*keys, "pass").agg(
        *(F.first(c).alias(c) for c in ("doc_id", "source", "size", "source_size", "target")),
        F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), to_word - from_word)), F.lit(0)).alias("taken"),
        F.min_by("slot", "block").alias("slot"),
    )
    # A document cut by the end of its source's share joins with the part that was taken.
    return per_pass.groupBy(*keys).agg(
        *(F.first(c).alias(c) for c in ("doc_id", "source", "size", "source_size", "target")),
        F.sum("taken").cast("long").alias("taken"),
        F.array_sort(F.collect_list(F.when(2 * F.col("taken") >= F.greatest("size", F.lit(1)), F.col("slot")))).alias("slots"),
    ).select("doc_id", "source", "size", "source_size", "target", "taken", "slots")
