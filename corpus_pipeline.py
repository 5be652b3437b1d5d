"""From raw documents to a token stream: filter, de-duplicate, mix and encode.

``STAGES`` names the steps in order.  Each takes the documents that the one before kept;
:func:`run` writes them as Parquet in between, so a lost executor never costs more than
the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm import byte_bpe, mixing, near_duplicates, quality, repeats
from docshift.session import scratch_dir
from docshift.sources.catalog import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return quality.judge_quality(docs).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id.

    Documents without an id stay unless they resemble one with an id.
    """
    found = near_duplicates.near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = found.select(F.col("doc_id").alias("__id"), F.col("variant").alias("__variant")).distinct()
    hashed = docs.withColumn("__text", F.xxhash64("text"))
    first = hashed.join(kept, hashed.doc_id.eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__variant")), "left_semi")
    return first.dropDuplicates(["doc_id", "__text"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; the documents themselves stay."""
    # n_chars is worked out anew; without it both joins inside share one shuffle of the texts.
    cut = repeats.find_repeats(docs.drop("n_chars"))
    cut = cut.withColumn("text", F.when(F.size("repeats") > 0, repeats.text_without(F.col("text"), F.col("repeats"))).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix does, in the order of the mix.

    Rows that share an id are taken alike.
    """
    taken = mixing.mix_sources(docs).where(F.size("slots") > 0)
    taken = taken.groupBy(F.col("doc_id").alias("__id")).agg(F.min("slots").alias("__slots"))
    placed = docs.join(taken, docs.doc_id.eqNullSafe(F.col("__id"))).withColumn("__slot", F.explode("__slots"))
    return placed.repartitionByRange("__slot").sortWithinPartitions("__slot", "doc_id").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    ids = byte_bpe.encode_text(F.col("text"), byte_bpe.rank_file())
    return docs.withColumn("ids", ids).withColumn("n_tokens", F.size("ids").cast("long")).drop("text")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
