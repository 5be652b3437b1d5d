"""The operators of this package applied to the tables of a folder.

Every job is a function of ``(spark, tables_dir)`` that reads whole tables and returns one
row per document, page or match.  Texts and token ids are summed up as checksums, so that
two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm import (
    alignment, byte_bpe, licenses, mixing, near_duplicates, quality, repeats, search, token_files, toxicity, urls, vectors, word_repeats,
)
from docshift.session import scratch_dir
from docshift.sources.catalog import read_table

#: Appended to every document of the token files.
END_ID = 2
#: Hosts and paths whose pages are always taken or left out.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
NEIGHBOURS = 10
#: Documents listed for each searched text.
BEST_DOCUMENTS = 10
#: Toxicity from which a document is called toxic.
TOXIC = 0.3


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text by byte-level BPE and decode the ids again."""
    ranks = byte_bpe.rank_file()
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read them back."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, token_files.tokenizer_file(), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the quality of every document by limits that follow its language and source."""
    judged = quality.judge_quality(read_table(spark, tables_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *(F.col(f"counts.{c}") for c in counts), "base_failed", "kept")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject every page by its URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose word shingles are similar."""
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every hundredth vector among all others."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return vectors.nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"), NEIGHBOURS)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the passages that an earlier document already has."""
    found = repeats.find_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(repeats.without(F.col("text"), F.col("repeats")), 256).alias("kept_sha256"),
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the license notices of every document.

    ``license`` is the family of its most certain notice, null without any.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", licenses.find_licenses(F.col("text"), licenses.fit(docs)).alias("notices"))
    best = F.array_max(F.transform("notices", lambda n: F.struct(n["probability"], n["family"].alias("family"))))
    return found.select("doc_id", best["family"].alias("license"), best["probability"].alias("probability"), "notices")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all sources to their target weights."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "slots")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), BEST_DOCUMENTS)


def documents_without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the passages of 20 words and more that stand earlier in the corpus."""
    left = word_repeats.remove_repeated_words(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens that two tokenizers make of every document."""
    aligned = alignment.align_tokenizers(read_table(spark, tables_dir, "documents"), *alignment.tokenizer_files())
    groups = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return aligned.withColumn("groups_sha256", groups).drop("groups")
