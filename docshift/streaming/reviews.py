"""Keeping each product's review summary current as reviews stream in.

A streaming aggregation keeps one state row per product (rating sum and count,
review count, newest date) in the checkpointed state store; there is no watermark,
so late reviews still count.  Every stored row holds a product's totals and the batch
they are from, and readers take each product's row of the latest batch.

Storage stays near one row per product.  Batches write in turn to ``FOLD_EVERY``
folders, each overwriting the one written that many batches ago; before that comes
round, all rows so far have been folded into a full summary.  Two full summaries take
turns too, so a batch that stops halfway leaves a complete one, and a batch replayed
after a restart writes the same rows to the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: Batches between two full summaries.
FOLD_EVERY = 20
_TOTALS = ["rating_sum", "rating_count", "total_reviews", "last_updated"]


def review_summary_updates(reviews: DataFrame) -> DataFrame:
    """The streaming per-product aggregate."""
    return (
        reviews.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rating_count"),
            F.count(F.lit(1)).alias("total_reviews"),
            F.max("created_at").alias("last_updated"),
        )
    )


def latest_totals(stored: DataFrame) -> DataFrame:
    """Each product's row of its latest batch."""
    last = stored.groupBy("product_id").agg(F.max_by(F.struct("batch_id", *_TOTALS), "batch_id").alias("s"))
    return last.select("product_id", "s.*")


def write_summary_batch(batch: DataFrame, batch_id: int, target: str, fold_every: int = FOLD_EVERY) -> None:
    """Store one batch of updated totals; every ``fold_every``-th also writes a full summary."""
    rows = batch.select("product_id", F.lit(batch_id).cast("long").alias("batch_id"), *_TOTALS)
    rows.write.mode("overwrite").parquet(f"{target}/part=batch-{batch_id % fold_every}")
    if (batch_id + 1) % fold_every == 0:
        fold = batch_id // fold_every
        parts = [f"{target}/part=batch-{i}" for i in range(fold_every)]
        if fold:
            parts.append(f"{target}/part=full-{(fold - 1) % 2}")
        stored = batch.sparkSession.read.schema(rows.schema).parquet(*parts)
        latest_totals(stored).write.mode("overwrite").parquet(f"{target}/part=full-{fold % 2}")


def stream_review_summary(reviews: DataFrame, target: str, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None,
                          fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Start maintaining review summaries of a streaming DataFrame of reviews.

    ``fold_every`` must stay the same for one ``target``.
    """
    writer = (
        review_summary_updates(reviews)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_summary_batch(batch, batch_id, target, fold_every))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


def read_review_summary(spark: SparkSession, target: str) -> DataFrame:
    """Current summary per product: the row of its latest batch."""
    return latest_totals(spark.read.parquet(target)).select(
        "product_id",
        F.when(F.col("rating_count") > 0, F.col("rating_sum") / F.col("rating_count"))
        .cast("double")
        .alias("avg_rating"),
        F.col("total_reviews").cast("long").alias("total_reviews"),
        "last_updated",
    )
