"""Continuous ingest of site events into a day-partitioned time-series table.

Each micro-batch becomes event documents, drops redelivered copies inside the batch,
and then drops events whose id is already stored: only the day partitions the batch
touches are read for that check (a redelivered copy is an identical row, so it falls
on the same day as the original).  The stored table itself is the de-duplication
state, so nothing grows in the streaming state store, late events are kept however
late they are, and a replayed batch after a restart appends only what is missing.
New rows are laid out like the batch time series: range-partitioned on (day, user,
time), so each day gets few sorted files and a busy day is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from docshift.operators.documents import event_documents
from docshift.sources.csv import path_exists
from docshift.sources.documents import write_event_time_series


def append_new_events(batch: DataFrame, target: str) -> None:
    """Append the batch's events whose id is not yet in ``target``."""
    spark = batch.sparkSession
    docs = event_documents(batch).withColumn("day", F.to_date("timestamp")).dropDuplicates(["event_id"])
    docs = docs.persist()
    try:
        days = [r["day"] for r in docs.select("day").distinct().collect()]
        if not days:
            return
        fresh = docs
        if path_exists(spark, target):
            touched = F.col("day").isin([d for d in days if d is not None])
            if None in days:
                touched = touched | F.col("day").isNull()
            stored = spark.read.parquet(target).where(touched).select(F.col("event_id").alias("stored_id"), F.col("day").alias("stored_day"))
            same = F.col("event_id").eqNullSafe(F.col("stored_id")) & F.col("day").eqNullSafe(F.col("stored_day"))
            fresh = docs.join(stored, same, "left_anti")
        write_event_time_series(fresh.drop("day"), target, mode="append")
    finally:
        docs.unpersist()


def stream_event_ingest(events: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest of a streaming DataFrame of raw site events into ``target``."""
    writer = (
        events.writeStream.foreachBatch(lambda batch, _batch_id: append_new_events(batch, target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


def read_ingested_events(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The ingested event documents (the day partition column dropped).

    ``schema`` is that of the raw events: where none has come yet, nothing is stored, and
    the result is empty.
    """
    if not path_exists(spark, target):
        return event_documents(spark.createDataFrame([], schema))
    return spark.read.parquet(target).drop("day")
