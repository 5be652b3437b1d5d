"""Applying a keyed change feed to migrated documents during cutover.

The feed carries ``(key, seq, op, <document fields>)`` with ``op`` 'upsert' or
'delete'.  Each micro-batch is stored in its own ``batch_id=<n>`` folder of a change
log (overwritten on replay, so restarts never duplicate), deletes included as
tombstones with their sequence number.  The current documents are the migrated
snapshot plus the log, resolved per key by the highest sequence number: a stale
update arriving after a delete loses to the tombstone, and any arrival order or
batch split gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _write_batch(batch: DataFrame, batch_id: int, log_path: str) -> None:
    batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")


def stream_change_sync(changes: DataFrame, log_path: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start recording a streaming change feed into the change log at ``log_path``."""
    writer = (
        changes.writeStream.foreachBatch(lambda batch, batch_id: _write_batch(batch, batch_id, log_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


def resolve_changes(snapshot: DataFrame, changes: DataFrame, key: str, seq: str = "seq",
                    op: str = "op") -> DataFrame:
    """Current documents: per key, the version with the highest sequence number among
    the snapshot (sequence 0) and the changes; keys whose winner is a delete are gone."""
    fields = [c for c in snapshot.columns if c != key]
    base = snapshot.select(
        key, F.lit(0).cast("long").alias(seq), F.lit("upsert").alias(op), *fields
    )
    feed = changes.select(key, F.col(seq).cast("long").alias(seq), op, *fields)
    latest = (
        base.unionByName(feed)
        .groupBy(key)
        .agg(F.max_by(F.struct(op, *fields), F.struct(seq, F.col(op) == "delete")).alias("_v"))
    )
    return latest.where(F.col("_v." + op) != "delete").select(key, *[F.col(f"_v.{f}").alias(f) for f in fields])


def current_documents(spark: SparkSession, snapshot: DataFrame, log_path: str, key: str) -> DataFrame:
    """Resolve the snapshot against everything recorded in the change log."""
    log = spark.read.parquet(log_path).drop("batch_id")
    return resolve_changes(snapshot, log, key)
