"""Streaming jobs that read a shop table of a folder as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshift import model as M
from docshift.session import scratch_dir
from docshift.sources.catalog import read_table, table_path
from docshift.streaming import events as T1
from docshift.streaming import reviews as T2


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A shop table, one file or a folder of part files, read as a stream of its files,
    oldest first; ``files_per_batch`` limits a batch."""
    stream = spark.readStream.schema(read_table(spark, tables_dir, name).schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return stream.parquet(table_path(tables_dir, name))
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``site_events`` as a stream into a day-partitioned table in the shared
    scratch space and return the ingested documents once all input is processed."""
    work = scratch_dir(spark, "event_ingest")
    events = table_stream(spark, tables_dir, M.EVENTS)
    T1.stream_event_ingest(events, f"{work}/events", f"{work}/checkpoint").awaitTermination()
    return T1.read_ingested_events(spark, f"{work}/events", events.schema)


def stream_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain review summaries from ``product_reviews`` read as a stream and return
    the summary once all input is processed."""
    work = scratch_dir(spark, "review_summary")
    query = T2.stream_review_summary(
        table_stream(spark, tables_dir, M.REVIEWS), f"{work}/summary", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return T2.read_review_summary(spark, f"{work}/summary")
