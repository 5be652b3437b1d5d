"""Jobs for the time between the export of the documents and the cutover to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift import model as M
from docshift.operators import catch_up as C
from docshift.plans.streams import table_stream
from docshift.session import scratch_dir
from docshift.sources.catalog import read_catalog, read_table
from docshift.sources.documents import write_json_lines
from docshift.streaming.changes import stream_change_sync as record_changes

DOCUMENT_TABLES = (M.USERS, M.PRODUCTS, M.ORDERS, M.LINES, M.REVIEWS)


def write_changed_documents(spark: SparkSession, changed: dict[str, DataFrame], target: str) -> DataFrame:
    """Write, per collection, new documents as JSON Lines to ``upserts`` and the keys of
    deleted ones to ``deletes``, and list what was done."""
    listed = []
    for name, documents in changed.items():
        key, saved = C.COLLECTIONS[name], f"{target}/{name}/changes"
        documents.write.parquet(saved)
        documents = spark.read.parquet(saved)
        write_json_lines(documents.where("action <> 'delete'").select(key, "document.*"), f"{target}/{name}/upserts")
        documents.where("action = 'delete'").select(key).write.json(f"{target}/{name}/deletes")
        listed.append(documents.select(F.lit(name).alias("collection"), F.col(key).alias("document_key"), "action"))
    return reduce(DataFrame.union, listed)


def catch_up_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every exported document that the logged changes of users, products, orders
    and lines affect, to a new folder in the shared scratch space."""
    tables = read_catalog(spark, tables_dir, DOCUMENT_TABLES)
    changes = C.shop_changes(*(read_table(spark, tables_dir, f"{log}_changes") for log in ("user", "product", "order")), tables)
    return write_changed_documents(spark, C.changed_documents(tables, changes), scratch_dir(spark, "catch-up"))


def sync_orders(spark: SparkSession, tables: dict[str, DataFrame], changes: DataFrame, work: str) -> DataFrame:
    """Take the stream of order and line changes up to its end, and return the customer
    documents that differ from those exported: ``user_id``, ``action`` and ``document``.

    All batches go to a log under ``work``, each in a folder that a replay overwrites, and
    of each row its newest entry decides.  So the split into batches, a restart and late or
    repeated entries change nothing, and a stale update can't bring a deleted order back.
    """
    record_changes(changes, f"{work}/log", f"{work}/checkpoint").awaitTermination()
    log = spark.read.schema(changes.schema).parquet(f"{work}/log")
    return C.changed_documents(tables, C.order_changes(log, tables))["users"]


def stream_change_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep customer documents current from the stream of order changes, rebuilding and
    writing only the affected ones."""
    work, tables = scratch_dir(spark, "change-sync"), read_catalog(spark, tables_dir, DOCUMENT_TABLES)
    changed = sync_orders(spark, tables, table_stream(spark, tables_dir, "order_changes"), work)
    write_changed_documents(spark, {"users": changed}, work)
    saved = spark.read.parquet(f"{work}/users/changes")
    return saved.select("user_id", "action", F.col("document.orders").alias("orders"))
