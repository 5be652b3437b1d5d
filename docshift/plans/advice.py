"""Decision and cost jobs, and the migration advisor that combines them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift import model as M
from docshift.functions.expressions import with_single_row
from docshift.operators import cost as C
from docshift.operators import design as A
from docshift.operators import designs as X
from docshift.operators import profile as P
from docshift.operators import workload as W
from docshift.session import scratch_dir
from docshift.sources.catalog import read_catalog, read_table


def _shop(spark: SparkSession, tables_dir: str):
    return read_catalog(spark, tables_dir, M.SHOP_TABLES)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, M.QUERY_LOG)


def recommend_store_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.recommend_store_model(_log(spark, tables_dir)).select(
        "join_ratio", "model", "confidence", "write_share", "wide_column_flag"
    )


def daily_store_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.recommend_store_model(_log(spark, tables_dir), by=[F.to_date("ts").alias("day")]).select(
        "day", F.col("queries").cast("long").alias("queries"), "join_ratio", "model", "confidence",
        "wide_column_flag",
    )


def _decisions(tables) -> DataFrame:
    return A.decide_embedding(P.fanout_stats(tables, M.SHOP_EDGES))


def decide_embedding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decisions(_shop(spark, tables_dir))


def decide_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _shop(spark, tables_dir)
    return A.decide_snapshots(_decisions(tables), W.join_pairs(_log(spark, tables_dir)))


def collections_per_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collections that each kind of logged query reads under the advised design."""
    log, decisions = _log(spark, tables_dir), _decisions(_shop(spark, tables_dir))
    return A.collections_per_query(log, decisions, A.decide_snapshots(decisions, W.join_pairs(log)))


def classify_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _shop(spark, tables_dir)
    return A.classify_tables(tables, _log(spark, tables_dir), _decisions(tables))


def estimate_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.estimate_storage(_shop(spark, tables_dir))


def estimate_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.estimate_io(_log(spark, tables_dir))


def cost_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cost_breakdown(_shop(spark, tables_dir), _log(spark, tables_dir))


def cost_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir)
    return C.cost_by_table(_shop(spark, tables_dir), log, A.table_hits(log))


def compare_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.compare_providers(_shop(spark, tables_dir), _log(spark, tables_dir))


def migration_advisor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole advisory run as one row: profile the tables, analyse the log, decide
    embedding and snapshots, and price the result.  Every value is the one its own
    job returns.  The snapshot decision of each edge is written to the shared scratch folder."""
    tables = _shop(spark, tables_dir)
    log = _log(spark, tables_dir)
    recommendation = A.recommend_store_model(log).select("model", "confidence", "wide_column_flag")
    mix = W.read_write_mix(log).select(
        F.col("total").alias("total_queries"), "reads", "writes", "reads_per_write"
    )
    ratio = W.join_ratio(log).select("join_ratio")
    storage = (
        C.estimate_storage(tables).where(F.col("table_name") == "total").select(F.col("total_gb").alias("storage_gb"))
    )
    costs = C.cost_breakdown(tables, log).select(
        F.col("total_cost").alias("monthly_cost"), "baseline_cost", "savings", "savings_pct"
    )
    decisions = _decisions(tables)
    A.decide_snapshots(decisions, W.join_pairs(log)).coalesce(1).write.parquet(scratch_dir(spark, "snapshot-decisions"))
    edges = decisions.agg(
        F.sum(F.when(F.col("strategy") == "embed", 1).otherwise(0)).cast("long").alias("embedded_edges"),
        F.sum(F.when(F.col("strategy") == "reference", 1).otherwise(0)).cast("long").alias("referenced_edges"),
    )
    summary = recommendation
    for part in (mix, ratio, storage, costs, edges):
        summary = with_single_row(summary, part)
    return (
        summary.select(
            "model", "confidence", "wide_column_flag", "total_queries", "reads", "writes",
            "reads_per_write", "join_ratio", "storage_gb", "monthly_cost", "baseline_cost",
            "savings", "savings_pct", "embedded_edges", "referenced_edges",
        )
    )


# Reference SQL for the log-only decisions, for checking the jobs above.
RECOMMEND_STORE_MODEL_SQL = """
WITH s AS (
  SELECT round(CAST(count(*) FILTER (WHERE is_join) AS DOUBLE) / count(*), 4) AS jr,
         CAST(count(*) FILTER (WHERE is_write) AS DOUBLE) / count(*) AS ws
  FROM query_log HAVING count(*) > 0)
SELECT jr AS join_ratio,
       CASE WHEN jr > 0.20 THEN 'document' WHEN jr < 0.10 THEN 'key-value' ELSE 'document' END AS model,
       CASE WHEN jr > 0.20 THEN CAST(round(least(0.95, 0.60 + CAST(jr AS DECIMAL(5, 4))), 3) AS DOUBLE) WHEN jr < 0.10 THEN 0.70 ELSE 0.5 END AS confidence,
       round(ws, 4) AS write_share, ws > 0.60 AS wide_column_flag
FROM s
"""

DAILY_STORE_RECOMMENDATION_SQL = """
WITH s AS (
  SELECT CAST(ts AS DATE) AS day, count(*) AS queries,
         round(CAST(count(*) FILTER (WHERE is_join) AS DOUBLE) / count(*), 4) AS jr,
         CAST(count(*) FILTER (WHERE is_write) AS DOUBLE) / count(*) AS ws
  FROM query_log GROUP BY CAST(ts AS DATE))
SELECT day, CAST(queries AS BIGINT) AS queries, jr AS join_ratio,
       CASE WHEN jr > 0.20 THEN 'document' WHEN jr < 0.10 THEN 'key-value' ELSE 'document' END AS model,
       CASE WHEN jr > 0.20 THEN CAST(round(least(0.95, 0.60 + CAST(jr AS DECIMAL(5, 4))), 3) AS DOUBLE) WHEN jr < 0.10 THEN 0.70 ELSE 0.5 END AS confidence,
       ws > 0.60 AS wide_column_flag
FROM s
"""

ESTIMATE_IO_SQL = """
WITH s AS (
  SELECT count(*) FILTER (WHERE NOT is_write) AS r, count(*) FILTER (WHERE is_write) AS w,
         date_diff('day', min(CAST(ts AS DATE)), max(CAST(ts AS DATE))) + 1 AS days
  FROM query_log HAVING count(*) > 0)
SELECT CAST(days AS INTEGER) AS days,
       CAST(floor(CAST(r * 30 AS DOUBLE) / days) AS BIGINT) AS monthly_reads,
       CAST(floor(CAST(w * 30 AS DOUBLE) / days) AS BIGINT) AS monthly_writes,
       round(floor(CAST(r * 30 AS DOUBLE) / days) * 2.5 * 0.10 / (1024.0 * 1024.0), 4) AS egress_gb
FROM s
"""


def compare_designs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price the logged workload under every document design, beside the advised one."""
    tables = _shop(spark, tables_dir)
    return X.compare_designs(tables, _log(spark, tables_dir), _decisions(tables))
