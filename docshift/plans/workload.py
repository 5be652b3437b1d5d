"""Query-log jobs over a folder holding ``query_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshift import model as M
from docshift.operators import workload as W
from docshift.sources.catalog import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, M.QUERY_LOG)


def table_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.table_access(_log(spark, tables_dir))


def join_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.join_pairs(_log(spark, tables_dir))


def join_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.join_ratio(_log(spark, tables_dir))


def read_write_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.read_write_mix(_log(spark, tables_dir))


def hot_queries(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return W.hot_queries(_log(spark, tables_dir), k)


def access_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.access_patterns(_log(spark, tables_dir))


def workload_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured time and result size of each kind of logged statement."""
    return W.workload_cost(_log(spark, tables_dir), read_table(spark, tables_dir, "query_stats"))


# Reference SQL over the log, for checking the jobs above.
TABLE_ACCESS_SQL = """
WITH h AS (SELECT t AS table_name, count(*) AS hits FROM (SELECT unnest(tables) AS t FROM query_log) GROUP BY t)
SELECT table_name, CAST(hits AS BIGINT) AS hits,
       round(CAST(hits AS DOUBLE) / (SELECT max(hits) FROM h), 4) AS ratio
FROM h
"""

JOIN_PAIRS_SQL = """
WITH e AS (SELECT query_id, unnest(tables) AS x FROM query_log WHERE is_join),
p AS (SELECT DISTINCT a.query_id, a.x AS table_a, b.x AS table_b
      FROM e a JOIN e b ON a.query_id = b.query_id AND a.x < b.x)
SELECT table_a, table_b, CAST(count(*) AS BIGINT) AS pair_count,
       round(CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM query_log), 4) AS ratio
FROM p GROUP BY table_a, table_b
"""

JOIN_RATIO_SQL = """
SELECT CAST(count(*) AS BIGINT) AS queries,
       CAST(count(*) FILTER (WHERE is_join) AS BIGINT) AS join_queries,
       CASE WHEN count(*) > 0 THEN round(CAST(count(*) FILTER (WHERE is_join) AS DOUBLE) / count(*), 4) END AS join_ratio
FROM query_log
"""

READ_WRITE_MIX_SQL = """
WITH s AS (SELECT count(*) AS total, count(*) FILTER (WHERE is_write) AS writes FROM query_log)
SELECT CAST(total AS BIGINT) AS total, CAST(total - writes AS BIGINT) AS reads, CAST(writes AS BIGINT) AS writes,
       CASE WHEN writes > 0 THEN round(CAST(total - writes AS DOUBLE) / writes, 2) END AS reads_per_write,
       CASE WHEN total > 0 THEN round(CAST(writes AS DOUBLE) / total, 4) END AS write_share
FROM s
"""

HOT_QUERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, statement) AS INTEGER) AS rank, statement,
       CAST(count(*) AS BIGINT) AS query_count
FROM query_log GROUP BY statement ORDER BY rank LIMIT 5
"""

WORKLOAD_COST_SQL = """
WITH m AS (SELECT l.statement, s.latency_us, s.result_bytes,
                  row_number() OVER (PARTITION BY statement ORDER BY latency_us NULLS LAST) AS place,
                  count(latency_us) OVER (PARTITION BY statement) AS known
           FROM query_log l LEFT JOIN (SELECT DISTINCT * FROM query_stats) s ON l.query_id = s.query_id),
c AS (SELECT statement, count(*) AS executions, count(latency_us) AS measured,
             CAST(coalesce(sum(latency_us), 0) AS BIGINT) AS total_latency_us,
             min(latency_us) FILTER (WHERE place * 100 >= known * 95) AS p95_latency_us,
             CAST(coalesce(sum(result_bytes), 0) AS BIGINT) AS result_bytes
      FROM m GROUP BY statement)
SELECT statement, executions, measured, total_latency_us,
       CAST(total_latency_us AS DOUBLE) / nullif((SELECT sum(total_latency_us) FROM c), 0) AS time_share, p95_latency_us, result_bytes
FROM c
"""
