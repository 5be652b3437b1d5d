"""Profiling jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshift import model as M
from docshift.operators import profile as P
from docshift.operators import relationships as R
from docshift.sources.catalog import read_catalog


def _sources(spark: SparkSession, tables_dir: str, names=M.SOURCE_TABLES):
    return read_catalog(spark, tables_dir, names)


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_tables(_sources(spark, tables_dir))


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_nulls(_sources(spark, tables_dir))


def profile_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_cardinality(_sources(spark, tables_dir))


def approx_profile_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts for the shop tables and the log (arrays skipped)."""
    tables = _sources(spark, tables_dir, M.SHOP_TABLES + (M.QUERY_LOG,))
    return P.profile_cardinality(tables, approx=True, skip_arrays=True)


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.infer_column_types(_sources(spark, tables_dir))


def detect_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.detect_primary_keys(_sources(spark, tables_dir), M.DECLARED_KEYS)


def detect_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.detect_foreign_keys(_sources(spark, tables_dir), M.DECLARED_EDGES, M.DECLARED_KEYS)


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.check_relationships(_sources(spark, tables_dir), M.DECLARED_EDGES)


def measure_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.measure_fanout(_sources(spark, tables_dir, M.SHOP_TABLES), M.SHOP_EDGES)


def fanout_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 99th percentile and largest children per parent for every shop edge."""
    return P.fanout_skew(_sources(spark, tables_dir, M.SHOP_TABLES), M.SHOP_EDGES)


# Reference SQL for the key and relationship checks, one branch per declared key or edge.
_FANOUT_BRANCH = """
SELECT '{parent}' AS parent_table, '{child}' AS child_table, '{column}' AS child_column,
       round(CAST(coalesce(sum(c.n), 0) AS DOUBLE) / count(*), 4) AS mean_fanout,
       CAST(coalesce(max(c.n), 0) AS BIGINT) AS max_fanout,
       CAST(count(*) FILTER (WHERE c.n IS NULL) AS BIGINT) AS childless_parents
FROM (SELECT DISTINCT {parent_column} AS k FROM {parent} WHERE {parent_column} IS NOT NULL) p
LEFT JOIN (SELECT {column} AS k, count(*) AS n FROM {child} WHERE {column} IS NOT NULL GROUP BY {column}) c
  ON c.k = p.k
"""

MEASURE_FANOUT_SQL = " UNION ALL ".join(
    _FANOUT_BRANCH.format(parent=e.parent, child=e.child, column=e.column, parent_column=e.parent_column)
    for e in M.SHOP_EDGES
)

_RELATIONSHIP_BRANCH = """
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
       '{parent_column}' AS parent_column,
       CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE c.{column} IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE c.{column} IS NOT NULL AND p.k IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT c.{column}) FILTER (WHERE c.{column} IS NOT NULL AND p.k IS NULL) AS BIGINT) AS orphan_keys
FROM {child} c LEFT JOIN (SELECT DISTINCT {parent_column} AS k FROM {parent}) p ON c.{column} = p.k
"""

CHECK_RELATIONSHIPS_SQL = " UNION ALL ".join(
    _RELATIONSHIP_BRANCH.format(parent=e.parent, child=e.child, column=e.column, parent_column=e.parent_column)
    for e in M.DECLARED_EDGES
)

_PRIMARY_KEY_BRANCH = """
SELECT '{table}' AS table_name, '{column}' AS column_name,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(DISTINCT {column}) AS DOUBLE) / count(*) END AS distinct_ratio,
       count(*) > 0 AND CAST(count(DISTINCT {column}) AS DOUBLE) / count(*) > 0.95 AS is_primary_key
FROM {table}
"""

DETECT_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    _PRIMARY_KEY_BRANCH.format(table=t, column=c) for t, c in M.DECLARED_KEYS.items()
)


# Tables whose columns are searched for references.
SEARCHED_TABLES = M.SOURCE_TABLES + ("query_stats",)


def discover_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key that each whole-number and text column most likely refers to, by values alone."""
    return R.discover_relationships(_sources(spark, tables_dir, SEARCHED_TABLES))
