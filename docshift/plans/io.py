"""Writing the shop tables out for other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshift import model as M
from docshift.session import scratch_dir
from docshift.sources.catalog import read_catalog
from docshift.sources.csv import write_csv_tables as write_tables


def write_csv_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six shop tables as CSV into the shared scratch space; rows per table."""
    return write_tables(read_catalog(spark, tables_dir, M.SHOP_TABLES), scratch_dir(spark, "csv_tables"))
