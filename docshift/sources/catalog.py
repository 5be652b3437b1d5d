"""Reading a folder of Parquet tables as a catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` files or directories."""
    return spark.read.parquet(table_path(folder, name))


def read_catalog(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Lazy DataFrames for the named tables; nothing is read until an action runs."""
    return {name: read_table(spark, folder, name) for name in names}
