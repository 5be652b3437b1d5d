"""Bounded samples of large tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lowest_hashes(rows: DataFrame, key: Column, wanted: int) -> DataFrame:
    """One row each of the ``wanted`` different keys with the lowest hashes.

    Keys far above the expected limit are dropped where they are read and repeated ones
    are merged in each task, so few rows meet in one task at any size of the table.
    """
    hashed = rows.withColumn("__hash", F.xxhash64(key))
    different = hashed.agg(F.approx_count_distinct("__hash")).first()[0]
    limit = min(2**63 - 1, 2**65 * wanted // max(different, 1) - 2**63)
    return hashed.where(F.col("__hash") <= limit).dropDuplicates(["__hash"]).orderBy("__hash").limit(wanted).drop("__hash")
