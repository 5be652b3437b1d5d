"""Finding references between tables from their values, without declared keys or names.

Each distinct value gathers the columns that hold it, which are few whatever the table's
size.  Values with the same columns are then counted together, and all overlaps follow
from those counts: no pair of columns is ever joined.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A column is a key when its distinct values number more than this share of the rows.
KEY_SHARE = 0.95
#: Longer texts are told apart by their SHA-256.
PLAIN_TEXT = 64


def _is_searched(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.IntegerType, T.LongType, T.StringType))


def _values(table: DataFrame, columns: Mapping[str, int]) -> DataFrame:
    """Every value of the columns, as ``number`` or ``text``, with its column's number."""

    def value(name: str):
        c = F.col(f"`{name}`")
        if isinstance(table.schema[name].dataType, T.StringType):
            short = F.when(F.length(c) > PLAIN_TEXT, F.concat(F.lit("\0"), F.sha2(c.cast("binary"), 256))).otherwise(c)
            return F.struct(F.lit(columns[name]).alias("column"), F.lit(None).cast("long").alias("number"), short.alias("text"))
        return F.struct(F.lit(columns[name]).alias("column"), c.cast("long").alias("number"), F.lit(None).cast("string").alias("text"))

    cells = table.select(F.inline(F.array(*map(value, columns))))
    return cells.where("number is not null or text is not null")


def discover_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each whole-number or text column that shares a value with another column which
    is a key: that key, the ``overlap`` (shared values over the values of either) and the
    ``contained_ratio`` (shared values over the column's own).

    Of several keys the one with the highest overlap counts, then the first by table and
    column name.
    """
    spark = next(iter(tables.values())).sparkSession
    names = [(t, f.name) for t, df in tables.items() for f in df.schema.fields if _is_searched(f.dataType)]
    numbers = {name: i for i, name in enumerate(names)}
    of_table = {t: {c: numbers[t, c] for other, c in names if other == t} for t in tables}

    values = reduce(DataFrame.union, (_values(tables[t], columns) for t, columns in of_table.items() if columns))
    holders = values.groupBy("number", "text").agg(F.array_sort(F.collect_set("column")).alias("columns"))
    # As many rows as there are combinations of columns that share values.
    shared = holders.groupBy("columns").agg(F.count(F.lit(1)).alias("n"))
    pairs = shared.select("n", F.explode("columns").alias("a"), "columns").select("n", "a", F.explode("columns").alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.sum("n").alias("both"))

    rows = reduce(DataFrame.union, (df.agg(F.lit(t).alias("table"), F.count(F.lit(1)).alias("rows")) for t, df in tables.items()))
    listed = spark.createDataFrame([(i, *name) for name, i in numbers.items()], "column int, table string, name string")
    sizes = pairs.where("a = b").select(F.col("a").alias("column"), F.col("both").alias("distinct"))
    columns = listed.join(rows, "table").join(sizes, "column")
    own = columns.select(F.col("column").alias("a"), F.col("table").alias("table_name"), F.col("name").alias("column_name"), F.col("distinct").alias("own"))
    keys = columns.where(F.col("distinct") > KEY_SHARE * F.col("rows")).select(
        F.col("column").alias("b"), F.col("table").alias("referenced_table"), F.col("name").alias("referenced_column"), F.col("distinct").alias("theirs")
    )
    found = pairs.where("a <> b").join(own, "a").join(keys, "b").select(
        "table_name", "column_name", "referenced_table", "referenced_column",
        (F.col("both") / (F.col("own") + F.col("theirs") - F.col("both"))).alias("overlap"), (F.col("both") / F.col("own")).alias("contained_ratio"),
    )
    best = Window.partitionBy("table_name", "column_name").orderBy(F.desc("overlap"), "referenced_table", "referenced_column")
    return found.withColumn("place", F.row_number().over(best)).where("place = 1").drop("place")
