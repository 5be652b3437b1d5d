"""CSV catalogs: load a folder of CSV tables with inferred types, write tables as CSV.

Files are listed through the Hadoop file system of the session, so the same code
reads local folders, HDFS or object stores.  Values are read as text, the common
missing-value tokens become null, and each column is then cast to the narrowest
type every value fits, measured in one aggregate pass per table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.functions.expressions import parse_date_text, parse_timestamp_text
from docshift.operators.profile import infer_text_types

# Cell texts read as missing values.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "None")


class MissingTablesError(FileNotFoundError):
    """Raised when required tables are absent; names every missing one."""

    def __init__(self, missing: list[str], folder: str):
        self.missing = missing
        super().__init__(f"missing required tables in {folder}: {', '.join(missing)}")


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def require_paths(spark: SparkSession, paths: Mapping[str, str], folder: str) -> None:
    """Fail naming every table whose path is missing, before any row is read."""
    missing = [name for name, path in paths.items() if not path_exists(spark, path)]
    if missing:
        raise MissingTablesError(missing, folder)


def list_csv_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Table stem -> path for every ``<stem>.csv`` file or folder in ``folder``, in
    file-name order.  A folder named ``<stem>.csv`` holds the part files Spark writes."""
    fs, root = _fs(spark, folder)
    entries = sorted(
        (status.getPath().getName(), status.getPath().toString()) for status in fs.listStatus(root)
    )
    return {name[: -len(".csv")]: path for name, path in entries if name.endswith(".csv")}


def _null_tokens(c: Column) -> Column:
    return F.when(~c.isin(list(NULL_TOKENS)), c)


def _cast(c: Column, inferred: str) -> Column:
    if inferred == "long":
        return c.cast("bigint")
    if inferred == "double":
        return c.cast("double")
    if inferred == "boolean":
        return F.lower(c) == F.lit("true")
    if inferred == "date":
        return parse_date_text(c)
    if inferred == "timestamp":
        return parse_timestamp_text(c)
    return c


def read_csv_table(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """One CSV table with a header, typed by inference.

    ``multiline`` allows quoted newlines; it reads each file in one task, so large
    tables should be stored as many part files (as :func:`write_csv_tables` does).
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    text = raw.select(*[_null_tokens(F.col(f"`{c}`")).alias(c) for c in raw.columns])
    types = {r["column_name"]: r["inferred_type"] for r in infer_text_types(text).collect()}
    return text.select(*[_cast(F.col(f"`{c}`"), types.get(c, "string")).alias(c) for c in text.columns])


def load_csv_catalog(spark: SparkSession, folder: str, required: Iterable[str] = (),
                     multiline: bool = True) -> dict[str, DataFrame]:
    """Every CSV table of ``folder`` by stem, in file-name order; fails naming all
    ``required`` stems that have no file."""
    found = list_csv_tables(spark, folder)
    missing = [name for name in required if name not in found]
    if missing:
        raise MissingTablesError(missing, folder)
    return {name: read_csv_table(spark, path, multiline) for name, path in found.items()}


def catalog_summary(catalog: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rows, columns) for a loaded catalog."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
        )
        for name, df in catalog.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_csv_tables(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write each table to ``<folder>/<name>.csv`` with a header, RFC 4180 quoting
    (inner quotes doubled), empty fields for nulls, dates as YYYY-MM-DD and timestamps
    as YYYY-MM-DD HH:MM:SS, replacing earlier output of the same name.

    Returns (table_name, rows_written), counted from the written files.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}.csv"
        (
            df.write.mode("overwrite")
            .option("header", True)
            .option("escape", '"')
            .option("quote", '"')
            .option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path)
        )
        written = (
            spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
        )
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")
