"""Writing documents: JSON Lines for bulk import and a day-partitioned time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.operators.documents import with_extended_json_dates


def write_json_lines(docs: DataFrame, path: str) -> int:
    """Write ``docs`` as JSON Lines (one compact object per line, null fields left out,
    dates as extended-JSON dates), replacing earlier output at ``path``.

    Returns the number of lines written, counted from the written files.
    """
    spark = docs.sparkSession
    with_extended_json_dates(docs).write.mode("overwrite").option("ignoreNullFields", "true").json(path)
    return spark.read.text(path).count()


def read_json_lines(docs: DataFrame, path: str) -> DataFrame:
    """The documents that :func:`write_json_lines` wrote from ``docs``, read from the files
    instead of being built again.  Dates stay extended-JSON dates."""
    schema = with_extended_json_dates(docs).schema
    return docs.sparkSession.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_document_json_lines(docs: DataFrame, path: str) -> int:
    """Write a document collection for bulk import; see :func:`write_json_lines`."""
    return write_json_lines(docs, path)


def write_event_json_lines(events: DataFrame, path: str) -> int:
    """Write event documents as JSON Lines, keeping a null ``product_id`` as an explicit
    null member while leaving other null fields out."""
    spark = events.sparkSession
    converted = with_extended_json_dates(events)
    text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in converted.columns]))
    line = (
        F.when(F.col("product_id").isNotNull(), text)
        .when(text == "{}", F.lit('{"product_id":null}'))
        .otherwise(F.concat(F.lit('{"product_id":null,'), F.substring(text, 2, 1 << 30)))
    )
    converted.select(line.alias("value")).write.mode("overwrite").text(path)
    return spark.read.text(path).count()


def write_event_time_series(
    events: DataFrame, path: str, time_col: str = "timestamp", series_col: str = "user_id",
    files_per_day: int | None = None, mode: str = "overwrite",
) -> None:
    """Lay events out by calendar day, each day's files sorted by series then time.

    Rows are range-partitioned on (day, series, time) so a busy day is spread over
    several tasks instead of one, and every file holds a sorted run; a filter on the
    ``day`` column later reads only the matching folders.  ``mode='append'`` adds the
    rows to an existing layout.
    """
    spark = events.sparkSession
    parts = files_per_day or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        events.withColumn("day", F.to_date(time_col))
        .repartitionByRange(parts, "day", series_col, time_col)
        .sortWithinPartitions("day", series_col, time_col)
        .write.mode(mode)
        .partitionBy("day")
        .parquet(path)
    )


def time_series_day_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per day of a written time series, read back from its folders."""
    return (
        spark.read.parquet(path)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("day").cast("date").alias("day"), "events")
    )
