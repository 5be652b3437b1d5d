"""Sizing and pricing the migrated store from measured bytes and workload.

Measured inputs come from one scan per table (logical bytes) and one scan of the
query log (reads, writes, calendar span); prices are a four-row table joined to that
single usage row.  ``parity=True`` reproduces the original advisor's arithmetic
(fixed daily volume split 75/25, egress kilobytes divided by 1024 only once, index
storage charged twice) so its published figures can be checked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshift.functions.expressions import row_bytes, with_single_row

# Document size relative to raw bytes: 1.25 for field names and types, 1.4 for
# padding and fragmentation; indexes add 15% of the document size.
DOCUMENT_OVERHEAD = 1.25
PADDING_FACTOR = 1.4
INDEX_OVERHEAD = 0.15
GB = 1024.0**3
MB = 1024.0**2

# Workload projection: a month is 30 days; each read returns 2.5 KB, 10% leaves the region.
DAYS_PER_MONTH = 30
KB_PER_READ = 2.5
EGRESS_SHARE = 0.10

# Document store prices: $/GB stored (documents and indexes), $/M reads, $/M writes, $/GB egress.
STORAGE_PER_GB = 0.25
READS_PER_MILLION = 0.30
WRITES_PER_MILLION = 1.00
EGRESS_PER_GB = 0.09

# Relational baseline prices: $/GB stored, $/M operations, $ per compute hour, hours a month.
BASELINE_STORAGE_PER_GB = 0.10
BASELINE_OPS_PER_MILLION = 0.20
BASELINE_COMPUTE_PER_HOUR = 0.12
HOURS_PER_MONTH = 730

# Assumed traffic of the original advisor, used only with parity=True.
PARITY_QUERIES_PER_DAY = 50_000
PARITY_READ_SHARE = 0.75

# Provider rates in list order: name, $/GB stored, $/M reads, $/M writes, $/GB network.
PROVIDER_RATES = (
    ("AWS", 0.25, 0.30, 1.00, 0.09),
    ("Azure", 0.25, 0.35, 1.10, 0.087),
    ("GCP", 0.23, 0.28, 0.95, 0.085),
    ("DigitalOcean", 0.20, 0.0, 0.0, 0.01),
)


def table_bytes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rows, raw_bytes) from one aggregate per table."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(row_bytes(df.schema)), F.lit(0)).cast("long").alias("raw_bytes"),
        ).select(F.lit(name).alias("table_name"), "rows", "raw_bytes")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _document_gb(raw_bytes: Column) -> Column:
    return raw_bytes * F.lit(DOCUMENT_OVERHEAD * PADDING_FACTOR) / F.lit(GB)


def storage_usage(sizes: DataFrame) -> DataFrame:
    """Unrounded document, index and total GB per table plus a 'total' row."""
    total = sizes.agg(F.lit("total").alias("table_name"), F.sum("raw_bytes").cast("long").alias("raw_bytes"))
    doc = _document_gb(F.col("raw_bytes"))
    return (
        sizes.select("table_name", "raw_bytes")
        .unionByName(total)
        .select(
            "table_name",
            "raw_bytes",
            doc.alias("document_gb"),
            (doc * F.lit(INDEX_OVERHEAD)).alias("index_gb"),
            (doc * F.lit(1 + INDEX_OVERHEAD)).alias("total_gb"),
        )
    )


def estimate_storage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and in total: raw bytes, raw MB (2 dp) and document, index and total GB (4 dp)."""
    return storage_usage(table_bytes(tables)).select(
        "table_name",
        "raw_bytes",
        F.round(F.col("raw_bytes") / F.lit(MB), 2).alias("raw_mb"),
        F.round("document_gb", 4).alias("document_gb"),
        F.round("index_gb", 4).alias("index_gb"),
        F.round("total_gb", 4).alias("total_gb"),
    )


def io_usage(log: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """Unrounded monthly reads, writes and egress GB from the log's measured daily
    mean over the calendar days it spans (both ends included)."""
    aggs = [
        F.count(F.lit(1)).alias("queries"),
        F.sum(F.when(F.col("is_write"), 0).otherwise(1)).alias("reads"),
        F.sum(F.when(F.col("is_write"), 1).otherwise(0)).alias("writes"),
        F.min(F.to_date("ts")).alias("first_day"),
        F.max(F.to_date("ts")).alias("last_day"),
    ]
    grouped = log.groupBy(*by).agg(*aggs) if by else log.agg(*aggs)
    days = F.datediff("last_day", "first_day") + 1
    monthly_reads = F.floor(F.col("reads") * F.lit(DAYS_PER_MONTH) / days).cast("long")
    monthly_writes = F.floor(F.col("writes") * F.lit(DAYS_PER_MONTH) / days).cast("long")
    keys = [c for c in grouped.columns if c not in ("queries", "reads", "writes", "first_day", "last_day")]
    return (
        grouped.where(F.col("queries") > 0)
        .select(*keys, days.cast("int").alias("days"), monthly_reads.alias("monthly_reads"),
                monthly_writes.alias("monthly_writes"))
        .withColumn("egress_gb", F.col("monthly_reads") * F.lit(KB_PER_READ * EGRESS_SHARE) / F.lit(1024.0 * 1024.0))
    )


def estimate_io(log: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """Monthly reads and writes (truncated) and egress GB (4 dp); no row for an empty log."""
    return io_usage(log, by).withColumn("egress_gb", F.round("egress_gb", 4))


def usage(tables: Mapping[str, DataFrame], log: DataFrame) -> DataFrame:
    """One row of unrounded usage: G total GB, index GB, R, W monthly and E egress GB."""
    storage = storage_usage(table_bytes(tables)).where(F.col("table_name") == "total").select(
        F.col("total_gb").alias("G"), F.col("index_gb").alias("index_gb")
    )
    io = io_usage(log).select(
        F.col("monthly_reads").cast("double").alias("R"),
        F.col("monthly_writes").cast("double").alias("W"),
        F.col("egress_gb").alias("E"),
    )
    return with_single_row(storage, io)


def parity_usage(usage_row: DataFrame) -> DataFrame:
    """The original advisor's traffic: a fixed daily volume split 75/25 and egress
    kilobytes divided by 1024 once."""
    monthly = PARITY_QUERIES_PER_DAY * DAYS_PER_MONTH
    reads = monthly * PARITY_READ_SHARE
    return usage_row.select(
        "G",
        "index_gb",
        F.lit(float(reads)).alias("R"),
        F.lit(float(monthly - reads)).alias("W"),
        F.lit(reads * KB_PER_READ * EGRESS_SHARE / 1024.0).alias("E"),
    )


def price_usage(usage_row: DataFrame, parity: bool = False) -> DataFrame:
    """Document store and relational baseline costs with savings, rounded last
    (money 4 dp, percent 2 dp)."""
    u = parity_usage(usage_row) if parity else usage_row
    stored = F.col("G") + F.col("index_gb") if parity else F.col("G")
    storage_cost = stored * F.lit(STORAGE_PER_GB)
    read_cost = F.col("R") / F.lit(1e6) * F.lit(READS_PER_MILLION)
    write_cost = F.col("W") / F.lit(1e6) * F.lit(WRITES_PER_MILLION)
    egress_cost = F.col("E") * F.lit(EGRESS_PER_GB)
    total = storage_cost + read_cost + write_cost + egress_cost
    baseline = (
        F.col("G") * F.lit(BASELINE_STORAGE_PER_GB)
        + (F.col("R") + F.col("W")) / F.lit(1e6) * F.lit(BASELINE_OPS_PER_MILLION)
        + F.lit(BASELINE_COMPUTE_PER_HOUR * HOURS_PER_MONTH)
    )
    savings = baseline - total
    return u.select(
        storage_cost.alias("storage_cost"),
        read_cost.alias("read_cost"),
        write_cost.alias("write_cost"),
        egress_cost.alias("egress_cost"),
        total.alias("total_cost"),
        baseline.alias("baseline_cost"),
        savings.alias("savings"),
        F.when(baseline == 0, F.lit(0.0)).otherwise(savings / baseline * 100).alias("savings_pct"),
    )


def round_costs(costs: DataFrame) -> DataFrame:
    money = ["storage_cost", "read_cost", "write_cost", "egress_cost", "total_cost", "baseline_cost", "savings"]
    return costs.select(*[F.round(c, 4).alias(c) for c in money], F.round("savings_pct", 2).alias("savings_pct"))


def cost_breakdown(tables: Mapping[str, DataFrame], log: DataFrame, parity: bool = False) -> DataFrame:
    """Monthly document store cost by component, the relational baseline and savings."""
    return round_costs(price_usage(usage(tables, log), parity))


def cost_by_table(tables: Mapping[str, DataFrame], log: DataFrame, hits: DataFrame) -> DataFrame:
    """Per table: rows, raw and document KB (1 dp), workload hits and its share of the
    total monthly cost by row count (4 dp)."""
    sizes = table_bytes(tables)
    total_cost = price_usage(usage(tables, log)).select("total_cost")
    all_rows = sizes.agg(F.sum("rows").alias("all_rows"))
    return (
        with_single_row(
            with_single_row(sizes.join(hits.select("table_name", "hits"), "table_name", "left"), total_cost), all_rows
        )
        .select(
            "table_name",
            "rows",
            F.round(F.col("raw_bytes") / 1024.0, 1).alias("raw_kb"),
            F.round(F.col("raw_bytes") * F.lit(DOCUMENT_OVERHEAD * PADDING_FACTOR) / 1024.0, 1).alias("document_kb"),
            F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
            F.when(F.col("all_rows") > 0, F.round(F.col("total_cost") * F.col("rows") / F.col("all_rows"), 4))
            .otherwise(F.lit(0.0))
            .alias("cost_share"),
        )
    )


def provider_rates(spark: SparkSession, rates=PROVIDER_RATES) -> DataFrame:
    return spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rates)],
        "position int, provider string, stored double, reads double, writes double, network double",
    )


def compare_providers_for_usage(usage_row: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly cost per provider for one usage row (G GB stored, R reads, W writes, N
    network GB) and the cheapest provider; a tie goes to the one listed first."""
    cost = (
        F.col("G") * F.col("stored")
        + F.col("R") / F.lit(1e6) * F.col("reads")
        + F.col("W") / F.lit(1e6) * F.col("writes")
        + F.col("N") * F.col("network")
    )
    # The window orders the four provider rows of the single usage row.
    first = F.row_number().over(Window.orderBy("cost", "position"))
    return (
        with_single_row(rates, usage_row)
        .select("position", "provider", cost.alias("cost"))
        .withColumn("rn", first)
        .select("provider", F.round("cost", 4).alias("monthly_cost"), (F.col("rn") == 1).alias("cheapest"))
    )


def compare_providers(tables: Mapping[str, DataFrame], log: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """Price the measured storage, reads, writes and egress at each provider's rates."""
    u = usage(tables, log).select("G", "R", "W", F.col("E").alias("N"))
    return compare_providers_for_usage(u, rates if rates is not None else provider_rates(log.sparkSession))
