"""Query-log analytics: table hits, co-occurring join pairs, ratios and hot statements.

The log is ``query_log(query_id, ts, statement, tables array<string>, is_join,
is_write)``; every record already names its tables, so nothing parses SQL.  All
measures are explode + aggregate plans whose partial aggregation collapses the log
to a handful of rows per table or pair before the shuffle, whatever the log size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.functions.expressions import with_single_row


def _count(weight: str | None) -> Column:
    return F.sum(F.col(weight)).cast("long") if weight else F.count(F.lit(1))


def table_access(log: DataFrame, weight: str | None = None) -> DataFrame:
    """Hits per table name (every entry of every query, reads and writes alike) and
    their ratio to the busiest table, 4 dp."""
    w = F.col(weight) if weight else F.lit(1)
    hits = (
        log.select(F.explode("tables").alias("table_name"), w.alias("w"))
        .groupBy("table_name")
        .agg(F.sum("w").cast("long").alias("hits"))
    )
    busiest = hits.agg(F.max("hits").alias("top"))
    return with_single_row(hits, busiest).select(
        "table_name",
        "hits",
        F.round(F.col("hits") / F.col("top"), 4).alias("ratio"),
    )


def sorted_pairs(tables: Column) -> Column:
    """Every unordered pair of distinct names of an array, as struct(table_a, table_b)
    with table_a < table_b; a four-table list gives six pairs."""
    names = F.array_sort(F.array_distinct(F.filter(tables, lambda x: x.isNotNull())))
    return F.flatten(
        F.transform(
            names,
            lambda a, i: F.transform(
                F.slice(names, i + 2, F.greatest(F.size(names) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("table_a"), b.alias("table_b")),
            ),
        )
    )


def join_pair_counts(log: DataFrame, weight: str | None = None) -> DataFrame:
    """(table_a, table_b, pair_count) over join queries, each query counting a pair once."""
    w = F.col(weight) if weight else F.lit(1)
    return (
        log.where(F.col("is_join"))
        .select(F.explode(sorted_pairs(F.col("tables"))).alias("p"), w.alias("w"))
        .groupBy(F.col("p.table_a").alias("table_a"), F.col("p.table_b").alias("table_b"))
        .agg(F.sum("w").cast("long").alias("pair_count"))
    )


def join_pairs(log: DataFrame, weight: str | None = None, top: int | None = None) -> DataFrame:
    """Every co-occurring pair of join queries with its share of *all* queries (4 dp).
    ``top`` keeps only the most frequent pairs, for reports."""
    total = log.agg(_count(weight).alias("total"))
    pairs = with_single_row(join_pair_counts(log, weight), total).select(
        "table_a",
        "table_b",
        "pair_count",
        F.round(F.col("pair_count") / F.col("total"), 4).alias("ratio"),
    )
    if top is not None:
        pairs = pairs.orderBy(F.desc("pair_count"), "table_a", "table_b").limit(top)
    return pairs


def join_ratio(log: DataFrame, weight: str | None = None) -> DataFrame:
    """Queries, join queries and their ratio (4 dp; null for an empty log)."""
    w = F.col(weight) if weight else F.lit(1)
    return log.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("queries"),
        F.coalesce(F.sum(F.when(F.col("is_join"), w).otherwise(0)), F.lit(0)).cast("long").alias("join_queries"),
    ).select(
        "queries",
        "join_queries",
        F.when(F.col("queries") > 0, F.round(F.col("join_queries") / F.col("queries"), 4)).alias("join_ratio"),
    )


def read_write_mix(log: DataFrame, weight: str | None = None) -> DataFrame:
    """Total, reads, writes, reads per write (2 dp, null without writes) and write
    share (4 dp, null for an empty log)."""
    w = F.col(weight) if weight else F.lit(1)
    return log.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.when(F.col("is_write"), w).otherwise(0)), F.lit(0)).cast("long").alias("writes"),
    ).select(
        "total",
        (F.col("total") - F.col("writes")).alias("reads"),
        "writes",
        F.when(F.col("writes") > 0, F.round((F.col("total") - F.col("writes")) / F.col("writes"), 2)).alias(
            "reads_per_write"
        ),
        F.when(F.col("total") > 0, F.round(F.col("writes") / F.col("total"), 4)).alias("write_share"),
    )


def hot_queries(log: DataFrame, k: int = 5, weight: str | None = None) -> DataFrame:
    """The k most frequent statements ranked 1..k; ties by statement ascending."""
    counts = log.groupBy("statement").agg(_count(weight).alias("query_count"))
    top = counts.orderBy(F.desc("query_count"), F.asc("statement")).limit(k)
    # The window runs over at most k rows, after the top-k cut.
    rank = F.row_number().over(Window.orderBy(F.desc("query_count"), F.asc("statement")))
    return top.select(rank.cast("int").alias("rank"), "statement", "query_count")


def workload_cost(log: DataFrame, stats: DataFrame) -> DataFrame:
    """What each statement costs in measured time and result size.

    ``stats`` may repeat a measurement.  The 95th percentile is exact: latencies are
    counted by value first, so the window sees each value of a statement once.
    """
    measured = log.select("query_id", "statement").join(stats.dropDuplicates(["query_id"]), "query_id", "left")
    by_latency = measured.groupBy("statement", "latency_us").agg(
        F.count(F.lit(1)).alias("executions"), F.count("latency_us").alias("measured"), F.sum("result_bytes").alias("result_bytes")
    )
    statement = Window.partitionBy("statement")
    reached = F.sum("measured").over(statement.orderBy(F.asc_nulls_last("latency_us")))
    enough = reached * 100 >= F.sum("measured").over(statement) * 95
    none = F.lit(0).cast("long")
    costs = by_latency.withColumn("enough", enough).groupBy("statement").agg(
        F.sum("executions").alias("executions"),
        F.sum("measured").alias("measured"),
        F.coalesce(F.sum(F.col("latency_us") * F.col("measured")), none).alias("total_latency_us"),
        F.min(F.when(F.col("enough"), F.col("latency_us"))).alias("p95_latency_us"),
        F.coalesce(F.sum("result_bytes"), none).alias("result_bytes"),
    )
    share = F.when(F.col("all_us") != 0, F.col("total_latency_us") / F.col("all_us"))
    return with_single_row(costs, costs.agg(F.sum("total_latency_us").alias("all_us"))).select(
        "statement", "executions", "measured", "total_latency_us", share.alias("time_share"), "p95_latency_us", "result_bytes"
    )


# The four document access patterns: id, name.
ACCESS_PATTERNS = (
    (1, "user_with_orders"),
    (2, "product_with_reviews"),
    (3, "event_log"),
    (4, "items_with_product_snapshot"),
)


def access_patterns(log: DataFrame, review_hit_threshold: int = 100) -> DataFrame:
    """Which document access patterns the workload shows, with the number of queries
    that evidence each.  One pass over the log.

    1 user_with_orders: a join query pairing orders with users or with order_items.
    2 product_with_reviews: a join query pairing products with reviews, or more than
      ``review_hit_threshold`` hits on reviews (then queries touching reviews count too).
    3 event_log: any query touching events.
    4 items_with_product_snapshot: a join query pairing order_items with products.
    """
    t = F.col("tables")
    joined = F.col("is_join")

    def has(name: str) -> Column:
        return F.array_contains(t, name)

    def pair(a: str, b: str) -> Column:
        return joined & has(a) & has(b)

    p1 = pair("orders", "users") | pair("order_items", "orders")
    p2_pair = pair("products", "reviews")
    touches_reviews = has("reviews")
    p3 = has("events")
    p4 = pair("order_items", "products")

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    stats = log.agg(
        n(p1).alias("e1"),
        n(p2_pair).alias("e2_pair"),
        n(p2_pair | touches_reviews).alias("e2_any"),
        F.coalesce(F.sum(F.size(F.filter(t, lambda x: x == "reviews"))), F.lit(0)).alias("review_hits"),
        n(p3).alias("e3"),
        n(p4).alias("e4"),
    )
    hit_rule = F.col("review_hits") > review_hit_threshold
    def row(pattern_id: int, evidence: Column, holds: Column) -> Column:
        name = dict(ACCESS_PATTERNS)[pattern_id]
        return F.struct(
            F.lit(pattern_id).alias("pattern_id"),
            F.lit(name).alias("pattern"),
            evidence.cast("long").alias("evidence"),
            holds.alias("holds"),
        )

    rows = F.array(
        row(1, F.col("e1"), F.col("e1") > 0),
        row(2, F.when(hit_rule, F.col("e2_any")).otherwise(F.col("e2_pair")), (F.col("e2_pair") > 0) | hit_rule),
        row(3, F.col("e3"), F.col("e3") > 0),
        row(4, F.col("e4"), F.col("e4") > 0),
    )
    return (
        stats.select(F.inline(rows))
        .where("holds")
        .select(F.col("pattern_id").cast("int"), "pattern", F.col("evidence").cast("long"))
    )
