"""Design decisions measured from data: store model, embedding, snapshots and the
role of each table.

Each decision is the last projection of an aggregate plan over the source tables or
the query log, so the rules see measured ratios and fan-outs, not assumptions.  The
inputs to the rules are a few rows (one per edge or per table) by the time any
window or join over them runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift import model as M
from docshift.functions.expressions import with_single_row


def store_model_rules(join_ratio: Column, write_share_raw: Column) -> list[Column]:
    """model, confidence and wide-column flag from the rounded join ratio and the
    unrounded write share.

    Above 0.20 joins: document, confidence min(0.95, 0.60 + ratio) at 3 dp.  Below
    0.10: key-value, 0.70.  Otherwise document, 0.5.  A write share above 0.60
    raises the wide-column flag and leaves the model alone.
    """
    model = (
        F.when(join_ratio > 0.20, F.lit("document"))
        .when(join_ratio < 0.10, F.lit("key-value"))
        .otherwise(F.lit("document"))
    )
    confidence = (
        F.when(join_ratio > 0.20, F.round(F.least(F.lit(0.95), join_ratio.cast("decimal(5,4)") + F.expr("0.6000")), 3).cast("double"))
        .when(join_ratio < 0.10, F.lit(0.70))
        .otherwise(F.lit(0.5))
    )
    return [
        model.alias("model"),
        confidence.alias("confidence"),
        (write_share_raw > 0.60).alias("wide_column_flag"),
    ]


def recommend_store_model(log: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """One recommendation per group of the log (the whole log by default); no row for
    an empty group."""
    counts = [
        F.count(F.lit(1)).alias("queries"),
        F.sum(F.when(F.col("is_join"), 1).otherwise(0)).alias("joins"),
        F.sum(F.when(F.col("is_write"), 1).otherwise(0)).alias("writes"),
    ]
    grouped = log.groupBy(*by).agg(*counts) if by else log.agg(*counts)
    jr = F.round(F.col("joins") / F.col("queries"), 4)
    ws = F.col("writes") / F.col("queries")
    keys = [c for c in grouped.columns if c not in ("queries", "joins", "writes")]
    return grouped.where(F.col("queries") > 0).select(
        *keys,
        "queries",
        jr.alias("join_ratio"),
        *store_model_rules(jr, ws),
        F.round(ws, 4).alias("write_share"),
    )


def decide_embedding(
    fanout: DataFrame,
    unbounded: Sequence[str] = M.UNBOUNDED_CHILDREN,
    time_series: Sequence[str] = M.TIME_SERIES_TABLES,
    threshold: float = 50,
) -> DataFrame:
    """Embed or reference per edge from the unrounded mean fan-out.

    An edge is an embed candidate when its child is neither unbounded nor a time
    series and the mean fan-out is below ``threshold``.  A child is embedded under one
    parent only: the candidate with the lowest fan-out (ties by parent name).
    """
    never = list(unbounded) + list(time_series)
    candidate = ~F.col("child_table").isin(never) & (F.col("mean_fanout") < F.lit(threshold))
    best = F.row_number().over(
        Window.partitionBy("child_table", "candidate").orderBy("mean_fanout", "parent_table")
    )
    return (
        fanout.select("parent_table", "child_table", "mean_fanout", candidate.alias("candidate"))
        .withColumn("best", best)
        .select(
            "parent_table",
            "child_table",
            "mean_fanout",
            F.when(F.col("candidate") & (F.col("best") == 1), F.lit("embed"))
            .otherwise(F.lit("reference"))
            .alias("strategy"),
        )
    )


def _log_name(table: Column, names: Mapping[str, str]) -> Column:
    """The query-log name of a table (``names`` maps log name -> table)."""
    mapping = F.create_map(*chain.from_iterable((F.lit(t), F.lit(n)) for n, t in names.items()))
    return F.element_at(mapping, table)


def decide_snapshots(
    decisions: DataFrame,
    pairs: DataFrame,
    min_ratio: float = 0.02,
    force: Sequence[tuple[str, str]] = ((M.PRODUCTS, M.REVIEWS),),
    names: Mapping[str, str] = M.LOG_NAMES,
) -> DataFrame:
    """For every referenced edge, the workload share of queries joining parent and
    child (0 when never) and whether parent display fields are copied into the child:
    share >= ``min_ratio``, or a forced edge."""
    a = _log_name(F.col("parent_table"), names)
    b = _log_name(F.col("child_table"), names)
    referenced = decisions.where(F.col("strategy") == "reference").select(
        "parent_table", "child_table",
        F.least(a, b).alias("table_a"), F.greatest(a, b).alias("table_b"),
    )
    forced = F.lit(False)
    for parent, child in force:
        forced = forced | ((F.col("parent_table") == parent) & (F.col("child_table") == child))
    return (
        referenced.join(pairs.select("table_a", "table_b", "ratio"), ["table_a", "table_b"], "left")
        .select(
            "parent_table",
            "child_table",
            F.coalesce("ratio", F.lit(0.0)).alias("pair_ratio"),
        )
        .withColumn("snapshot", (F.col("pair_ratio") >= F.lit(min_ratio)) | forced)
    )


def collections_per_query(log: DataFrame, decisions: DataFrame, snapshots: DataFrame,
                          names: Mapping[str, str] = M.LOG_NAMES) -> DataFrame:
    """How many collections the logged queries read, per set of tables.

    An embedded table is read with its parent.  ``display_collections`` also leaves out
    parents whose display fields are copied into another table of the set.  The decisions
    have one row for each foreign key, so they are read first and become constants.
    """
    of_table = {table: name for name, table in names.items()}
    host = {of_table[r.child_table]: of_table[r.parent_table] for r in decisions.where("strategy = 'embed'").collect()}
    roots = {name: name for name in names}
    for _ in names:
        roots = {name: host.get(root, root) for name, root in roots.items()}
    copied_into: dict[str, list[str]] = {}
    for r in snapshots.where("snapshot").collect():
        copied_into.setdefault(of_table[r.parent_table], []).append(of_table[r.child_table])

    def collections(tables: Column) -> Column:
        root = F.create_map(*[F.lit(x) for pair in roots.items() for x in pair])
        return F.size(F.array_distinct(F.transform(tables, lambda t: F.coalesce(F.try_element_at(root, t), t))))

    used = F.col("names")
    needed = used
    for parent, children in copied_into.items():
        served = F.arrays_overlap(used, F.array(*[F.lit(c) for c in children]))
        needed = F.when(served, F.array_remove(needed, parent)).otherwise(needed)
    sets = log.select(F.array_sort(F.array_distinct(F.array_compact(F.coalesce("tables", F.array().cast("array<string>"))))).alias("names"))
    return sets.groupBy("names").agg(F.count(F.lit(1)).alias("queries")).select(
        F.array_join("names", ",").alias("table_set"), "queries",
        collections(used).alias("collections"), collections(needed).alias("display_collections"),
    )


def table_hits(log: DataFrame, names: Mapping[str, str] = M.LOG_NAMES) -> DataFrame:
    """(table_name, hits, write_hits) per shop table named in the log."""
    mapping = F.create_map(*chain.from_iterable((F.lit(n), F.lit(t)) for n, t in names.items()))
    return (
        log.select(F.explode("tables").alias("log_name"), "is_write")
        .select(F.element_at(mapping, F.col("log_name")).alias("table_name"), "is_write")
        .where(F.col("table_name").isNotNull())
        .groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.sum(F.when(F.col("is_write"), 1).otherwise(0)).alias("write_hits"),
        )
    )


def classify_tables(
    tables: Mapping[str, DataFrame],
    log: DataFrame,
    decisions: DataFrame,
    time_series: Sequence[str] = M.TIME_SERIES_TABLES,
    names: Mapping[str, str] = M.LOG_NAMES,
    cache_row_share: float = 0.05,
    cache_write_share: float = 0.10,
    time_series_write_share: float = 0.60,
) -> DataFrame:
    """Time series, key-value cache candidate or document collection per table.

    Time series: a named time-series table, or one with a timestamp column and a write
    share above 0.60.  Key-value: at most 5% of all rows, write share at most 0.10 and
    nothing embedded into it.  Otherwise a document collection; a table embedded
    elsewhere names its host.
    """
    spark = log.sparkSession
    facts = spark.createDataFrame(
        [
            (
                name,
                any(isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) for f in df.schema.fields),
                name in time_series,
            )
            for name, df in tables.items()
        ],
        "table_name string, has_timestamp boolean, named_time_series boolean",
    )
    rows = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        rows = part if rows is None else rows.unionByName(part)
    total = rows.agg(F.sum("rows").alias("all_rows"))
    embeds = decisions.where(F.col("strategy") == "embed")
    hosts = embeds.select(F.col("child_table").alias("table_name"), F.col("parent_table").alias("host_table"))
    embeds_into = embeds.groupBy(F.col("parent_table").alias("table_name")).agg(F.count(F.lit(1)).alias("embedded"))
    hits = table_hits(log, names)
    ws = F.when(F.col("hits") > 0, F.col("write_hits") / F.col("hits"))
    joined = (
        with_single_row(facts.join(rows, "table_name"), total)
        .join(hits, "table_name", "left")
        .join(hosts, "table_name", "left")
        .join(embeds_into, "table_name", "left")
        .withColumn("write_share", ws)
    )
    model = (
        F.when(
            F.col("named_time_series")
            | (F.col("has_timestamp") & (F.coalesce(F.col("write_share"), F.lit(0.0)) > time_series_write_share)),
            F.lit("time-series"),
        )
        .when(
            (F.col("rows") <= F.lit(cache_row_share) * F.col("all_rows"))
            & (F.col("write_share") <= cache_write_share)
            & F.coalesce(F.col("embedded"), F.lit(0)).__eq__(0),
            F.lit("key-value"),
        )
        .otherwise(F.lit("document"))
    )
    return joined.select(
        "table_name",
        model.alias("model"),
        "host_table",
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        "write_share",
    )
