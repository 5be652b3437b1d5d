"""Profiling source tables: sizes, nulls, cardinality, types, keys and relationships.

Every measure is an aggregate.  Per-table measures (rows, bytes, nulls) are one
pass per table with map-side partial aggregation.  Distinct counts and type fits
unpivot all columns of all tables to (table, column, exact text) in the scan stage
and aggregate once: repeats are removed inside each task before the shuffle, which
is spread over (table, column, value), so a column with one dominant value costs
one row per task.  Foreign-key checks first reduce the child to (key, count) pairs,
so a hot key costs one row, never a hot partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.functions.expressions import (
    nan_to_null,
    parse_date_text,
    parse_timestamp_text,
    row_bytes,
    safe_ratio,
)
from docshift.model import Edge


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(name: str) -> str:
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is_float(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.DoubleType, T.FloatType))


def cell_text_sql(name: str, data_type: T.DataType) -> str:
    """SQL: a text form of the cell that is equal exactly when the values are equal
    (null for null and NaN); lists and other nested values use their JSON text."""
    c = _sql_name(name)
    if isinstance(data_type, T.StringType):
        return c
    if _is_float(data_type):
        return f"CAST(CASE WHEN isnan({c}) THEN NULL ELSE {c} + 0.0 END AS STRING)"
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return f"to_json({c})"
    return f"CAST({c} AS STRING)"


def cells(tables: Mapping[str, DataFrame], fields: Sequence[str],
          columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Every cell of every table as one row (table_name, column_name, <fields>).

    ``fields`` picks from ``v`` (the exact text of the value).  Each table's cells come from a single generator expression, so the
    scan, the unpivot and the partial aggregate that follows run in one stage.
    """
    builders = {"v": cell_text_sql}
    parts = []
    for table, df in tables.items():
        chosen = [f for f in df.schema.fields if columns is None or f.name in columns.get(table, ())]
        if not chosen:
            continue
        structs = ", ".join(
            "named_struct('column_name', {}, {})".format(
                _sql_text(f.name), ", ".join(f"'{k}', {builders[k](f.name, f.dataType)}" for k in fields)
            )
            for f in chosen
        )
        parts.append(df.select(F.lit(table).alias("table_name"), F.expr(f"inline(array({structs}))")))
    return _union(parts)


def _column_list(spark, tables: Mapping[str, DataFrame],
                 columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """(table_name, column_name, position): the columns measured, schema-sized."""
    rows = [
        (table, f.name, i)
        for table, df in tables.items()
        for i, f in enumerate(df.schema.fields)
        if columns is None or f.name in columns.get(table, ())
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, top-level columns and logical bytes of every table (0 bytes when empty).

    One aggregate per table: each task sums its rows and bytes before the single-row
    result is combined, so no data is shuffled."""
    return _union(
        [
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum(row_bytes(df.schema)), F.lit(0)).cast("long").alias("bytes"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                F.lit(len(df.columns)).cast("int").alias("columns"),
                "bytes",
            )
            for name, df in tables.items()
        ]
    )


def _per_column(tables: Mapping[str, DataFrame], fields: Sequence[str], aggs: Sequence[Column],
                columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """One aggregate row per measured column (missing columns of empty tables kept)."""
    spark = next(iter(tables.values())).sparkSession
    measured = cells(tables, fields, columns).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"), *aggs
    )
    return _column_list(spark, tables, columns).join(measured, ["table_name", "column_name"], "left")


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count and ratio (4 dp, 0 when empty) of every column; NaN is null.

    One aggregate per table with a null counter per column, then unpivoted."""
    parts = []
    for name, df in tables.items():
        counts = [
            F.sum(F.when(nan_to_null(_q(f.name), f.dataType).isNull(), 1).otherwise(0))
            .cast("long")
            .alias(f"n{i}")
            for i, f in enumerate(df.schema.fields)
        ]
        stacked = F.array(
            *[
                F.struct(F.lit(f.name).alias("column_name"), F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("null_count"))
                for i, f in enumerate(df.schema.fields)
            ]
        )
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), *counts)
            .select("rows", F.inline(stacked))
            .select(
                F.lit(name).alias("table_name"),
                "column_name",
                "null_count",
                safe_ratio(F.col("null_count"), F.col("rows"), 4).alias("null_ratio"),
            )
        )
    return _union(parts)


def column_distinct_counts(
    tables: Mapping[str, DataFrame], approx: bool = False, rsd: float = 0.02,
    skip_arrays: bool = False,
) -> DataFrame:
    """Distinct non-null values per column (NaN is null) with the table's row count.

    All columns of all tables are unpivoted to (table, column, exact text) and counted
    in one aggregate: partial aggregation removes repeats inside each task before
    the shuffle, which is spread over (table, column, value).  ``approx`` uses
    HyperLogLog++ with relative standard deviation ``rsd`` instead.
    """
    columns = None
    if skip_arrays:
        columns = {
            t: [f.name for f in df.schema.fields if not isinstance(f.dataType, T.ArrayType)]
            for t, df in tables.items()
        }
    count = F.approx_count_distinct("v", rsd) if approx else F.count_distinct("v")
    measured = _per_column(tables, ["v"], [count.alias("distinct_count")], columns)
    return measured.select(
        "table_name",
        "column_name",
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def profile_cardinality(tables: Mapping[str, DataFrame], approx: bool = False,
                        skip_arrays: bool = False) -> DataFrame:
    """Distinct non-null values of every column and their ratio to all rows (4 dp)."""
    return column_distinct_counts(tables, approx=approx, skip_arrays=skip_arrays).select(
        "table_name",
        "column_name",
        "distinct_count",
        safe_ratio(F.col("distinct_count"), F.col("rows"), 4).alias("distinct_ratio"),
    )


# Whole-value patterns for type inference; no surrounding spaces are allowed.
_LONG_TEXT = r"^-?[0-9]+\z"
_DOUBLE_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


def text_type_fits(c: Column) -> list[tuple[str, Column]]:
    """(type, fits) pairs for a text value, narrowest first."""
    return [
        ("long", c.rlike(_LONG_TEXT) & c.try_cast("bigint").isNotNull()),
        ("double", c.rlike(_DOUBLE_TEXT)),
        ("boolean", F.lower(c).isin("true", "false")),
        ("date", parse_date_text(c).isNotNull()),
        ("timestamp", parse_timestamp_text(c).isNotNull()),
    ]


def _text_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    columns = {
        t: [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)] for t, df in tables.items()
    }
    v = F.col("v")
    aggs = [F.sum(F.when(v.isNotNull(), 1).otherwise(0)).alias("non_null")]
    aggs += [F.sum(F.when(v.isNotNull() & ~fits, 1).otherwise(0)).alias(f"misfit_{t}") for t, fits in text_type_fits(v)]
    measured = _per_column(tables, ["v"], aggs, columns)
    choice = F.when(F.coalesce("non_null", F.lit(0)) == 0, F.lit("string"))
    for t, _ in text_type_fits(v):
        choice = choice.when(F.col(f"misfit_{t}") == 0, F.lit(t))
    return measured.select(
        "table_name", "column_name", choice.otherwise(F.lit("string")).alias("inferred_type")
    )


def infer_text_types(df: DataFrame) -> DataFrame:
    """(column_name, inferred_type) for every text column of one table: the first of
    long, double, boolean, date, timestamp that every non-null value fits, else string."""
    if not any(isinstance(f.dataType, T.StringType) for f in df.schema.fields):
        return df.sparkSession.createDataFrame([], "column_name string, inferred_type string")
    return _text_types({"t": df}).select("column_name", "inferred_type")


def infer_column_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Narrowest type of every string column of every table, from one pass."""
    with_text = {
        t: df for t, df in tables.items() if any(isinstance(f.dataType, T.StringType) for f in df.schema.fields)
    }
    return _text_types(with_text)


def detect_primary_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, str],
                        threshold: float = 0.95) -> DataFrame:
    """Flag each declared key as a primary key when distinct non-null values / rows is
    strictly above ``threshold`` (false for an empty table)."""
    parts = []
    for name, column in keys.items():
        if name not in tables:
            continue
        df = tables[name]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(_q(column)).alias("d"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.when(F.col("rows") == 0, F.lit(0.0))
                .otherwise(F.col("d") / F.col("rows"))
                .alias("distinct_ratio"),
                ((F.col("rows") > 0) & (F.col("d") / F.col("rows") > F.lit(threshold))).alias("is_primary_key"),
            )
        )
    return _union(parts)


def referenced_table(table: str, column: str, table_names: Sequence[str],
                     declared: Sequence[Edge]) -> str | None:
    """Target of a foreign-key-looking column: its declared parent, else the first
    table in name order called the stem or stem + 's', else None."""
    for e in declared:
        if e.child == table and e.column == column:
            return e.parent
    stem = column[: -len("_id")]
    for candidate in sorted(table_names):
        if candidate in (stem, stem + "s"):
            return candidate
    return None


def detect_foreign_keys(
    tables: Mapping[str, DataFrame],
    declared: Sequence[Edge],
    keys: Mapping[str, str],
    primary_keys: DataFrame | None = None,
) -> DataFrame:
    """Columns ending in '_id' that are not primary keys, their referenced table and the
    share of their distinct non-null values found among that table's key values."""
    pk = primary_keys if primary_keys is not None else detect_primary_keys(tables, keys)
    spark = next(iter(tables.values())).sparkSession
    names = list(tables)
    candidates, groups = [], {}
    for name, df in tables.items():
        for column in [c for c in df.columns if c.endswith("_id")]:
            i = len(candidates)
            target = referenced_table(name, column, names, declared)
            target = target if target in tables else None
            candidates.append((i, name, column, target))
            if target is None:
                continue
            parent_column = next(
                (e.parent_column for e in declared if e.child == name and e.column == column),
                keys.get(target, "id"),
            )
            types = (df.schema[column].dataType.simpleString(),
                     tables[target].schema[parent_column].dataType.simpleString())
            groups.setdefault(types, []).append((i, df, column, tables[target], parent_column))
    # Candidates of one key-type pair are measured together: distinct child values
    # per candidate, matched against the distinct key values of its referenced table.
    parts = []
    for group in groups.values():
        values = _union(
            [df.select(F.lit(i).alias("cand"), _q(c).alias("k")) for i, df, c, _, _ in group]
        ).where(F.col("k").isNotNull()).distinct()
        parent_keys = _union(
            [parent.select(F.lit(i).alias("cand"), _q(pc).alias("k")) for i, _, _, parent, pc in group]
        ).where(F.col("k").isNotNull()).distinct().withColumn("hit", F.lit(1))
        parts.append(
            values.join(parent_keys, ["cand", "k"], "left")
            .groupBy("cand")
            .agg(F.count(F.lit(1)).alias("n"), F.count("hit").alias("found"))
        )
    listed = spark.createDataFrame(
        candidates, "cand int, table_name string, column_name string, referenced_table string"
    )
    measured = listed.join(_union(parts), "cand", "left") if parts else listed.withColumn(
        "n", F.lit(None).cast("long")).withColumn("found", F.lit(None).cast("long"))
    result = measured.select(
        "table_name",
        "column_name",
        "referenced_table",
        F.when(F.col("referenced_table").isNotNull() & (F.col("n") > 0), F.round(F.col("found") / F.col("n"), 4))
        .cast("double")
        .alias("contained_ratio"),
    )
    flagged = pk.where("is_primary_key").select("table_name", "column_name")
    return result.join(flagged, ["table_name", "column_name"], "left_anti")


def _edge_groups(tables: Mapping[str, DataFrame], edges: Sequence[Edge]) -> list[list[tuple[int, Edge]]]:
    """Edges grouped by key type, so each group unions its keys without casts."""
    groups: dict[str, list[tuple[int, Edge]]] = {}
    for i, e in enumerate(edges):
        if e.child in tables and e.parent in tables:
            key_type = tables[e.child].schema[e.column].dataType.simpleString()
            groups.setdefault(key_type, []).append((i, e))
    return list(groups.values())


def _edge_key_counts(tables: Mapping[str, DataFrame], group: list[tuple[int, Edge]]) -> DataFrame:
    """(edge, k, n, parent_hit): child rows per key value of every edge of a group,
    combined map-side before the shuffle, and whether the parent holds the key."""
    children = _union(
        [tables[e.child].select(F.lit(i).alias("edge"), _q(e.column).alias("k")) for i, e in group]
    )
    counts = children.groupBy("edge", "k").agg(F.count(F.lit(1)).alias("n"))
    parents = _union(
        [tables[e.parent].select(F.lit(i).alias("edge"), _q(e.parent_column).alias("k")) for i, e in group]
    ).where(F.col("k").isNotNull()).distinct().withColumn("parent_hit", F.lit(True))
    return counts.join(parents, ["edge", "k"], "left")


def _edge_list(spark, edges: Sequence[Edge]) -> DataFrame:
    return spark.createDataFrame(
        [(i, e.child, e.column, e.parent, e.parent_column) for i, e in enumerate(edges)],
        "edge int, child_table string, child_column string, parent_table string, parent_column string",
    )


def check_relationships(tables: Mapping[str, DataFrame], edges: Sequence[Edge]) -> DataFrame:
    """Child rows, null keys, orphan rows and orphan key values of every declared edge.

    All edges with the same key type are measured in one job: child keys are reduced
    to (edge, key, rows) pairs, matched against the distinct parent keys, and summed
    per edge, so a hot key is one row after the map-side combine.
    """
    spark = next(iter(tables.values())).sparkSession
    orphan = F.col("k").isNotNull() & F.col("parent_hit").isNull()
    per_edge = _union(
        [
            _edge_key_counts(tables, group).groupBy("edge").agg(
                F.sum("n").alias("child_rows"),
                F.sum(F.when(F.col("k").isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
                F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("orphan_rows"),
                F.sum(F.when(orphan, 1).otherwise(0)).alias("orphan_keys"),
            )
            for group in _edge_groups(tables, edges)
        ]
    )
    known = [i for group in _edge_groups(tables, edges) for i, _ in group]
    return (
        _edge_list(spark, edges)
        .where(F.col("edge").isin(known))
        .join(per_edge, "edge", "left")
        .select(
            "child_table", "child_column", "parent_table", "parent_column",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
              for c in ("child_rows", "null_keys", "orphan_rows", "orphan_keys")],
        )
    )


def fanout_stats(tables: Mapping[str, DataFrame], edges: Sequence[Edge]) -> DataFrame:
    """Children per parent for each edge: unrounded mean (childless parents count as
    0), maximum and number of childless parents.  Null and orphan keys count for no
    one.  Edges of one key type are measured in one job."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for group in _edge_groups(tables, edges):
        children = _union(
            [tables[e.child].select(F.lit(i).alias("edge"), _q(e.column).alias("k")) for i, e in group]
        ).where(F.col("k").isNotNull())
        counts = children.groupBy("edge", "k").agg(F.count(F.lit(1)).alias("n"))
        parents = _union(
            [tables[e.parent].select(F.lit(i).alias("edge"), _q(e.parent_column).alias("k")) for i, e in group]
        ).where(F.col("k").isNotNull()).distinct()
        parts.append(
            parents.join(counts, ["edge", "k"], "left").groupBy("edge").agg(
                F.count(F.lit(1)).alias("parents"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("matched"),
                F.coalesce(F.max("n"), F.lit(0)).alias("max_fanout"),
                F.sum(F.when(F.col("n").isNull(), 1).otherwise(0)).alias("childless_parents"),
            )
        )
    return (
        _edge_list(spark, edges)
        .join(_union(parts), "edge", "left")
        .select(
            "parent_table",
            "child_table",
            "child_column",
            F.when(F.col("parents") > 0, F.col("matched") / F.col("parents")).otherwise(F.lit(0.0)).alias("mean_fanout"),
            F.coalesce("max_fanout", F.lit(0)).cast("long").alias("max_fanout"),
            F.coalesce("childless_parents", F.lit(0)).cast("long").alias("childless_parents"),
        )
    )


def fanout_skew(tables: Mapping[str, DataFrame], edges: Sequence[Edge], accuracy: int = 10000) -> DataFrame:
    """How unevenly children spread over the parents that have any, per edge.

    A mean fan-out below the embedding threshold can hide a few parents whose
    embedded arrays grow without bound; this reports the median and 99th-percentile
    children per parent (approximate, rank error at most 1/``accuracy`` of the
    parents), the largest parent's count and its share of all matched children.
    Child keys are reduced to (key, count) before the shuffle and percentiles use a
    bounded sketch, so a hot parent or billions of parents cost no single task more
    than a sketch.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for group in _edge_groups(tables, edges):
        children = _union(
            [tables[e.child].select(F.lit(i).alias("edge"), _q(e.column).alias("k")) for i, e in group]
        ).where(F.col("k").isNotNull())
        counts = children.groupBy("edge", "k").agg(F.count(F.lit(1)).alias("n"))
        parents = _union(
            [tables[e.parent].select(F.lit(i).alias("edge"), _q(e.parent_column).alias("k")) for i, e in group]
        ).where(F.col("k").isNotNull()).distinct()
        parts.append(
            counts.join(parents, ["edge", "k"], "left_semi").groupBy("edge").agg(
                F.count(F.lit(1)).alias("parents_with_children"),
                F.sum("n").alias("matched_children"),
                F.percentile_approx("n", [0.5, 0.99], accuracy).alias("p"),
                F.max("n").alias("max_fanout"),
            )
        )
    return (
        _edge_list(spark, edges)
        .join(_union(parts), "edge", "left")
        .select(
            "parent_table",
            "child_table",
            "child_column",
            F.coalesce("parents_with_children", F.lit(0)).cast("long").alias("parents_with_children"),
            F.coalesce("matched_children", F.lit(0)).cast("long").alias("matched_children"),
            F.coalesce(F.col("p")[0], F.lit(0)).cast("long").alias("p50_fanout"),
            F.coalesce(F.col("p")[1], F.lit(0)).cast("long").alias("p99_fanout"),
            F.coalesce("max_fanout", F.lit(0)).cast("long").alias("max_fanout"),
            F.when(F.col("matched_children") > 0, F.round(F.col("max_fanout") / F.col("matched_children"), 4))
            .otherwise(F.lit(0.0))
            .alias("top_parent_share"),
        )
    )


def measure_fanout(tables: Mapping[str, DataFrame], edges: Sequence[Edge]) -> DataFrame:
    """Mean (4 dp) and maximum children per parent and childless parents per edge."""
    return fanout_stats(tables, edges).withColumn("mean_fanout", F.round("mean_fanout", 4))
