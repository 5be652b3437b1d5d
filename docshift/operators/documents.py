"""Building document collections from relational tables.

Four generic steps cover every collection: embed children into their parent, copy a
snapshot of a parent into a child, summarise children into a cached sub-document,
and unnest arrays back into rows.  Children are always aggregated by their parent
key *before* they meet the parent, so each nesting level costs one shuffle on the
child's foreign key and the join to the parent is co-partitioned.  Parents without
children keep an empty array, never null and never a placeholder element.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.functions.expressions import MONEY_SUM


def _empty_array_like(df: DataFrame, field: str) -> Column:
    return F.array().cast(df.schema[field].dataType)


def nest_children(
    parents: DataFrame,
    parent_key: str,
    children: DataFrame,
    foreign_key: str,
    field: str,
    element: list[Column],
) -> DataFrame:
    """Attach to every parent the array ``field`` of its children's ``element`` structs.

    The first element column is the sort key of the array.  Children whose foreign
    key is null or matches no parent appear nowhere.
    """
    grouped = (
        children.where(F.col(foreign_key).isNotNull())
        .groupBy(F.col(foreign_key).alias(parent_key))
        .agg(F.sort_array(F.collect_list(F.struct(*element))).alias(field))
    )
    joined = parents.join(grouped, parent_key, "left")
    return joined.withColumn(field, F.coalesce(F.col(field), _empty_array_like(grouped, field)))


def embed_order_items(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each order with its lines nested as ``items``, each line carrying the product's
    name as a snapshot (null when the product is unknown), sorted by item id."""
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    priced = lines.join(names, "product_id", "left")
    base = orders.select(
        F.col("id").alias("order_id"), "user_id", "status", "total_amount", "created_at"
    )
    return nest_children(
        base,
        "order_id",
        priced,
        "order_id",
        "items",
        [
            F.col("id").alias("item_id"),
            "product_id",
            "quantity",
            "unit_price",
            "subtotal",
            "product_name",
        ],
    ).select("order_id", "user_id", "status", "total_amount", "created_at", "items")


#: Fields of an order inside a user document; arrays are sorted by the first.
ORDER_FIELDS = ["order_id", "status", "total_amount", "created_at", "items"]


def user_documents(
    users: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """One document per user: its orders nested as ``orders``, each with ``items``.

    Orders whose user is null or unknown and lines of unknown orders are not
    embedded (``reconcile_counts`` names them).
    """
    nested_orders = embed_order_items(orders, lines, products)
    base = users.select(
        F.col("id").alias("user_id"), "name", "email", "country", "age", "created_at"
    )
    return nest_children(
        base,
        "user_id",
        nested_orders,
        "user_id",
        "orders",
        ORDER_FIELDS,
    )


@dataclass(frozen=True)
class SplitDocuments:
    """Documents whose long array ``field`` is kept apart from their other fields.

    ``documents`` has one row per document without the array, ``pieces`` any number of
    rows per ``key``, each with a part of it.  Whatever adds up over an array's elements
    can be measured on the pieces, so no task ever holds a very long array.
    """

    documents: DataFrame
    pieces: DataFrame
    key: str
    field: str


def holder(collection: DataFrame | SplitDocuments, path: str) -> DataFrame:
    """The frame in which the field at a dotted path of the collection lies."""
    if isinstance(collection, SplitDocuments):
        return collection.pieces if path.split(".")[0] == collection.field else collection.documents
    return collection


def split_user_orders(
    users: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame, span: int = 1000
) -> SplitDocuments:
    """User documents with their ``orders`` in pieces, one per user and range of ``span``
    order ids, so that no array grows past ``span`` orders however many a user has.

    Users without orders have no piece.
    """
    base = users.select(F.col("id").alias("user_id"), "name", "email", "country", "age", "created_at")
    nested = embed_order_items(orders.join(base, "user_id", "left_semi"), lines, products)
    first_id = F.col("order_id") - F.pmod("order_id", F.lit(span))
    pieces = nested.groupBy("user_id", first_id.alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct(*ORDER_FIELDS))).alias("orders")
    )
    return SplitDocuments(base, pieces.select("user_id", "orders"), "user_id", "orders")


def summarize_user_documents(user_docs: DataFrame) -> DataFrame:
    """Order count, item count and spend per user, read from the nested arrays alone."""
    zero = F.lit(0).cast(MONEY_SUM)
    subtotals = F.flatten(F.transform("orders", lambda o: o["items"]["subtotal"]))
    spend = F.aggregate(
        subtotals, zero, lambda acc, x: (acc + F.coalesce(x.cast(MONEY_SUM), zero)).cast(MONEY_SUM)
    )
    return user_docs.select(
        "user_id",
        F.size("orders").cast("long").alias("order_count"),
        F.aggregate("orders", F.lit(0).cast("long"), lambda acc, o: acc + F.size(o["items"]))
        .cast("long")
        .alias("item_count"),
        F.round(spend, 2).cast("double").alias("spend"),
    )


def product_documents(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each product with a cached ``review_summary``: mean of non-null ratings, review
    count (0 when none) and newest review date.  Never a null struct."""
    summary = (
        reviews.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.avg("rating").alias("avg_rating"),
            F.count(F.lit(1)).alias("total_reviews"),
            F.max("created_at").alias("last_updated"),
        )
    )
    base = products.select(
        F.col("id").alias("product_id"), "name", "category", "price", "stock", "created_at"
    )
    return base.join(summary, "product_id", "left").select(
        "product_id",
        "name",
        "category",
        "price",
        "stock",
        "created_at",
        F.struct(
            F.col("avg_rating").cast("double").alias("avg_rating"),
            F.coalesce(F.col("total_reviews"), F.lit(0).cast("long")).alias("total_reviews"),
            F.col("last_updated").alias("last_updated"),
        ).alias("review_summary"),
    )


def review_documents(reviews: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Each review with ``product_snapshot{name, category}`` and ``user_snapshot{name}``
    copied from its product and author; null where no parent matches."""
    product_snap = products.select(
        F.col("id").alias("product_id"),
        F.struct("name", "category").alias("product_snapshot"),
    )
    user_snap = users.select(F.col("id").alias("user_id"), F.struct("name").alias("user_snapshot"))
    return (
        reviews.withColumnRenamed("id", "review_id")
        .join(product_snap, "product_id", "left")
        .join(user_snap, "user_id", "left")
        .select(
            "review_id",
            "user_id",
            "product_id",
            "rating",
            "review_text",
            "created_at",
            "product_snapshot",
            "user_snapshot",
        )
    )


METADATA_TYPE = "map<string,string>"

#: A number outside quotes, after whatever stands before it.
_NUMBER = r'\G((?:[^"\-0-9]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'


def metadata_map(text: Column) -> Column:
    """Top-level keys of a JSON object, with numbers as they were written; null for
    anything but one valid object."""

    def parse(json: Column) -> Column:
        whole = F.from_json(F.concat(F.lit("["), json, F.lit("]")), f"array<{METADATA_TYPE}>", {"allowSingleQuotes": "false"})
        # An expression used twice would parse twice; a lambda's variable is worked out once.
        single = F.filter(F.array(whole), lambda found: F.size(found) == 1)
        return F.get(F.transform(single, lambda found: found[0]), F.lit(0))

    quoted = parse(F.regexp_replace(text, _NUMBER, '$1"$2"'))
    exact = F.map_zip_with(
        parse(text), quoted, lambda _, own, number: F.when(own.startswith("{") | own.startswith("["), own).otherwise(number)
    )
    return F.when(text.rlike(r":\s*-?[0-9]"), exact).otherwise(parse(text))


def event_documents(events: DataFrame) -> DataFrame:
    """Events as time-series documents: ``id`` becomes ``event_id`` and the metadata
    JSON text becomes a map of its top-level keys (null when not a JSON object)."""
    return events.select(
        F.col("id").alias("event_id"),
        "user_id",
        "event_type",
        "product_id",
        "session_id",
        "timestamp",
        metadata_map(F.col("metadata")).alias("metadata"),
    )


def flatten_order_items(user_docs: DataFrame) -> DataFrame:
    """The flat order-item collection, read back out of ``orders[].items[]`` of whole
    documents or of their pieces."""
    return (
        user_docs.select(F.explode("orders").alias("o"))
        .select(F.col("o.order_id").alias("order_id"), F.explode("o.items").alias("i"))
        .select(
            F.col("i.item_id").alias("item_id"),
            "order_id",
            F.col("i.product_id").alias("product_id"),
            F.col("i.quantity").alias("quantity"),
            F.col("i.unit_price").alias("unit_price"),
            F.col("i.subtotal").alias("subtotal"),
        )
    )


def split_overflow(parents: DataFrame, children: DataFrame, foreign_key: str, limit: int = 100,
                   parent_key: str = "id", key_name: str = "user_id") -> DataFrame:
    """Per parent, its child count and whether children are embedded (count <= limit)
    or kept as references.  Counts come from a map-side combined aggregate, so no
    parent's children are ever collected to decide."""
    counts = (
        children.where(F.col(foreign_key).isNotNull())
        .groupBy(F.col(foreign_key).alias(key_name))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    return (
        parents.select(F.col(parent_key).alias(key_name))
        .join(counts, key_name, "left")
        .select(
            key_name,
            F.coalesce("order_count", F.lit(0).cast("long")).alias("order_count"),
            F.when(F.coalesce("order_count", F.lit(0)) <= limit, F.lit("embed"))
            .otherwise(F.lit("reference"))
            .alias("mode"),
        )
    )


def split_user_documents(
    users: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame, limit: int = 100
) -> tuple[DataFrame, DataFrame]:
    """User documents that embed orders only for users with at most ``limit`` orders.

    Returns ``(documents, referenced_orders)``: heavy users get an empty ``orders``
    array and their orders go to a separate collection keyed by ``user_id``.  The heavy
    keys are found by count first, so no oversized array is ever built.
    """
    decision = split_overflow(users, orders, "user_id", limit)
    heavy = decision.where(F.col("mode") == "reference").select("user_id")
    light_orders = orders.join(heavy, "user_id", "left_anti")
    heavy_orders = embed_order_items(orders.join(heavy, "user_id", "left_semi"), lines, products)
    return user_documents(users, light_orders, lines, products), heavy_orders


def ntz_literal(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def expire_events(
    events: DataFrame,
    as_of: dt.datetime,
    ttl_seconds: int = 7_776_000,
    time_col: str = "timestamp",
    day_col: str | None = None,
) -> DataFrame:
    """Drop events older than the time-to-live as of ``as_of``; an event exactly at
    the cut and events without a time stay.  With ``day_col`` (a day-partitioned
    layout) the cut also prunes whole partitions."""
    cut = as_of - dt.timedelta(seconds=ttl_seconds)
    keep = F.col(time_col).isNull() | (F.col(time_col) >= ntz_literal(cut))
    if day_col is not None:
        keep = keep & (F.col(day_col).isNull() | (F.col(day_col) >= F.lit(cut.date())))
    return events.where(keep)


def document_json(df: DataFrame) -> Column:
    """Compact JSON text of each whole document, null fields left out."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))


def with_extended_json_dates(df: DataFrame) -> DataFrame:
    """Replace every date field, at any depth, by {"$date": {"$numberLong": ms}}."""
    from docshift.functions.expressions import mongo_date

    def convert(c: Column, data_type: T.DataType) -> Column:
        if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            return mongo_date(c, data_type)
        if isinstance(data_type, T.StructType):
            if not _has_date(data_type):
                return c
            return F.when(
                c.isNotNull(),
                F.struct(*[convert(c[f.name], f.dataType).alias(f.name) for f in data_type.fields]),
            )
        if isinstance(data_type, T.ArrayType) and _has_date(data_type.elementType):
            return F.transform(c, lambda x: convert(x, data_type.elementType))
        return c

    return df.select(
        *[convert(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields]
    )


def _has_date(data_type: T.DataType) -> bool:
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return True
    if isinstance(data_type, T.StructType):
        return any(_has_date(f.dataType) for f in data_type.fields)
    if isinstance(data_type, T.ArrayType):
        return _has_date(data_type.elementType)
    return False
