"""Generating referentially valid shop tables of any size.

Every value is a hash draw of (seed, field, row key), never ``rand()``, so the same
seed gives the same rows at any partition count or cluster size, and a different
seed gives different rows.  Rows start from ``spark.range`` and never pass through
the driver; foreign keys are drawn inside the parent's id range, so no join is
needed to keep them valid.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.functions.expressions import hash_draw, with_single_row

# Name parts of generated users and products, countries, categories, statuses,
# event types and review texts.
FIRST_NAMES = ("Alice", "Bruno", "Chen", "Daria", "Emil", "Fatima", "Goran", "Hana", "Ivan", "Julia",
               "Kenji", "Lena", "Marco", "Nadia", "Omar", "Priya", "Quinn", "Rosa", "Sven", "Tara")
LAST_NAMES = ("Adams", "Brown", "Costa", "Dubois", "Eriksen", "Fischer", "Garcia", "Hansen", "Ito", "Jensen",
              "Kowalski", "Lopez", "Meyer", "Novak", "Olsen", "Petrov", "Rossi", "Sato", "Tanaka", "Weber")
COUNTRIES = ("US", "UK", "FR", "DE", "IN", "CA", "AU")
ADJECTIVES = ("Classic", "Bright", "Rugged", "Nimble", "Everyday", "Compact", "Deluxe", "Smart")
NOUNS = ("Kettle", "Speaker", "Blender", "Racket", "Notebook", "Lamp", "Backpack", "Serum", "Jacket", "Mug")
CATEGORIES = ("Electronics", "Clothing", "Books", "Home", "Sports", "Beauty")
ORDER_STATUSES = ("pending", "shipped", "delivered", "cancelled")
EVENT_TYPES = ("page_view", "add_to_cart", "purchase", "search", "login", "logout")
PRODUCT_EVENTS = ("page_view", "add_to_cart", "purchase")
REVIEW_TEXTS = (
    "My sister borrowed it and never gave it back.",
    "Came in a dented box, inside all was well.",
    "Three weeks of daily use and no scratch yet.",
    "The colour looks paler by daylight.",
    "Louder than I hoped.",
    "I bought a second one for the cabin.",
    "The manual is missing a page.",
    "Heavier than it looks, yet easy to clean.",
)


def _pick(values: tuple[str, ...], seed: int, field: str, key: Column) -> Column:
    index = hash_draw(seed, field, [key], 1, len(values)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def _days_after(start: str, seed: int, field: str, key: Column, days: int) -> Column:
    return F.date_add(F.lit(start).cast("date"), hash_draw(seed, field, [key], 0, days).cast("int"))


def _ids(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, n + 1)


def conform_to(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    """Select and cast to a target table's columns, in its order and with its types."""
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def generate_users(spark: SparkSession, n: int, seed: int, schema: T.StructType | None = None) -> DataFrame:
    """Users 1..n: first and last name from fixed lists, a unique lower-case email
    'first.last<id>@example.com', one of seven countries, age 18..65, created
    2021-01-01 plus 0..900 days."""
    key = F.col("id")
    first = _pick(FIRST_NAMES, seed, "first_name", key)
    last = _pick(LAST_NAMES, seed, "last_name", key)
    df = _ids(spark, n).select(
        "id",
        F.concat_ws(" ", first, last).alias("name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), key.cast("string"), F.lit("@example.com")).alias("email"),
        _pick(COUNTRIES, seed, "country", key).alias("country"),
        _days_after("2021-01-01", seed, "user_created", key, 900).alias("created_at"),
        hash_draw(seed, "age", [key], 18, 65).cast("int").alias("age"),
    )
    return conform_to(df, schema)


def generate_products(spark: SparkSession, n: int, seed: int, schema: T.StructType | None = None) -> DataFrame:
    """Products 1..n: 'Adjective Noun <id>', one of six categories, price 5.00..500.00,
    stock 0..500, created 2021-01-01 plus 0..900 days."""
    key = F.col("id")
    df = _ids(spark, n).select(
        "id",
        F.concat_ws(" ", _pick(ADJECTIVES, seed, "adjective", key), _pick(NOUNS, seed, "noun", key),
                    key.cast("string")).alias("name"),
        _pick(CATEGORIES, seed, "category", key).alias("category"),
        (hash_draw(seed, "price", [key], 500, 50000) / 100.0).alias("price"),
        hash_draw(seed, "stock", [key], 0, 500).cast("int").alias("stock"),
        _days_after("2021-01-01", seed, "product_created", key, 900).alias("created_at"),
    )
    return conform_to(df, schema)


def skewed_parent(seed: int, field: str, key: Column, parents: int, largest_share: float) -> Column:
    """A parent 1..parents of which the first gets about ``largest_share`` of all rows.

    The share of the first k parents is (k / parents) ** a, with ``a`` set so that it is
    ``largest_share`` for k = 1; a uniform draw is taken back through that curve.
    """
    if not 1 / parents <= largest_share < 1:
        raise ValueError(f"largest_share must lie between 1/{parents} and 1, not {largest_share}")
    power = math.log(largest_share) / -math.log(parents)
    draw = hash_draw(seed, field, [key], 1, 1 << 53) / float(1 << 53)
    return F.greatest(F.ceil(F.pow(draw, F.lit(1 / power)) * parents), F.lit(1)).cast("long")


def generate_orders_base(
    spark: SparkSession, n: int, users: int, seed: int, largest_share: float | None = None
) -> DataFrame:
    """Orders 1..n without totals: a user 1..users, one of four statuses, created
    2022-01-01 plus 0..730 days.

    Users are drawn uniformly, or so that user 1 has about ``largest_share`` of all orders
    and the others ever fewer, to try jobs out on skewed keys.
    """
    key = F.col("id")
    user = hash_draw(seed, "order_user", [key], 1, users)
    if largest_share is not None and users > 1:
        user = skewed_parent(seed, "order_user", key, users, largest_share)
    return _ids(spark, n).select(
        "id",
        user.alias("user_id"),
        _pick(ORDER_STATUSES, seed, "status", key).alias("status"),
        _days_after("2022-01-01", seed, "order_created", key, 730).alias("created_at"),
    )


# Orders per block when numbering generated lines: the running totals of line counts
# are kept per block, one row per block.
LINE_BLOCK = 1 << 16


def generate_order_items(orders: DataFrame, products: DataFrame, seed: int,
                         schema: T.StructType | None = None) -> DataFrame:
    """1..5 distinct products per order (never more than the catalog), quantity 1..4,
    priced from the catalog, with ids 1..N consecutive and grouped by order id.

    The i-th product of an order is 1 + (start + i * stride) mod P with stride at
    most P div 5, so the up to five products of an order are distinct.  Ids come from
    running totals of the per-order line counts: per block of orders, then within
    the block, so no step sorts all orders in one task.
    """
    catalog = products.agg(F.count(F.lit(1)).alias("_p"))
    key = F.col("order_id")
    per_order = (
        with_single_row(orders.select(F.col("id").alias("order_id")), catalog)
        .select(
            "order_id",
            "_p",
            F.least(hash_draw(seed, "line_count", [key], 1, 5), F.col("_p")).alias("_k"),
            F.pmod(F.xxhash64(F.lit(seed), F.lit("line_start"), key), F.col("_p")).alias("_start"),
            (F.pmod(F.xxhash64(F.lit(seed), F.lit("line_stride"), key),
                    F.greatest(F.floor(F.col("_p") / 5), F.lit(1))) + 1).alias("_stride"),
            F.floor((key - 1) / F.lit(LINE_BLOCK)).alias("_block"),
        )
    )
    block_totals = per_order.groupBy("_block").agg(F.sum("_k").alias("_block_lines"))
    # One row per block of orders: a running total over a table of n / LINE_BLOCK rows.
    block_offsets = block_totals.select(
        "_block", (F.sum("_block_lines").over(Window.orderBy("_block")) - F.col("_block_lines")).alias("_block_offset")
    )
    within = Window.partitionBy("_block").orderBy("order_id")
    first_id = (
        per_order.join(block_offsets, "_block")
        .withColumn("_first", F.col("_block_offset") + F.sum("_k").over(within) - F.col("_k") + 1)
    )
    lines = first_id.select(
        "order_id",
        "_p",
        "_start",
        "_stride",
        "_first",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_k") - 1)).alias("_i"),
    ).select(
        (F.col("_first") + F.col("_i")).alias("id"),
        "order_id",
        (F.pmod(F.col("_start") + F.col("_i") * F.col("_stride"), F.col("_p")) + 1).alias("product_id"),
        hash_draw(seed, "quantity", [F.col("order_id"), F.col("_i")], 1, 4).cast("int").alias("quantity"),
    )
    prices = products.select(F.col("id").alias("product_id"), F.col("price").alias("unit_price"))
    df = lines.join(prices, "product_id").select(
        "id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        F.round(F.col("unit_price").cast("decimal(20,2)") * F.col("quantity"), 2).cast("double").alias("subtotal"),
    )
    return conform_to(df, schema)


def generate_orders(orders_base: DataFrame, items: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Orders with totals backfilled from their generated items (2 dp)."""
    totals = items.groupBy(F.col("order_id").alias("id")).agg(
        F.round(F.sum(F.col("subtotal").cast("decimal(38,2)")), 2).cast("double").alias("total_amount")
    )
    df = orders_base.join(totals, "id", "left").select("id", "user_id", "status", "total_amount", "created_at")
    return conform_to(df, schema)


def generate_reviews(spark: SparkSession, n: int, users: int, products: int, seed: int,
                     schema: T.StructType | None = None) -> DataFrame:
    """Reviews 1..n by a uniform user and product, rating 1..5, one of eight texts,
    created 2022-01-01 plus 0..730 days."""
    key = F.col("id")
    df = _ids(spark, n).select(
        "id",
        hash_draw(seed, "review_user", [key], 1, users).alias("user_id"),
        hash_draw(seed, "review_product", [key], 1, products).alias("product_id"),
        hash_draw(seed, "rating", [key], 1, 5).cast("int").alias("rating"),
        _pick(REVIEW_TEXTS, seed, "review_text", key).alias("review_text"),
        _days_after("2022-01-01", seed, "review_created", key, 730).alias("created_at"),
    )
    return conform_to(df, schema)


def generate_events(spark: SparkSession, n: int, users: int, products: int, seed: int,
                    schema: T.StructType | None = None) -> DataFrame:
    """Events 1..n: a uniform user, one of six types, a product only on page views,
    cart additions and purchases, a session label sess_1000..sess_9999, a time
    2022-01-01 plus 0..730 days plus 0..86400 seconds, and a private IP as JSON."""
    key = F.col("id")
    event_type = _pick(EVENT_TYPES, seed, "event_type", key)
    seconds = hash_draw(seed, "event_day", [key], 0, 730) * 86400 + hash_draw(seed, "event_second", [key], 0, 86400)
    ip = F.concat_ws(
        ".",
        F.lit("10"),
        *[hash_draw(seed, f"ip_{i}", [key], 0, 255).cast("string") for i in range(3)],
    )
    df = _ids(spark, n).select(
        "id",
        hash_draw(seed, "event_user", [key], 1, users).alias("user_id"),
        event_type.alias("event_type"),
        F.when(event_type.isin(list(PRODUCT_EVENTS)), hash_draw(seed, "event_product", [key], 1, products))
        .alias("product_id"),
        F.concat(F.lit("sess_"), hash_draw(seed, "session", [key], 1000, 9999).cast("string")).alias("session_id"),
        F.timestamp_add("SECOND", seconds, F.lit("2022-01-01 00:00:00").cast("timestamp_ntz")).alias("timestamp"),
        F.to_json(F.struct(ip.alias("ip"))).alias("metadata"),
    )
    return conform_to(df, schema)
