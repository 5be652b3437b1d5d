"""Conforming the raw marketplace export into the canonical shop tables.

Raw keys are 32-character text; conformed tables get dense surrogate ids 1..N in a
fixed key order, assigned without a single-task global sort: rows are range
partitioned on the order keys, numbered within each partition, and shifted by the
running total of the partition sizes (one row per partition, so the offsets table
has a proven size bound and is broadcast).  Columns the source lacks are filled
with a repeatable hash draw of the row's key, so reruns write the same tables.
Lookups of conformed ids are joins, never collected dictionaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.functions.expressions import (
    hash_draw,
    parse_date_text,
    parse_timestamp_text,
    title_case_letter_runs,
    with_single_row,
)
from docshift.session import materialize

# Seed of the repeatable draws that fill columns the export does not carry.
FILL_SEED = 42

_PARTITION_BITS = 33


def number_rows(df: DataFrame, order_by: Sequence[Column | str], id_col: str = "id",
                partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..N following ``order_by`` (ascending, nulls first).

    The range-partitioned, locally sorted rows are checkpointed once so that the
    partition sizes and the per-row positions come from the same data, even if an
    executor is lost in between.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = materialize(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_pos"), _PARTITION_BITS)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running total over at most `parts` rows.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    local = F.col("_pos").bitwiseAND(F.lit((1 << _PARTITION_BITS) - 1))
    return (
        ranged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(id_col, (F.col("_offset") + local + F.lit(1)).cast("long"))
        .drop("_pos", "_part", "_offset")
    )


def assign_surrogate_keys(df: DataFrame, order_by: Sequence[str], natural_key: str,
                          id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Number every row 1..N by ``order_by`` and map each natural key to the largest
    id among its rows (a repeated natural key maps to its last id).

    Returns ``(numbered_rows, key_map)``.
    """
    numbered = number_rows(df, order_by, id_col)
    key_map = numbered.groupBy(natural_key).agg(F.max(id_col).alias(id_col))
    return numbered, key_map


def _fill_date(field: str, key: Column, days: int) -> Column:
    return F.date_add(F.lit("2021-01-01").cast("date"), hash_draw(FILL_SEED, field, [key], 0, days).cast("int"))


def conform_users(customers: DataFrame) -> DataFrame:
    """Canonical users: ids by customer_id, 'User_' + 8 characters of the person key,
    'user<id>@example.com', the state as country ('BR' when missing), a drawn
    creation date 2021-01-01..2022-12-30 and no age."""
    numbered = number_rows(customers, ["customer_id"])
    return numbered.select(
        "id",
        "customer_id",
        F.concat(F.lit("User_"), F.substring("customer_unique_id", 1, 8)).alias("name"),
        F.concat(F.lit("user"), F.col("id").cast("string"), F.lit("@example.com")).alias("email"),
        F.coalesce("customer_state", F.lit("BR")).alias("country"),
        _fill_date("user_created", F.col("customer_id"), 728).alias("created_at"),
        F.lit(None).cast("int").alias("age"),
    )


def conform_products(products: DataFrame) -> DataFrame:
    """Canonical products: ids by product_id, 'Product_' + 8 characters of the key, a
    readable category, and drawn price, stock and creation date."""
    numbered = number_rows(products, ["product_id"])
    key = F.col("product_id")
    readable = title_case_letter_runs(
        F.translate(F.coalesce("product_category_name", F.lit("general")), "_", " ")
    )
    return numbered.select(
        "id",
        "product_id",
        F.concat(F.lit("Product_"), F.substring("product_id", 1, 8)).alias("name"),
        readable.alias("category"),
        (hash_draw(FILL_SEED, "product_price", [key], 500, 50000) / 100.0).alias("price"),
        hash_draw(FILL_SEED, "product_stock", [key], 0, 499).cast("int").alias("stock"),
        _fill_date("product_created", key, 728).alias("created_at"),
    )


def conform_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Canonical orders: ids by order_id, linked to the conformed user of the same
    customer (a repeatable draw over 1..users when none matches), 'delivered' when
    the status is missing, the purchase date when the text names a real date and
    time, else 2022-01-01, and a drawn total 20.00..800.00."""
    numbered = number_rows(orders, ["order_id"])
    user_ids = users.select("customer_id", F.col("id").alias("_user"))
    population = users.agg(F.count(F.lit(1)).alias("_users"))
    drawn_user = (
        F.pmod(F.xxhash64(F.lit(FILL_SEED), F.lit("order_user"), F.col("order_id")), F.col("_users")) + 1
    )
    parsed = F.to_date(parse_timestamp_text("order_purchase_timestamp"))
    return (
        with_single_row(numbered.join(user_ids, "customer_id", "left"), population)
        .select(
            "id",
            "order_id",
            F.coalesce(F.col("_user"), drawn_user).cast("long").alias("user_id"),
            F.coalesce("order_status", F.lit("delivered")).alias("status"),
            (hash_draw(FILL_SEED, "order_total", [F.col("order_id")], 2000, 80000) / 100.0).alias("total_amount"),
            F.coalesce(parsed, F.lit("2022-01-01").cast("date")).alias("created_at"),
        )
    )


def match_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw items into those whose order and product were conformed (with both
    conformed ids attached) and the rejected rest, each with the missing key named."""
    o = orders.select(F.col("order_id"), F.col("id").alias("_order"))
    p = products.select(F.col("product_id"), F.col("id").alias("_product"))
    tagged = items.join(o, "order_id", "left").join(p, "product_id", "left")
    kept = tagged.where(F.col("_order").isNotNull() & F.col("_product").isNotNull())
    rejected = tagged.where(F.col("_order").isNull() | F.col("_product").isNull()).select(
        *items.columns,
        F.when(F.col("_order").isNull() & F.col("_product").isNull(), F.lit("unknown order_id and product_id"))
        .when(F.col("_order").isNull(), F.lit("unknown order_id"))
        .otherwise(F.lit("unknown product_id"))
        .alias("reason"),
    )
    return kept, rejected


def conform_order_items(items: DataFrame, orders: DataFrame, products: DataFrame,
                        keep_raw_keys: bool = False) -> tuple[DataFrame, DataFrame]:
    """Canonical order lines: items of conformed orders and products only, numbered by
    (order id, item number, product id), priced at the export's price (50.00 when
    missing) with a drawn quantity 1..3.  Returns ``(lines, rejected_items)``."""
    kept, rejected = match_order_items(items, orders, products)
    numbered = number_rows(kept, ["_order", "order_item_id", "_product"])
    unit_price = F.round(F.coalesce("price", F.lit(50.0)), 2)
    quantity = hash_draw(
        FILL_SEED, "item_quantity", [F.col("order_id"), F.col("order_item_id"), F.col("product_id")], 1, 3
    ).cast("int")
    subtotal = F.round(unit_price.cast("decimal(20,2)") * quantity, 2).cast("double")
    columns = [
        "id",
        F.col("_order").alias("order_id"),
        F.col("_product").alias("product_id"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        subtotal.alias("subtotal"),
    ]
    if keep_raw_keys:
        columns += [F.col("order_id").alias("raw_order_id"), F.col("order_item_id").alias("raw_item_number")]
    return numbered.select(*columns), rejected


def conform_reviews(reviews: DataFrame, orders: DataFrame, lines_with_raw_keys: DataFrame,
                    users: DataFrame, products: DataFrame, keep_raw_keys: bool = False) -> DataFrame:
    """Canonical reviews linked through their order: the order's user and the product
    of its lowest-numbered kept item (repeatable draws when either is missing), the
    score truncated and clamped to 1..5 (3 when missing), the comment ('No comment'
    when missing) cut to 200 characters, and the review date when the text starts
    with a real date followed by a time, else 2022-06-01."""
    numbered = number_rows(
        reviews,
        [F.asc_nulls_first(c) for c in ("review_id", "order_id", "review_creation_date", "review_comment_message")],
    )
    order_users = orders.select(F.col("order_id"), F.col("user_id").alias("_user"))
    first_items = lines_with_raw_keys.groupBy(F.col("raw_order_id").alias("order_id")).agg(
        F.min_by("product_id", F.struct("raw_item_number", "product_id")).alias("_product")
    )
    sizes = with_single_row(
        users.agg(F.count(F.lit(1)).alias("_users")), products.agg(F.count(F.lit(1)).alias("_products"))
    )

    def draw(field: str, population: str) -> Column:
        h = F.xxhash64(F.lit(FILL_SEED), F.lit(field), F.col("review_id"), F.col("order_id"))
        return F.pmod(h, F.col(population)) + 1

    score = F.coalesce(F.col("review_score"), F.lit(3.0)).cast("int")
    text = F.col("review_creation_date")
    dated = text.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}") & parse_date_text(F.substring(text, 1, 10)).isNotNull()
    # A review id may stand on several orders, so only the whole row names a review.
    raw_key = [F.sha2(F.to_json(F.struct(*reviews.columns)), 256).alias("raw_review")] if keep_raw_keys else []
    return (
        with_single_row(numbered.join(order_users, "order_id", "left").join(first_items, "order_id", "left"), sizes)
        .select(
            *raw_key,
            "id",
            F.coalesce(F.col("_user"), draw("review_user", "_users")).cast("long").alias("user_id"),
            F.coalesce(F.col("_product"), draw("review_product", "_products")).cast("long").alias("product_id"),
            F.greatest(F.lit(1), F.least(F.lit(5), score)).cast("int").alias("rating"),
            F.substring(F.coalesce("review_comment_message", F.lit("No comment")), 1, 200).alias("review_text"),
            F.when(dated, parse_date_text(F.substring(text, 1, 10)))
            .otherwise(F.lit("2022-06-01").cast("date"))
            .alias("created_at"),
        )
    )


def price_order_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of known products priced from the catalog: unit price is the product's
    price (null when null or NaN), subtotal the exact decimal price x quantity at 2 dp."""
    price = products.select(
        F.col("id").alias("product_id"),
        F.when(~F.isnan("price"), F.col("price")).alias("_price"),
    )
    subtotal = F.round(F.col("_price").cast("decimal(38,10)") * F.col("quantity"), 2).cast("double")
    return lines.join(price, "product_id", "inner").select(
        "id", "order_id", "product_id", "quantity",
        F.col("_price").alias("unit_price"),
        subtotal.alias("subtotal"),
    )


def backfill_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose total is the exact decimal sum of their lines' subtotals (2 dp),
    null without lines or non-null subtotals.  Lines are summed per order before the
    join, so the result does not depend on partitioning."""
    totals = lines.groupBy("order_id").agg(
        F.round(F.sum(F.col("subtotal").cast("decimal(38,10)")), 2).cast("double").alias("_total")
    )
    return orders.join(totals.withColumnRenamed("order_id", "id"), "id", "left").select(
        *[F.col("_total").alias("total_amount") if c == "total_amount" else F.col(c) for c in orders.columns]
    )


# Event types of the stand-in clickstream: the shop's six plus wishlist.
MARKET_EVENT_TYPES = ("page_view", "add_to_cart", "purchase", "search", "login", "logout", "wishlist")
# Types that name a product page; the rest land on the home page.
MARKET_PRODUCT_EVENTS = ("page_view", "add_to_cart", "purchase")


def synthesize_events(users: DataFrame, products: DataFrame, n: int, seed: int = FILL_SEED) -> DataFrame:
    """Clickstream stand-ins for an export that has none: events 1..n in the shop's
    event layout, each by a conformed user and, on product pages, about a conformed
    product (both drawn uniformly over their dense ids, so every key exists), one of
    seven types, a session label sess_1000..sess_9999, a time 2022-01-01 plus
    0..600 days plus 0..86400 seconds, and the visited page as JSON metadata
    ({"page": "/product/<id>"} or {"page": "/home"}).

    Every value is a hash draw of (seed, field, event id), so reruns and any
    partitioning give the same rows; rows start from ``spark.range``.
    """
    spark = users.sparkSession
    key = F.col("id")
    sizes = with_single_row(
        users.agg(F.count(F.lit(1)).alias("_users")), products.agg(F.count(F.lit(1)).alias("_products"))
    )

    def draw(field: str, population: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), key), F.col(population)) + 1

    event_type = F.element_at(
        F.array(*[F.lit(t) for t in MARKET_EVENT_TYPES]),
        hash_draw(seed, "market_event_type", [key], 1, len(MARKET_EVENT_TYPES)).cast("int"),
    )
    on_product = event_type.isin(list(MARKET_PRODUCT_EVENTS))
    seconds = (hash_draw(seed, "market_event_day", [key], 0, 600) * 86400
               + hash_draw(seed, "market_event_second", [key], 0, 86400))
    events = with_single_row(spark.range(1, n + 1), sizes).select(
        "id",
        draw("market_event_user", "_users").cast("long").alias("user_id"),
        event_type.alias("event_type"),
        F.when(on_product, draw("market_event_product", "_products")).cast("long").alias("product_id"),
        F.concat(F.lit("sess_"), hash_draw(seed, "market_session", [key], 1000, 9999).cast("string")).alias("session_id"),
        F.timestamp_add("SECOND", seconds, F.lit("2022-01-01 00:00:00").cast("timestamp_ntz")).alias("timestamp"),
    )
    page = F.when(F.col("product_id").isNotNull(), F.concat(F.lit("/product/"), F.col("product_id").cast("string")))
    return events.withColumn(
        "metadata", F.to_json(F.struct(F.coalesce(page, F.lit("/home")).alias("page")))
    )
