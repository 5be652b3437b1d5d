"""The shop workload: lookups, one-to-many fetches, joins, aggregates, top-k per
user, queries against the nested documents, and batch mutations.

Batches of keys are small parameters and become ``isin`` filters that reach the
Parquet scan; a batch held in a DataFrame becomes a ``left_semi`` join instead.
Joins name the smaller side nowhere: the planner and adaptive execution pick
broadcast or sort-merge from measured sizes and split skewed keys at run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.functions.expressions import money_sum


def _keys(values: Iterable) -> list:
    return sorted(set(values), key=lambda v: (v is None, v))


def lookup_by_key(df: DataFrame, key: str, values: Iterable | DataFrame) -> DataFrame:
    """Rows whose ``key`` is in a batch of values, each row once however often its key
    is listed.  A DataFrame batch (one column named ``key``) is semi-joined."""
    if isinstance(values, DataFrame):
        batch = values.select(F.col(values.columns[0]).alias(key))
        return df.join(batch, key, "left_semi").select(*df.columns)
    return df.where(F.col(key).isin(_keys(values)))


def children_of(df: DataFrame, foreign_key: str, parents: Iterable | DataFrame) -> DataFrame:
    """Child rows of a batch of parents; a null foreign key never matches."""
    return lookup_by_key(df, foreign_key, parents)


def filter_by_attributes(df: DataFrame, **equals) -> DataFrame:
    """Rows where every named column equals its value exactly (AND of equalities)."""
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)


def products_in_price_range(products: DataFrame, low: float, high: float) -> DataFrame:
    """Products priced from ``low`` to ``high``, both ends included; null and NaN never match."""
    price = F.col("price")
    return products.where(~F.isnan(price) & (price >= F.lit(low)) & (price <= F.lit(high)))


def orders_with_items(orders: DataFrame, lines: DataFrame, user_ids: Iterable) -> DataFrame:
    """A batch of users' orders inner-joined to their lines."""
    o = children_of(orders, "user_id", user_ids).select(
        F.col("id").alias("order_id"), "user_id", "status", "created_at"
    )
    li = lines.select(
        F.col("id").alias("item_id"), "order_id", "product_id", "quantity", "unit_price", "subtotal"
    )
    return o.join(li, "order_id", "inner").select(
        "order_id", "user_id", "status", "created_at", "item_id", "product_id", "quantity",
        "unit_price", "subtotal",
    )


def items_with_products(lines: DataFrame, products: DataFrame, order_ids: Iterable) -> DataFrame:
    """A batch of orders' lines inner-joined to their products."""
    li = children_of(lines, "order_id", order_ids).select(
        F.col("id").alias("item_id"), "order_id", "product_id", "quantity", "unit_price", "subtotal"
    )
    p = products.select(F.col("id").alias("product_id"), "name", "category", "price")
    return li.join(p, "product_id", "inner").select(
        "item_id", "order_id", "product_id", "quantity", "unit_price", "subtotal", "name",
        "category", "price",
    )


def reviews_with_author(reviews: DataFrame, users: DataFrame, product_ids: Iterable) -> DataFrame:
    """A batch of products' reviews inner-joined to their authors' names."""
    r = children_of(reviews, "product_id", product_ids).withColumnRenamed("id", "review_id")
    u = users.select(F.col("id").alias("user_id"), F.col("name").alias("author_name"))
    return r.join(u, "user_id", "inner").select(
        "review_id", "product_id", "user_id", "rating", "review_text", "created_at", "author_name"
    )


def user_full_profile(
    users: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame, user_ids: Iterable
) -> DataFrame:
    """Four-table inner join of a batch of users with orders, lines and products."""
    ids = _keys(user_ids)
    u = users.where(F.col("id").isin(ids)).select(F.col("id").alias("user_id"), "name", "email")
    o = orders.where(F.col("user_id").isin(ids)).select(F.col("id").alias("order_id"), "user_id", "status")
    li = lines.select(F.col("id").alias("item_id"), "order_id", "product_id", "quantity", "subtotal")
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (
        u.join(o, "user_id")
        .join(li, "order_id")
        .join(p, "product_id")
        .select(
            "user_id", "name", "email", "order_id", "status", "item_id", "product_id", "quantity",
            "subtotal", "product_name",
        )
    )


def avg_rating_by_product(reviews: DataFrame) -> DataFrame:
    """Mean of non-null ratings (unrounded) and review count per reviewed product."""
    return (
        reviews.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.avg("rating").cast("double").alias("avg_rating"), F.count(F.lit(1)).alias("review_count"))
    )


def order_count_by_user(orders: DataFrame) -> DataFrame:
    """Orders per non-null user id."""
    return (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def sales_by_product(lines: DataFrame) -> DataFrame:
    """Lines, units and exact decimal revenue (2 dp) per product."""
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum("subtotal").cast("double").alias("revenue"),
    )


def recent_events(events: DataFrame, k: int = 50) -> DataFrame:
    """Each user's latest k distinct events, newest first (ties by event id
    descending, unknown times last).

    Redelivered copies share id, user and time, so they fall into the same user
    partition with the same dense rank; one window pass both ranks and de-duplicates,
    and the ``rank <= k`` filter lets Spark cut each user to k rows before the shuffle.
    """
    by_user = Window.partitionBy("user_id").orderBy(F.desc_nulls_last("timestamp"), F.desc("id"))
    ranked = (
        events.where(F.col("user_id").isNotNull())
        .select("user_id", "id", "timestamp", "event_type", "product_id")
        .withColumn("rank", F.dense_rank().over(by_user))
        .where(F.col("rank") <= k)
    )
    copies = Window.partitionBy("user_id", "rank").orderBy("id")
    return (
        ranked.withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") == 1)
        .select(
            "user_id",
            F.col("rank").cast("int").alias("rank"),
            F.col("id").alias("event_id"),
            "timestamp",
            "event_type",
            "product_id",
        )
    )


def top_rated_products(product_docs: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest cached mean rating (unrated last, ties by id)."""
    order = [F.desc_nulls_last("avg_rating"), F.asc("product_id")]
    top = (
        product_docs.select(
            "product_id", "name",
            F.col("review_summary.avg_rating").alias("avg_rating"),
            F.col("review_summary.total_reviews").alias("total_reviews"),
        )
        .orderBy(*order)
        .limit(k)
    )
    # Ranks k rows that survived the top-k cut.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id", "name", "avg_rating", "total_reviews",
    )


def find_embedded_order(user_docs: DataFrame, order_ids: Iterable) -> DataFrame:
    """Orders found by id inside the users' ``orders`` arrays, with the holding user.

    A user's orders may be spread over several rows.
    """
    ids = _keys(order_ids)
    return (
        user_docs.select("user_id", F.explode(F.filter("orders", lambda o: o["order_id"].isin(ids))).alias("o"))
        .select(
            "user_id",
            F.col("o.order_id").alias("order_id"),
            F.col("o.status").alias("status"),
            F.col("o.total_amount").alias("total_amount"),
            F.size("o.items").cast("int").alias("item_count"),
        )
    )


def buyers_of_product(user_docs: DataFrame, product_id: int) -> DataFrame:
    """Users with the product in any item of any order, each once, also where a user's
    orders are spread over several rows."""
    bought = F.exists("orders", lambda o: F.exists(o["items"], lambda i: i["product_id"] == F.lit(product_id)))
    return user_docs.where(bought).select("user_id").distinct()


def append_rows(existing_path: str, new_rows: DataFrame) -> DataFrame:
    """Append a batch to a stored Parquet table, matching columns by name, and return
    the table afterwards.  Nothing is de-duplicated or reordered."""
    spark = new_rows.sparkSession
    columns = spark.read.parquet(existing_path).columns
    new_rows.select(*[F.col(f"`{c}`") for c in columns]).write.mode("append").parquet(existing_path)
    return spark.read.parquet(existing_path)


def last_change_per_key(changes: DataFrame, key: str = "id", value: str = "status",
                        position: str = "position") -> DataFrame:
    """The last listed value per key of an ordered batch of changes."""
    return changes.groupBy(key).agg(F.max_by(value, position).alias(f"new_{value}"))


def update_order_status(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders with the batch's status applied by order id (the last change per id
    wins); unknown ids change nothing, so the batch is idempotent."""
    latest = last_change_per_key(changes)
    return orders.join(latest, "id", "left").select(
        *[
            F.coalesce(F.col("new_status"), F.col("status")).alias("status") if c == "status" else F.col(c)
            for c in orders.columns
        ]
    )


def update_embedded_order_status(user_docs: DataFrame, orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The same change applied inside ``orders[]`` of the user documents.

    Changes are grouped into one small map per touched user (found through the
    orders table) and applied with ``transform``; untouched documents pass through.
    """
    latest = last_change_per_key(changes)
    per_user = (
        orders.select(F.col("id"), "user_id")
        .join(latest, "id")
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("id", "new_status"))).alias("_changes"))
    )

    def apply(o: Column) -> Column:
        return o.withField("status", F.coalesce(F.element_at(F.col("_changes"), o["order_id"]), o["status"]))

    return (
        user_docs.join(per_user, "user_id", "left")
        .withColumn(
            "orders",
            F.when(F.col("_changes").isNull(), F.col("orders")).otherwise(F.transform("orders", apply)),
        )
        .drop("_changes")
    )


def changes_frame(spark, changes: Sequence[tuple[int, str]]) -> DataFrame:
    """An ordered batch of (order id, status) changes as a DataFrame with positions."""
    return spark.createDataFrame(
        [(i, k, s) for i, (k, s) in enumerate(changes)], "position int, id bigint, status string"
    )

