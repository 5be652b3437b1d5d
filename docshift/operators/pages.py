"""Customer documents in pages, so that no document grows without bound.

A customer's orders are numbered without ever being gathered: rows are sorted over the
cluster by customer and order, and each task's positions are shifted by how many of the
customer's rows lie in the tasks before.  Even a customer with a third of all orders is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.operators.documents import embed_order_items
from docshift.session import materialize

#: ``monotonically_increasing_id`` puts the partition above this many bits.
_POSITION_BITS = 33


def number_within(rows: DataFrame, group: str, order: str, number: str = "number") -> DataFrame:
    """Add ``number``: 1, 2, ... within each ``group`` by ascending ``order``."""
    ranged = rows.repartitionByRange(group, order).sortWithinPartitions(group, order)
    ranged = materialize(ranged.withColumn("__at", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("__part", F.shiftright("__at", _POSITION_BITS))
    # One row per group and task that holds some of it.
    runs = ranged.groupBy(group, "__part").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy(group).orderBy("__part")) - F.col("__n")
    runs = runs.select(group, "__part", (before - F.col("__first") + 1).alias("__shift"))
    numbered = ranged.join(runs, [group, "__part"]).withColumn(number, F.col("__at") + F.col("__shift"))
    return numbered.select(*rows.columns, number)


def customer_pages(users: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame, size: int = 100) -> DataFrame:
    """One document per customer and ``size`` orders: ``user_id``, ``page`` (from 1) and
    ``orders``, by order id, each with its ``items``.

    A customer without orders has one page with an empty array.  Orders of unknown
    customers and lines of unknown orders appear nowhere.
    """
    customers = users.select(F.col("id").alias("user_id"))
    known = embed_order_items(orders.join(customers, "user_id", "left_semi"), lines, products)
    order = F.struct("order_id", "status", "total_amount", "created_at", "items")
    filled = number_within(known, "user_id", "order_id").groupBy("user_id", F.ceil(F.col("number") / size).cast("int").alias("page"))
    filled = filled.agg(F.sort_array(F.collect_list(order)).alias("orders"))
    none = F.array().cast(filled.schema["orders"].dataType)
    return customers.join(filled, "user_id", "left").select(
        "user_id", F.coalesce("page", F.lit(1)).alias("page"), F.coalesce("orders", none).alias("orders")
    )


def summarize_pages(pages: DataFrame) -> DataFrame:
    """First and last order, and the numbers of orders and lines, of each page."""
    items = F.aggregate("orders", F.lit(0).cast("long"), lambda total, o: total + F.size(o["items"]))
    return pages.select(
        "user_id", "page",
        F.get("orders", F.lit(0))["order_id"].alias("first_order_id"),
        F.get("orders", F.size("orders") - 1)["order_id"].alias("last_order_id"),
        F.size("orders").cast("long").alias("order_count"),
        items.alias("item_count"),
    )
