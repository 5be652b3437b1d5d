"""Getting customer documents accepted by the document store: size, unique emails, valid
content, and copied fields that still match their source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift import model as M

#: The largest document that the store accepts, in bytes.
DOCUMENT_LIMIT = 16 * 1024 * 1024


def _fields_size(df: DataFrame, names: Mapping[str, str]) -> Column:
    """BSON bytes of the columns ``names`` (column to field name): a type byte, the name with
    its end, and the value.  Null fields are left out."""
    total = F.lit(0).cast("long")
    for column, name in names.items():
        kind = df.schema[column].dataType
        if isinstance(kind, T.StringType):
            value = F.octet_length(column) + 5
        else:
            value = F.lit(4 if isinstance(kind, T.IntegerType) else 8)
        total += F.when(F.col(column).isNotNull(), value + len(name.encode()) + 2).otherwise(0)
    return total


def _array_size(name: str, count: Column, documents: Column) -> Column:
    """BSON bytes of an array field of documents.  Each element is named by its position, so
    position names of two digits and more add to the plain sum."""
    digits = count
    for power in range(1, 19):
        digits += F.greatest(count - 10**power, F.lit(0))
    return len(name) + 2 + 5 + documents + 2 * count + digits


def document_sizes(users: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
                   limit: int = DOCUMENT_LIMIT) -> DataFrame:
    """Size in BSON of every user document, added up from its parts without building it."""
    none = F.lit(0).cast("long")
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    named = lines.join(names, "product_id", "left")
    item = {"id": "item_id"} | {c: c for c in ("product_id", "quantity", "unit_price", "subtotal", "product_name")}
    items = (
        named.select("order_id", (_fields_size(named, item) + 5).alias("size"))
        .groupBy("order_id").agg(F.count("size").alias("items"), F.sum("size").alias("item_bytes"))
    )
    order = {"id": "order_id"} | {c: c for c in ("status", "total_amount", "created_at")}
    nested = orders.select("user_id", F.col("id").alias("order_id"), (_fields_size(orders, order) + 5).alias("size"))
    per_user = (
        nested.join(items, "order_id", "left")
        .select("user_id", "size", F.coalesce("items", none).alias("items"), F.coalesce("item_bytes", none).alias("item_bytes"))
        .select("user_id", (F.col("size") + _array_size("items", F.col("items"), F.col("item_bytes"))).alias("size"))
        .groupBy("user_id").agg(F.count("size").alias("order_count"), F.sum("size").alias("order_bytes"))
    )
    user = {"id": "user_id"} | {c: c for c in ("name", "email", "country", "created_at", "age")}
    object_id = 1 + len("_id") + 1 + 12
    return (
        users.select(F.col("id").alias("user_id"), (_fields_size(users, user) + 5 + object_id).alias("size"))
        .join(per_user, "user_id", "left")
        .select("user_id", "size", F.coalesce("order_count", none).alias("order_count"), F.coalesce("order_bytes", none).alias("order_bytes"))
        .select("user_id", "order_count", (F.col("size") + _array_size("orders", F.col("order_count"), F.col("order_bytes"))).alias("document_bytes"))
        .withColumn("over_limit", F.col("document_bytes") > limit)
    )


def shared_emails(users: DataFrame) -> DataFrame:
    """(kept_id, merged_ids) for every email of several accounts; the lowest id is kept."""
    ids = users.where("email is not null").groupBy("email").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    return ids.where(F.size("ids") > 1).select(
        F.col("ids")[0].alias("kept_id"), F.slice("ids", F.lit(2), F.size("ids") - 1).alias("merged_ids")
    )


def move_to_kept(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with the ``user_id`` of the account that stays; all else is left as it is."""
    moved = merged.select(F.explode("merged_ids").alias("__old"), F.col("kept_id").alias("__new"))
    moved = moved.groupBy("__old").agg(F.min("__new").alias("__new"))
    joined = rows.join(moved, rows["user_id"] == moved["__old"], "left")
    return joined.withColumn("user_id", F.coalesce("__new", "user_id")).select(*rows.columns)


def _broken(rules: Mapping[str, Column]) -> Column:
    """The names of the rules whose condition isn't true."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules.items()]))


def judge_customers(users: DataFrame, orders: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users, and the orders of known users, each with the validator rules that they break.

    An order answers for its lines as well.  ``user_rules`` of an order are those its user
    breaks, ``items`` its number of lines.
    """
    judged = users.withColumn(
        "rules",
        _broken({
            "name": F.col("name").isNotNull(),
            "email": F.col("email").isNotNull(),
            "age": F.col("age").isNull() | F.col("age").between(0, 150),
        }),
    )
    of_lines = lines.groupBy(F.col("order_id").alias("__order")).agg(
        F.count(F.lit(1)).alias("items"),
        F.every(F.col("product_id").isNotNull()).alias("__product"),
        F.every(F.coalesce(F.col("quantity") >= 1, F.lit(False))).alias("__quantity"),
    )
    joined = orders.join(of_lines, orders["id"] == of_lines["__order"], "left")
    rules = _broken({
        "orders.status": F.col("status").isin(*M.ORDER_STATUSES),
        "orders.items.product_id": F.coalesce("__product", F.lit(True)),
        "orders.items.quantity": F.coalesce("__quantity", F.lit(True)),
    })
    own = joined.select(*orders.columns, F.coalesce("items", F.lit(0)).alias("items"), rules.alias("rules"))
    return judged, own.join(judged.select(F.col("id").alias("user_id"), F.col("rules").alias("user_rules")), "user_id")


def load_counts(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and lines loaded and rejected per user, from :func:`judge_customers`."""
    sound = F.size("rules") == 0
    loaded = sound & (F.size("user_rules") == 0)
    counts = orders.groupBy(F.col("user_id").alias("id")).agg(
        F.count_if(loaded).alias("loaded_orders"), F.sum(F.when(loaded, F.col("items"))).alias("loaded_items"),
        F.count_if(~loaded).alias("rejected_orders"), F.sum(F.when(~loaded, F.col("items"))).alias("rejected_items"),
    )
    numbers = ["loaded_orders", "loaded_items", "rejected_orders", "rejected_items"]
    return users.join(counts, "id", "left").select(
        F.col("id").alias("user_id"), sound.alias("accepted"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers]
    )


def changed_parents(parents: DataFrame, changes: DataFrame, fields: list[str]) -> DataFrame:
    """Per id of ``parents`` or ``changes``: the fields before (``old``) and after (``new``) the
    changes, and whether the row was there before and after.

    The change with the highest ``seq`` decides, in whatever order they arrive.
    """
    given = parents.select("id", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("op"), *fields)
    versions = given.unionByName(changes.select("id", "seq", "op", *fields))
    state = F.struct("op", *fields)
    both = versions.groupBy("id").agg(
        F.max_by(state, F.when(F.col("seq").isNull(), 1)).alias("old"), F.max_by(state, "seq").alias("last")
    )
    return both.select(
        "id", "old", F.coalesce("last", "old").alias("new"),
        F.col("old").isNotNull().alias("before"), F.coalesce(F.col("last.op") != "delete", F.lit(True)).alias("after"),
    )


def stale_copies(copies: DataFrame, key: str, parents: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Count the copies of parent fields that no longer match, per path (path to field).

    ``copies`` has a row for each document part that holds them; they are counted by parent
    first, so a much-copied parent is one row of the join.
    """
    counted = copies.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    joined = counted.join(parents, "id", "left")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    sums = joined.agg(
        total(F.lit(True)).alias("copies"), total(F.col("before") & ~F.col("after")).alias("parent_deleted"),
        *[
            total(F.col("after") & ~F.col(f"old.{field}").eqNullSafe(F.col(f"new.{field}"))).alias(f"stale_{i}")
            for i, field in enumerate(paths.values())
        ],
    )
    rows = [F.struct(F.lit(p).alias("path"), "copies", F.col(f"stale_{i}").alias("stale"), "parent_deleted") for i, p in enumerate(paths)]
    return sums.select(F.inline(F.array(*rows)))
