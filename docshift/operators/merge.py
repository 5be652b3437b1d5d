"""Adding an imported shop to a running one without changing or reusing any id.

New ids start above the highest value that the running shop has in the table's id column
or in any column that refers to it, so that references which led nowhere still do.  The
raw key of every imported row is kept with its id: a later import finds the rows it has
seen, leaves them alone and numbers only the others.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift import model as M
from docshift.operators.conform import number_rows

#: The shop table that each imported one joins, and the columns of its raw key.
IMPORTED = {
    "users": (M.USERS, ["customer_id"]),
    "products": (M.PRODUCTS, ["product_id"]),
    "orders": (M.ORDERS, ["order_id"]),
    "order_items": (M.LINES, ["raw_order_id", "raw_item_number"]),
    "reviews": (M.REVIEWS, ["raw_review"]),
}
#: Columns of imported rows that hold the id of another imported row.
REFERENCES = {"user_id": "users", "product_id": "products", "order_id": "orders"}


def highest_id(shop: Mapping[str, DataFrame], table: str) -> int:
    """The highest id of ``table`` that any column of the shop names; 0 without any."""
    columns = [(table, "id")] + [(e.child, e.column) for e in M.SHOP_EDGES if e.parent == table]
    found = reduce(DataFrame.union, (shop[t].agg(F.max(c).alias("id")) for t, c in columns))
    return found.agg(F.max("id")).first()[0] or 0


def _with_new_ids(rows: DataFrame, above: int, known: DataFrame | None) -> DataFrame:
    """``rows`` with ``new_id``, and ``added`` where they were not imported before.

    ``known`` has the columns ``raw_key`` and ``new_id``.
    """
    if known is None:
        return rows.withColumns({"new_id": F.col("id") + above, "added": F.lit(True)})
    fresh = number_rows(rows.join(known, "raw_key", "left_anti"), ["id"], "new_id")
    fresh = fresh.withColumns({"new_id": F.col("new_id") + above, "added": F.lit(True)})
    return fresh.unionByName(rows.join(known, "raw_key").withColumn("added", F.lit(False)))


def merge_import(
    shop: Mapping[str, DataFrame], imported: Mapping[str, DataFrame], known: DataFrame | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The shop's tables with the imported rows appended, and the map of raw keys to ids.

    The map has the columns ``table_name``, ``raw_key`` and ``id``; ``known`` is that of
    earlier imports.  Emails of added users are built from their new ids.
    """
    placed = {}
    for name, (table, key) in IMPORTED.items():
        rows = imported[name].withColumn("raw_key", F.concat_ws("/", *key)).drop(*key)
        before = None
        if known is not None:
            # Copies of one order line share a key.
            before = known.where(F.col("table_name") == name).groupBy("raw_key").agg(F.min("id").alias("new_id"))
        placed[name] = _with_new_ids(rows, highest_id(shop, table), before)

    merged, keys = {}, []
    for name, (table, _) in IMPORTED.items():
        rows = placed[name].where("added").drop("id").withColumnRenamed("new_id", "id")
        for column, parent in REFERENCES.items():
            if column in rows.columns:
                ids = placed[parent].select(F.col("id").alias(column), F.col("new_id").alias(f"new_{column}"))
                rows = rows.join(ids, column, "left").drop(column).withColumnRenamed(f"new_{column}", column)
        if name == "users":
            rows = rows.withColumn("email", F.concat(F.lit("user"), F.col("id").cast("string"), F.lit("@example.com")))
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in shop[table].schema.fields]
        merged[table] = shop[table].unionByName(rows.select(*columns))
        keys.append(placed[name].where("added").select(F.lit(name).alias("table_name"), "raw_key", F.col("new_id").alias("id")))
    return merged, reduce(DataFrame.union, keys if known is None else [known.select("table_name", "raw_key", "id"), *keys])
