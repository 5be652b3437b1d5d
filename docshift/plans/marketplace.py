"""Marketplace import jobs: conform the raw export into the canonical shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift import model as M
from docshift.operators import conform as E
from docshift.operators import merge as G
from docshift.session import scratch_dir
from docshift.sources.catalog import read_catalog, read_table, table_path
from docshift.sources.csv import require_paths


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    _numbered, key_map = E.assign_surrogate_keys(
        _raw(spark, tables_dir, "mkt_customers"), ["customer_id"], "customer_unique_id"
    )
    return key_map.select("customer_unique_id", F.col("id").cast("long").alias("id"))


def conform_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.conform_users(_raw(spark, tables_dir, "mkt_customers"))


def conform_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.conform_products(_raw(spark, tables_dir, "mkt_products"))


def conform_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = E.conform_users(_raw(spark, tables_dir, "mkt_customers"))
    return E.conform_orders(_raw(spark, tables_dir, "mkt_orders"), users)


def _conformed(spark: SparkSession, tables_dir: str, keep_raw_keys: bool = False) -> dict[str, DataFrame]:
    users = E.conform_users(_raw(spark, tables_dir, "mkt_customers"))
    products = E.conform_products(_raw(spark, tables_dir, "mkt_products"))
    orders = E.conform_orders(_raw(spark, tables_dir, "mkt_orders"), users)
    lines, rejected = E.conform_order_items(
        _raw(spark, tables_dir, "mkt_order_items"), orders, products, keep_raw_keys=True
    )
    reviews = E.conform_reviews(_raw(spark, tables_dir, "mkt_reviews"), orders, lines, users, products, keep_raw_keys)
    return {
        "users": users,
        "products": products,
        "orders": orders,
        "order_items": lines if keep_raw_keys else lines.drop("raw_order_id", "raw_item_number"),
        "reviews": reviews,
        "_rejected_items": rejected,
    }


def conform_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conformed items; rejected ones are written with the missing key to the shared
    scratch folder."""
    tables = _conformed(spark, tables_dir)
    tables["_rejected_items"].write.parquet(scratch_dir(spark, "rejected-items"))
    return tables["order_items"]


def conform_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _conformed(spark, tables_dir)["reviews"]


def price_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.price_order_items(read_table(spark, tables_dir, M.LINES), read_table(spark, tables_dir, M.PRODUCTS))


def backfill_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.backfill_order_totals(read_table(spark, tables_dir, M.ORDERS), read_table(spark, tables_dir, M.LINES))


# Written table name -> raw input it is conformed from.
IMPORT_INPUTS = {
    "users": "mkt_customers",
    "products": "mkt_products",
    "orders": "mkt_orders",
    "order_items": "mkt_order_items",
    "reviews": "mkt_reviews",
}


# Stand-in events per raw order, so the clickstream grows with the export.
EVENTS_PER_ORDER = 3


def marketplace_events(spark: SparkSession, tables_dir: str, seed: int = E.FILL_SEED) -> DataFrame:
    """A clickstream for the imported shop, which the export lacks: three events per
    raw order over the conformed users and products, in the shop's event layout."""
    # Conformed users and products are numbered 1..rows of their raw tables, so the
    # raw tables give the id ranges without numbering them here.
    users = _raw(spark, tables_dir, "mkt_customers")
    products = _raw(spark, tables_dir, "mkt_products")
    n = _raw(spark, tables_dir, "mkt_orders").count() * EVENTS_PER_ORDER
    return E.synthesize_events(users, products, n, seed)


def import_marketplace(spark: SparkSession, raw_dir: str, target: str) -> DataFrame:
    """Check that the five raw tables exist (naming every missing one), conform them,
    write users, products, orders, order_items and reviews as Parquet under
    ``target`` (replacing earlier output) with rejected items kept aside in
    ``target/rejected_order_items``, and report rows in, out and dropped per table."""
    require_paths(spark, {raw: table_path(raw_dir, raw) for raw in IMPORT_INPUTS.values()}, raw_dir)
    conformed = _conformed(spark, raw_dir)
    conformed["_rejected_items"].write.mode("overwrite").parquet(f"{target}/rejected_order_items")
    rows = []
    for name, raw in IMPORT_INPUTS.items():
        conformed[name].write.mode("overwrite").parquet(f"{target}/{name}")
        rows_in = _raw(spark, raw_dir, raw).count()
        rows_out = spark.read.parquet(f"{target}/{name}").count()
        rows.append((name, rows_in, rows_out, rows_in - rows_out))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint, rows_dropped bigint")


def marketplace_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the raw export of ``tables_dir`` into a fresh folder of the shared scratch space."""
    return import_marketplace(spark, tables_dir, scratch_dir(spark, "marketplace_import"))


def merge_export(spark: SparkSession, shop_dir: str, raw_dir: str, target: str, known: DataFrame | None = None) -> DataFrame:
    """Append the raw export of ``raw_dir`` to the shop tables of ``shop_dir``.

    ``target`` gets the five merged tables and ``keys``, the map of every raw key to its
    id.  Pass that map as ``known`` to a later import: rows imported before keep their ids
    and are not added again.  Returns the map.
    """
    shop = read_catalog(spark, shop_dir, M.SHOP_TABLES)
    merged, keys = G.merge_import(shop, _conformed(spark, raw_dir, keep_raw_keys=True), known)
    for name, table in merged.items():
        table.write.parquet(table_path(target, name))
    keys.write.parquet(f"{target}/keys")
    return spark.read.parquet(f"{target}/keys")


def merge_marketplace_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the marketplace into the shop, in a new folder of the shared scratch space,
    and list the ids of its customers, products and orders."""
    keys = merge_export(spark, tables_dir, tables_dir, scratch_dir(spark, "merged-shop"))
    return keys.where(F.col("table_name").isin("users", "products", "orders"))


MERGE_MARKETPLACE_SHOP_SQL = """
WITH highest AS (
  SELECT greatest((SELECT max(id) FROM user_accounts), (SELECT max(user_id) FROM purchase_orders), (SELECT max(user_id) FROM product_reviews),
                  (SELECT max(user_id) FROM site_events), 0) AS users,
         greatest((SELECT max(id) FROM catalog_products), (SELECT max(product_id) FROM order_lines), (SELECT max(product_id) FROM product_reviews),
                  (SELECT max(product_id) FROM site_events), 0) AS products,
         greatest((SELECT max(id) FROM purchase_orders), (SELECT max(order_id) FROM order_lines), 0) AS orders
)
SELECT 'users' AS table_name, customer_id AS raw_key, CAST(row_number() OVER (ORDER BY customer_id) + users AS BIGINT) AS id FROM mkt_customers, highest
UNION ALL SELECT 'products', product_id, row_number() OVER (ORDER BY product_id) + products FROM mkt_products, highest
UNION ALL SELECT 'orders', order_id, row_number() OVER (ORDER BY order_id) + orders FROM mkt_orders, highest
"""

# Reference SQL for the jobs above whose every value is fixed by the source rows.
ASSIGN_SURROGATE_KEYS_SQL = """
WITH n AS (SELECT customer_unique_id, row_number() OVER (ORDER BY customer_id) AS id FROM mkt_customers)
SELECT customer_unique_id, CAST(max(id) AS BIGINT) AS id FROM n GROUP BY customer_unique_id
"""

PRICE_ORDER_ITEMS_SQL = """
WITH p AS (SELECT id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price FROM catalog_products)
SELECT l.id, l.order_id, l.product_id, l.quantity, p.price AS unit_price,
       CAST(round(CAST(p.price AS DECIMAL(38,10)) * l.quantity, 2) AS DOUBLE) AS subtotal
FROM order_lines l JOIN p ON l.product_id = p.id
"""

BACKFILL_ORDER_TOTALS_SQL = """
SELECT o.id, o.user_id, o.status, CAST(round(t.total, 2) AS DOUBLE) AS total_amount, o.created_at
FROM purchase_orders o
LEFT JOIN (SELECT order_id, sum(CAST(subtotal AS DECIMAL(38,10))) AS total FROM order_lines GROUP BY order_id) t
  ON t.order_id = o.id
"""
