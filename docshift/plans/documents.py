"""Document jobs over a folder of shop tables: build, summarise, check and write."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift import model as M
from docshift.operators import checks as C
from docshift.operators import documents as D
from docshift.session import scratch_dir
from docshift.sources import documents as out
from docshift.sources.catalog import read_catalog, read_table


def _shop(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    tables = read_catalog(spark, tables_dir, names)
    return [tables[n] for n in names]


def build_user_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, orders, lines, products = _shop(spark, tables_dir, M.USERS, M.ORDERS, M.LINES, M.PRODUCTS)
    return D.user_documents(users, orders, lines, products)


def split_user_orders(spark: SparkSession, tables_dir: str) -> D.SplitDocuments:
    """User documents with their orders in pieces, for jobs that return no whole document."""
    users, orders, lines, products = _shop(spark, tables_dir, M.USERS, M.ORDERS, M.LINES, M.PRODUCTS)
    return D.split_user_orders(users, orders, lines, products)


def collections(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five document collections, keyed by collection name."""
    return split_collections(spark, tables_dir) | {"users": build_user_documents(spark, tables_dir)}


def split_collections(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame | D.SplitDocuments]:
    """The five collections for measuring, the users' orders in pieces."""
    users, products, orders, lines, reviews, events = _shop(spark, tables_dir, *M.SHOP_TABLES)
    user_docs = D.split_user_orders(users, orders, lines, products)
    return {
        "users": user_docs,
        "products": D.product_documents(products, reviews),
        "reviews": D.review_documents(reviews, products, users),
        "events": D.event_documents(events),
        "order_items_analytics": D.flatten_order_items(user_docs.pieces),
    }


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested document per customer, then order count, item count and spend per
    customer read back from the nested arrays."""
    return D.summarize_user_documents(build_user_documents(spark, tables_dir))


def embed_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, lines, products = _shop(spark, tables_dir, M.ORDERS, M.LINES, M.PRODUCTS)
    return D.embed_order_items(orders, lines, products)


def product_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, reviews = _shop(spark, tables_dir, M.PRODUCTS, M.REVIEWS)
    return D.product_documents(products, reviews)


def review_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews, products, users = _shop(spark, tables_dir, M.REVIEWS, M.PRODUCTS, M.USERS)
    return D.review_documents(reviews, products, users)


def event_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.event_documents(read_table(spark, tables_dir, M.EVENTS))


def flatten_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.flatten_order_items(split_user_orders(spark, tables_dir).pieces)


def split_overflow(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    users, orders = _shop(spark, tables_dir, M.USERS, M.ORDERS)
    return D.split_overflow(users, orders, "user_id", limit)


# The instant the event time-to-live is measured from in the shipped job.
EXPIRY_AS_OF = dt.datetime(2024, 1, 15)


def expire_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_table(spark, tables_dir, M.EVENTS)
    return D.expire_events(events, EXPIRY_AS_OF, 7_776_000)


def validate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.validate_collections(split_collections(spark, tables_dir))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, products = _shop(spark, tables_dir, M.USERS, M.PRODUCTS)
    return C.check_unique_keys(
        [
            ("users.user_id", users, "id"),
            ("users.email", users, "email"),
            ("products.product_id", products, "id"),
            ("products.name", products, "name"),
        ]
    )


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare source and embedded counts; the lost source rows are written to the shared
    scratch folder."""
    users, orders, lines, products = _shop(spark, tables_dir, M.USERS, M.ORDERS, M.LINES, M.PRODUCTS)
    user_docs = D.split_user_orders(users, orders, lines, products)
    summary, lost = C.reconcile_counts(users, orders, lines, user_docs)
    lost.write.parquet(scratch_dir(spark, "lost-rows"))
    return summary


def document_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.document_size_stats(split_collections(spark, tables_dir))


def infer_document_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.infer_document_schema(collections(spark, tables_dir))


def index_key_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.index_key_stats(split_collections(spark, tables_dir), C.RECOMMENDED_INDEXES)


def write_document_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the user documents as JSON Lines under the session's shared scratch
    space and report how many lines were written."""
    target = scratch_dir(spark, "user_documents_jsonl")
    written = out.write_document_json_lines(build_user_documents(spark, tables_dir), target)
    return spark.createDataFrame([(written,)], "documents bigint")


def write_event_time_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write event documents partitioned by day under the shared scratch space and
    report the rows written per day, read back from the written folder."""
    target = scratch_dir(spark, "event_time_series")
    out.write_event_time_series(event_documents(spark, tables_dir), target)
    return out.time_series_day_counts(spark, target)


def export_document_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, validate and reconcile the five collections and write each as JSON Lines."""
    from docshift.plans.export import export_collections

    users, products, orders, lines, reviews, events = _shop(spark, tables_dir, *M.SHOP_TABLES)
    target = scratch_dir(spark, "document_export")
    return export_collections(spark, users, products, orders, lines, reviews, events, target)


# Reference SQL: the flat joins the nested documents must agree with.
CUSTOMER_ORDER_SUMMARY_SQL = """
WITH o AS (SELECT user_id, count(*) AS order_count FROM purchase_orders WHERE user_id IS NOT NULL GROUP BY user_id),
l AS (SELECT o.user_id, count(*) AS item_count, sum(CAST(l.subtotal AS DECIMAL(38,6))) AS spend
      FROM order_lines l JOIN purchase_orders o ON l.order_id = o.id GROUP BY o.user_id)
SELECT u.id AS user_id, CAST(coalesce(o.order_count, 0) AS BIGINT) AS order_count,
       CAST(coalesce(l.item_count, 0) AS BIGINT) AS item_count,
       CAST(round(coalesce(l.spend, 0), 2) AS DOUBLE) AS spend
FROM user_accounts u LEFT JOIN o ON o.user_id = u.id LEFT JOIN l ON l.user_id = u.id
"""

FLATTEN_ORDER_ITEMS_SQL = """
SELECT l.id AS item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.subtotal
FROM order_lines l JOIN purchase_orders o ON l.order_id = o.id JOIN user_accounts u ON o.user_id = u.id
"""

SPLIT_OVERFLOW_SQL = """
SELECT u.id AS user_id, CAST(coalesce(c.n, 0) AS BIGINT) AS order_count,
       CASE WHEN coalesce(c.n, 0) <= 100 THEN 'embed' ELSE 'reference' END AS mode
FROM user_accounts u
LEFT JOIN (SELECT user_id, count(*) AS n FROM purchase_orders WHERE user_id IS NOT NULL GROUP BY user_id) c
  ON c.user_id = u.id
"""

EXPIRE_EVENTS_SQL = """
SELECT * FROM site_events WHERE timestamp IS NULL OR timestamp >= TIMESTAMP '2023-10-17 00:00:00'
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'users.user_id' AS path, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM user_accounts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'users.email', email, CAST(count(*) AS BIGINT) FROM user_accounts
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'products.product_id', CAST(id AS VARCHAR), CAST(count(*) AS BIGINT) FROM catalog_products
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'products.name', name, CAST(count(*) AS BIGINT) FROM catalog_products
WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
"""

RECONCILE_COUNTS_SQL = """
WITH c AS (
  SELECT (SELECT count(*) FROM user_accounts) AS su,
         (SELECT count(*) FROM purchase_orders) AS so,
         (SELECT count(*) FROM order_lines) AS si,
         (SELECT count(*) FROM purchase_orders o JOIN user_accounts u ON o.user_id = u.id) AS eo,
         (SELECT count(*) FROM order_lines l JOIN purchase_orders o ON l.order_id = o.id
                                             JOIN user_accounts u ON o.user_id = u.id) AS ei)
SELECT 'users' AS level, CAST(su AS BIGINT) AS source_rows, CAST(su AS BIGINT) AS embedded_rows,
       CAST(0 AS BIGINT) AS lost_rows, true AS matches FROM c
UNION ALL SELECT 'orders', so, eo, so - eo, so = eo FROM c
UNION ALL SELECT 'items', si, ei, si - ei, si = ei FROM c
"""
