"""Jobs that make customer documents fit the document store and keep them right."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift import model as M
from docshift.operators import customers as C
from docshift.operators import documents as D
from docshift.operators import pages as P
from docshift.session import scratch_dir
from docshift.sources.catalog import read_table
from docshift.sources.documents import write_json_lines


def oversized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every customer document against the store's limit."""
    return C.document_sizes(*(read_table(spark, tables_dir, t) for t in (M.USERS, M.ORDERS, M.LINES, M.PRODUCTS)))


def merge_duplicate_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge accounts that share an email and move their orders, reviews and events.

    The accounts that stay and the three moved tables are written, each under its own name,
    to a new folder in the shared scratch space; the counts are read from there.
    """
    target = scratch_dir(spark, "merged-accounts")
    users = read_table(spark, tables_dir, M.USERS)
    C.shared_emails(users).write.parquet(f"{target}/merged")
    merged = spark.read.parquet(f"{target}/merged")
    removed = merged.select(F.explode("merged_ids").alias("id"))
    users.join(removed, "id", "left_anti").select(*users.columns).write.parquet(f"{target}/{M.USERS}.parquet")
    result = read_table(spark, target, M.USERS).select("id", "email")
    result = result.join(merged.withColumnRenamed("kept_id", "id"), "id", "left")
    result = result.withColumn("merged_ids", F.coalesce("merged_ids", F.array().cast("array<bigint>")))
    for table, name in ((M.ORDERS, "order_count"), (M.REVIEWS, "review_count"), (M.EVENTS, "event_count")):
        C.move_to_kept(read_table(spark, tables_dir, table), merged).write.parquet(f"{target}/{table}.parquet")
        counts = read_table(spark, target, table).groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias(name))
        result = result.join(counts, "id", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))
    return result


def load_valid_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the customer documents that the validator accepts and count what they hold.

    A new folder in the shared scratch space gets the ``documents`` as JSON Lines, and the
    ``rejected_users`` and ``rejected_orders`` with the rules they break.
    """
    tables = [read_table(spark, tables_dir, t) for t in (M.USERS, M.ORDERS, M.LINES, M.PRODUCTS)]
    users, orders = C.judge_customers(*tables[:3])
    target = scratch_dir(spark, "valid-customers")
    sound = F.size("rules") == 0
    loaded = sound & (F.size("user_rules") == 0)
    write_json_lines(D.user_documents(users.where(sound), orders.where(loaded), *tables[2:]), f"{target}/documents")
    users.where(~sound).write.parquet(f"{target}/rejected_users")
    orders.where(~loaded).write.parquet(f"{target}/rejected_orders")
    return C.load_counts(users, orders)


def snapshot_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copied product and author names that no longer match their source after updates."""
    read = lambda name: read_table(spark, tables_dir, name)
    users, reviews = read(M.USERS), read(M.REVIEWS)
    embedded = read(M.ORDERS).join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    lines = read(M.LINES).join(embedded.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    products = C.changed_parents(read(M.PRODUCTS), read("product_changes"), ["name", "category"])
    authors = C.changed_parents(users, read("user_changes"), ["name"])
    snapshot = {"product_snapshot.name": "name", "product_snapshot.category": "category"}
    parts = [
        ("users", C.stale_copies(lines, "product_id", products, {"orders.items.product_name": "name"})),
        ("reviews", C.stale_copies(reviews, "product_id", products, snapshot)),
        ("reviews", C.stale_copies(reviews, "user_id", authors, {"user_snapshot.name": "name"})),
    ]
    named = [rows.select(F.lit(name).alias("collection"), "path", "copies", "stale", "parent_deleted") for name, rows in parts]
    return reduce(DataFrame.unionByName, named)


# Reference SQL for checking the jobs above.
MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH k AS (SELECT id, email, CASE WHEN email IS NULL THEN id ELSE min(id) OVER (PARTITION BY email) END AS kept FROM user_accounts),
o AS (SELECT kept, count(*) AS n FROM purchase_orders t JOIN k ON t.user_id = k.id GROUP BY kept),
r AS (SELECT kept, count(*) AS n FROM product_reviews t JOIN k ON t.user_id = k.id GROUP BY kept),
e AS (SELECT kept, count(*) AS n FROM site_events t JOIN k ON t.user_id = k.id GROUP BY kept)
SELECT k.id, k.email, coalesce((SELECT list(m.id ORDER BY m.id) FROM k m WHERE m.kept = k.id AND m.id <> k.id), []) AS merged_ids,
       coalesce(o.n, 0) AS order_count, coalesce(r.n, 0) AS review_count, coalesce(e.n, 0) AS event_count
FROM k LEFT JOIN o ON o.kept = k.id LEFT JOIN r ON r.kept = k.id LEFT JOIN e ON e.kept = k.id WHERE k.id = k.kept
"""

LOAD_VALID_CUSTOMERS_SQL = """
WITH l AS (SELECT order_id, count(*) AS n, bool_and(product_id IS NOT NULL AND coalesce(quantity >= 1, false)) AS ok
           FROM order_lines GROUP BY order_id),
u AS (SELECT id, name IS NOT NULL AND email IS NOT NULL AND coalesce(age BETWEEN 0 AND 150, true) AS ok FROM user_accounts),
o AS (SELECT u.id AS user_id, coalesce(l.n, 0) AS n, u.ok AND coalesce(l.ok, true)
             AND coalesce(status IN ('pending', 'shipped', 'delivered', 'cancelled'), false) AS ok
      FROM purchase_orders p JOIN u ON p.user_id = u.id LEFT JOIN l ON l.order_id = p.id)
SELECT u.id AS user_id, u.ok AS accepted, count(*) FILTER (WHERE o.ok) AS loaded_orders,
       CAST(coalesce(sum(o.n) FILTER (WHERE o.ok), 0) AS BIGINT) AS loaded_items,
       count(*) FILTER (WHERE NOT o.ok) AS rejected_orders,
       CAST(coalesce(sum(o.n) FILTER (WHERE NOT o.ok), 0) AS BIGINT) AS rejected_items
FROM u LEFT JOIN o ON o.user_id = u.id GROUP BY u.id, u.ok
"""

SNAPSHOT_STALENESS_SQL = """
WITH pc AS (SELECT id, arg_max(op, seq) AS op, arg_max({'v': name}, seq).v AS name, arg_max({'v': category}, seq).v AS category
            FROM product_changes GROUP BY id),
uc AS (SELECT id, arg_max(op, seq) AS op, arg_max({'v': name}, seq).v AS name FROM user_changes GROUP BY id),
c AS (
  SELECT 'users' AS collection, 'orders.items.product_name' AS path, p.id AS was, p.name AS old, pc.op, pc.name AS new
  FROM order_lines l JOIN purchase_orders o ON l.order_id = o.id JOIN user_accounts u ON o.user_id = u.id
  LEFT JOIN catalog_products p ON l.product_id = p.id LEFT JOIN pc ON l.product_id = pc.id
  UNION ALL SELECT 'reviews', 'product_snapshot.name', p.id, p.name, pc.op, pc.name
  FROM product_reviews r LEFT JOIN catalog_products p ON r.product_id = p.id LEFT JOIN pc ON r.product_id = pc.id
  UNION ALL SELECT 'reviews', 'product_snapshot.category', p.id, p.category, pc.op, pc.category
  FROM product_reviews r LEFT JOIN catalog_products p ON r.product_id = p.id LEFT JOIN pc ON r.product_id = pc.id
  UNION ALL SELECT 'reviews', 'user_snapshot.name', u.id, u.name, uc.op, uc.name
  FROM product_reviews r LEFT JOIN user_accounts u ON r.user_id = u.id LEFT JOIN uc ON r.user_id = uc.id)
SELECT collection, path, count(*) AS copies, count(*) FILTER (WHERE op <> 'delete' AND old IS DISTINCT FROM new) AS stale,
       count(*) FILTER (WHERE op = 'delete' AND was IS NOT NULL) AS parent_deleted
FROM c GROUP BY collection, path
"""


def page_customer_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write customers as documents of at most 100 orders each and sum every page up.

    The pages go as JSON Lines to a new folder in the shared scratch space.
    """
    target = scratch_dir(spark, "customer-pages")
    tables = (read_table(spark, tables_dir, t) for t in (M.USERS, M.ORDERS, M.LINES, M.PRODUCTS))
    P.customer_pages(*tables).write.parquet(f"{target}/pages")
    pages = spark.read.parquet(f"{target}/pages")
    write_json_lines(pages, f"{target}/documents")
    return P.summarize_pages(pages)


PAGE_CUSTOMER_DOCUMENTS_SQL = """
WITH o AS (
  SELECT o.id, o.user_id, (row_number() OVER (PARTITION BY o.user_id ORDER BY o.id) - 1) // 100 + 1 AS page
  FROM purchase_orders o WHERE o.user_id IN (SELECT id FROM user_accounts)
), n AS (SELECT order_id, count(*) AS items FROM order_lines GROUP BY order_id),
p AS (
  SELECT user_id, page, min(id) AS first_order_id, max(id) AS last_order_id, count(*) AS order_count, coalesce(sum(items), 0) AS item_count
  FROM o LEFT JOIN n ON n.order_id = o.id GROUP BY user_id, page
)
SELECT u.id AS user_id, CAST(coalesce(page, 1) AS INTEGER) AS page, first_order_id, last_order_id,
       CAST(coalesce(order_count, 0) AS BIGINT) AS order_count, CAST(coalesce(item_count, 0) AS BIGINT) AS item_count
FROM user_accounts u LEFT JOIN p ON p.user_id = u.id
"""
