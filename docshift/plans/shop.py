"""Shop workload jobs over a folder of shop tables, with the batches the workload's
statements use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift import model as M
from docshift.operators import documents as D
from docshift.operators import funnel
from docshift.operators import shop as S
from docshift.plans.documents import split_user_orders
from docshift.sources.catalog import read_table

# Key batches of the point and one-to-many lookups; the last id matches nothing.
USER_IDS = (3, 17, 25, 40, 999999999999)
CHILD_USER_IDS = (3, 17, 999999999999)
PROFILE_USER_IDS = (3, 17)
ORDER_IDS = (1, 2, 3, 100)
EMBEDDED_ORDER_IDS = (1, 2, 100, 999999999999)
REVIEWED_PRODUCT_IDS = (5, 7)
EMAIL_OWNER_IDS = (3, 17, 25)
UNKNOWN_EMAIL = "nobody@example.com"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def lookup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.lookup_by_key(_t(spark, tables_dir, M.USERS), "id", USER_IDS)


def lookup_user_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by a batch of emails: those stored for three known users plus one that
    matches nobody.  The batch is a DataFrame, so the lookup is a semi join."""
    users = _t(spark, tables_dir, M.USERS)
    stored = users.where(F.col("id").isin(list(EMAIL_OWNER_IDS))).select("email").where(F.col("email").isNotNull())
    batch = stored.unionByName(spark.createDataFrame([(UNKNOWN_EMAIL,)], "email string"))
    return S.lookup_by_key(users, "email", batch)


def children_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.children_of(_t(spark, tables_dir, M.ORDERS), "user_id", CHILD_USER_IDS)


def filter_by_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.filter_by_attributes(_t(spark, tables_dir, M.PRODUCTS), category="Electronics")


def products_in_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.products_in_price_range(_t(spark, tables_dir, M.PRODUCTS), 100.0, 200.0)


def orders_with_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.orders_with_items(_t(spark, tables_dir, M.ORDERS), _t(spark, tables_dir, M.LINES), PROFILE_USER_IDS)


def items_with_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.items_with_products(_t(spark, tables_dir, M.LINES), _t(spark, tables_dir, M.PRODUCTS), ORDER_IDS)


def reviews_with_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.reviews_with_author(
        _t(spark, tables_dir, M.REVIEWS), _t(spark, tables_dir, M.USERS), REVIEWED_PRODUCT_IDS
    )


def user_full_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.user_full_profile(
        _t(spark, tables_dir, M.USERS), _t(spark, tables_dir, M.ORDERS), _t(spark, tables_dir, M.LINES),
        _t(spark, tables_dir, M.PRODUCTS), PROFILE_USER_IDS,
    )


def avg_rating_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.avg_rating_by_product(_t(spark, tables_dir, M.REVIEWS))


def order_count_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.order_count_by_user(_t(spark, tables_dir, M.ORDERS))


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sales_by_product(_t(spark, tables_dir, M.LINES))


def recent_events(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return S.recent_events(_t(spark, tables_dir, M.EVENTS), k)


def top_rated_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    docs = D.product_documents(_t(spark, tables_dir, M.PRODUCTS), _t(spark, tables_dir, M.REVIEWS))
    return S.top_rated_products(docs, k)


def find_embedded_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.find_embedded_order(split_user_orders(spark, tables_dir).pieces, EMBEDDED_ORDER_IDS)


def buyers_of_product(spark: SparkSession, tables_dir: str, product_id: int = 5) -> DataFrame:
    return S.buyers_of_product(split_user_orders(spark, tables_dir).pieces, product_id)


# Reference SQL for the jobs above, over the shop tables as views of the same names.
LOOKUP_BY_KEY_SQL = "SELECT * FROM user_accounts WHERE id IN (3, 17, 25, 40, 999999999999)"

LOOKUP_USER_BY_EMAIL_SQL = """
SELECT * FROM user_accounts WHERE email IN (
  SELECT email FROM user_accounts WHERE id IN (3, 17, 25) AND email IS NOT NULL
  UNION ALL SELECT 'nobody@example.com')
"""

CHILDREN_OF_SQL = "SELECT * FROM purchase_orders WHERE user_id IN (3, 17, 999999999999)"

FILTER_BY_ATTRIBUTES_SQL = "SELECT * FROM catalog_products WHERE category = 'Electronics'"

PRODUCTS_IN_PRICE_RANGE_SQL = """
SELECT * FROM catalog_products WHERE NOT isnan(price) AND price >= 100.0 AND price <= 200.0
"""

ORDERS_WITH_ITEMS_SQL = """
SELECT o.id AS order_id, o.user_id, o.status, o.created_at, l.id AS item_id, l.product_id, l.quantity,
       l.unit_price, l.subtotal
FROM purchase_orders o JOIN order_lines l ON l.order_id = o.id WHERE o.user_id IN (3, 17)
"""

ITEMS_WITH_PRODUCTS_SQL = """
SELECT l.id AS item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.subtotal, p.name, p.category, p.price
FROM order_lines l JOIN catalog_products p ON l.product_id = p.id WHERE l.order_id IN (1, 2, 3, 100)
"""

REVIEWS_WITH_AUTHOR_SQL = """
SELECT r.id AS review_id, r.product_id, r.user_id, r.rating, r.review_text, r.created_at, u.name AS author_name
FROM product_reviews r JOIN user_accounts u ON r.user_id = u.id WHERE r.product_id IN (5, 7)
"""

USER_FULL_PROFILE_SQL = """
SELECT u.id AS user_id, u.name, u.email, o.id AS order_id, o.status, l.id AS item_id, l.product_id, l.quantity,
       l.subtotal, p.name AS product_name
FROM user_accounts u JOIN purchase_orders o ON o.user_id = u.id JOIN order_lines l ON l.order_id = o.id
JOIN catalog_products p ON p.id = l.product_id
WHERE u.id IN (3, 17)
"""

AVG_RATING_BY_PRODUCT_SQL = """
SELECT product_id, avg(rating) AS avg_rating, CAST(count(*) AS BIGINT) AS review_count
FROM product_reviews WHERE product_id IS NOT NULL GROUP BY product_id
"""

ORDER_COUNT_BY_USER_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS order_count FROM purchase_orders WHERE user_id IS NOT NULL GROUP BY user_id
"""

SALES_BY_PRODUCT_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(round(sum(CAST(subtotal AS DECIMAL(38,6))), 2) AS DOUBLE) AS revenue
FROM order_lines GROUP BY product_id
"""

RECENT_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT user_id, id, timestamp, event_type, product_id FROM site_events WHERE user_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC NULLS LAST, id DESC) AS rk FROM d)
SELECT user_id, CAST(rk AS INTEGER) AS rank, id AS event_id, timestamp, event_type, product_id FROM r WHERE rk <= 50
"""

TOP_RATED_PRODUCTS_SQL = """
WITH s AS (
  SELECT p.id AS product_id, p.name, avg(r.rating) AS avg_rating, CAST(count(r.id) AS BIGINT) AS total_reviews
  FROM catalog_products p LEFT JOIN product_reviews r ON r.product_id = p.id GROUP BY p.id, p.name)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, name, avg_rating, total_reviews
FROM s ORDER BY rank LIMIT 10
"""

FIND_EMBEDDED_ORDER_SQL = """
SELECT o.user_id, o.id AS order_id, o.status, o.total_amount,
       CAST((SELECT count(*) FROM order_lines l WHERE l.order_id = o.id) AS INTEGER) AS item_count
FROM purchase_orders o JOIN user_accounts u ON o.user_id = u.id
WHERE o.id IN (1, 2, 100, 999999999999)
"""

BUYERS_OF_PRODUCT_SQL = """
SELECT DISTINCT u.id AS user_id
FROM user_accounts u JOIN purchase_orders o ON o.user_id = u.id JOIN order_lines l ON l.order_id = o.id
WHERE l.product_id = 5
"""


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers, carters and buyers of every product over the whole clickstream."""
    return funnel.product_funnel(read_table(spark, tables_dir, M.PRODUCTS), read_table(spark, tables_dir, M.EVENTS))


PRODUCT_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, product_id, event_type, timestamp AS seen FROM site_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
v AS (SELECT user_id, product_id, min(seen) AS seen FROM e WHERE event_type = 'page_view' GROUP BY ALL),
c AS (SELECT user_id, product_id, min(e.seen) AS seen FROM e JOIN v USING (user_id, product_id) WHERE event_type = 'add_to_cart' AND e.seen >= v.seen GROUP BY ALL),
b AS (SELECT DISTINCT user_id, product_id FROM e JOIN c USING (user_id, product_id) WHERE event_type = 'purchase' AND e.seen >= c.seen)
SELECT p.id AS product_id, (SELECT count(*) FROM v WHERE v.product_id = p.id) AS viewers,
       (SELECT count(*) FROM c WHERE c.product_id = p.id) AS carters, (SELECT count(*) FROM b WHERE b.product_id = p.id) AS buyers
FROM catalog_products p
"""
