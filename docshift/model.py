"""The shop data model: table names, keys, foreign-key edges and query-log names.

Operators take these as arguments; this module is the preset for the online shop
the library was built for.  Other schemas pass their own specs.
"""

from __future__ import annotations

from dataclasses import dataclass

USERS = "user_accounts"
PRODUCTS = "catalog_products"
ORDERS = "purchase_orders"
LINES = "order_lines"
REVIEWS = "product_reviews"
EVENTS = "site_events"
QUERY_LOG = "query_log"

# The six canonical shop tables, in the order reports list them.
SHOP_TABLES = (USERS, PRODUCTS, ORDERS, LINES, REVIEWS, EVENTS)

# The raw marketplace export, in import order.
MARKET_TABLES = ("mkt_customers", "mkt_products", "mkt_orders", "mkt_order_items", "mkt_reviews")

# Every source table that profiling covers.
SOURCE_TABLES = SHOP_TABLES + (QUERY_LOG,) + MARKET_TABLES


@dataclass(frozen=True)
class Edge:
    """A declared foreign key: child.column refers to parent.parent_column."""

    child: str
    column: str
    parent: str
    parent_column: str


# The eleven declared foreign keys of the shop and the marketplace export.
DECLARED_EDGES = (
    Edge(ORDERS, "user_id", USERS, "id"),
    Edge(REVIEWS, "user_id", USERS, "id"),
    Edge(EVENTS, "user_id", USERS, "id"),
    Edge(LINES, "order_id", ORDERS, "id"),
    Edge(LINES, "product_id", PRODUCTS, "id"),
    Edge(REVIEWS, "product_id", PRODUCTS, "id"),
    Edge(EVENTS, "product_id", PRODUCTS, "id"),
    Edge("mkt_orders", "customer_id", "mkt_customers", "customer_id"),
    Edge("mkt_order_items", "order_id", "mkt_orders", "order_id"),
    Edge("mkt_reviews", "order_id", "mkt_orders", "order_id"),
    Edge("mkt_order_items", "product_id", "mkt_products", "product_id"),
)

# The seven shop edges whose fan-out drives embedding decisions, parent first.
SHOP_EDGES = (
    Edge(ORDERS, "user_id", USERS, "id"),
    Edge(REVIEWS, "user_id", USERS, "id"),
    Edge(EVENTS, "user_id", USERS, "id"),
    Edge(LINES, "order_id", ORDERS, "id"),
    Edge(LINES, "product_id", PRODUCTS, "id"),
    Edge(REVIEWS, "product_id", PRODUCTS, "id"),
    Edge(EVENTS, "product_id", PRODUCTS, "id"),
)

# Declared key columns: id of the shop tables, the log's query id, and the first
# column of each marketplace table.
DECLARED_KEYS = {
    USERS: "id",
    PRODUCTS: "id",
    ORDERS: "id",
    LINES: "id",
    REVIEWS: "id",
    EVENTS: "id",
    QUERY_LOG: "query_id",
    "mkt_customers": "customer_id",
    "mkt_products": "product_id",
    "mkt_orders": "order_id",
    "mkt_order_items": "order_id",
    "mkt_reviews": "review_id",
}

# Names the query log uses for the shop tables.
LOG_NAMES = {
    "users": USERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": LINES,
    "reviews": REVIEWS,
    "events": EVENTS,
}
TABLE_TO_LOG_NAME = {table: name for name, table in LOG_NAMES.items()}

# Children that are never embedded: reviews grow without bound, events are a time series.
UNBOUNDED_CHILDREN = (REVIEWS,)
TIME_SERIES_TABLES = (EVENTS,)

# Allowed values of the document validators.
ORDER_STATUSES = ("pending", "shipped", "delivered", "cancelled")
EVENT_TYPES = ("page_view", "add_to_cart", "purchase", "search", "login", "logout")
