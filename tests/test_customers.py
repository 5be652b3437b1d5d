"""Document sizes against documents encoded by hand, and collections read per query."""

from __future__ import annotations

import datetime as dt
import struct

from docshift.operators import customers as C
from docshift.operators import design as A

USERS = "id long, name string, email string, country string, created_at date, age int"
ORDERS = "id long, user_id long, status string, total_amount double, created_at date"
LINES = "id long, order_id long, product_id long, quantity int, unit_price double, subtotal double"


def bson(fields: dict) -> bytes:
    """A document of the types the shop has; an int value is a pair of width and number."""
    body = b""
    for name, value in fields.items():
        key = name.encode() + b"\0"
        if isinstance(value, bytes):
            body += b"\x07" + key + value
        elif isinstance(value, str):
            body += b"\x02" + key + struct.pack("<i", len(value.encode()) + 1) + value.encode() + b"\0"
        elif isinstance(value, tuple):
            body += b"\x10" + key + struct.pack("<i" if value[0] == 4 else "<q", value[1])
        elif isinstance(value, float):
            body += b"\x01" + key + struct.pack("<d", value)
        elif isinstance(value, dt.date):
            body += b"\x09" + key + struct.pack("<q", 0)
        elif isinstance(value, list):
            body += b"\x04" + key + bson({str(i): v for i, v in enumerate(value)})
        elif isinstance(value, dict):
            body += b"\x03" + key + bson(value)
    return struct.pack("<i", len(body) + 5) + body + b"\0"


def test_sizes_equal_encoded_documents(spark):
    day = dt.date(2024, 1, 1)
    users = [(1, "Zoë", "z@x.org", None, day, 30), (2, None, None, "DE", day, None)]
    orders = [(i, 1, "shipped" if i % 2 else None, 1.5, day) for i in range(1, 113)] + [(900, None, "pending", 1.0, day)]
    lines = [(i, 7, 5 if i % 3 else 6, 2, 1.0, None) for i in range(12)] + [(50, 8, 99, None, 1.0, 2.0), (51, 12345, 5, 1, 1.0, 1.0)]
    names = {5: "Lamp", 6: None}
    products = spark.createDataFrame(list(names.items()), "id long, name string")
    frames = [spark.createDataFrame(r, s) for r, s in ((users, USERS), (orders, ORDERS), (lines, LINES))]
    got = {r.user_id: r for r in C.document_sizes(*frames, products).collect()}
    for user_id, name, email, country, created, age in users:
        nested = [
            {
                "order_id": (8, o), "status": status, "total_amount": total, "created_at": made,
                "items": [
                    {"item_id": (8, i), "product_id": (8, p), "quantity": q and (4, q), "unit_price": price, "subtotal": sub,
                     "product_name": names.get(p)}
                    for i, order, p, q, price, sub in lines if order == o
                ],
            }
            for o, owner, status, total, made in orders if owner == user_id
        ]
        size = len(bson({"_id": b"0" * 12, "user_id": (8, user_id), "name": name, "email": email, "country": country,
                         "created_at": created, "age": age and (4, age), "orders": nested}))
        assert (got[user_id].document_bytes, got[user_id].order_count, got[user_id].over_limit) == (size, len(nested), False)
    assert C.document_sizes(*frames, products, limit=size - 1).where("over_limit").count() == 2


def test_collections_follow_embedding_and_copies(spark):
    decisions = spark.createDataFrame(
        [("user_accounts", "purchase_orders", "embed"), ("purchase_orders", "order_lines", "embed"),
         ("catalog_products", "product_reviews", "reference"), ("user_accounts", "site_events", "reference")],
        "parent_table string, child_table string, strategy string",
    )
    snapshots = spark.createDataFrame(
        [("catalog_products", "product_reviews", True), ("user_accounts", "site_events", False)],
        "parent_table string, child_table string, snapshot boolean",
    )
    log = spark.createDataFrame(
        [(["users", "orders", "order_items"],), (["orders", "users", "order_items", None, "users"],), (["reviews", "products"],),
         (["events", "users", "other"],), ([],)],
        "tables array<string>",
    )
    got = {tuple(r) for r in A.collections_per_query(log, decisions, snapshots).collect()}
    assert got == {("order_items,orders,users", 2, 1, 1), ("products,reviews", 1, 2, 1), ("events,other,users", 1, 3, 3), ("", 1, 0, 0)}
