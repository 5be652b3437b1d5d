"""The marketplace import against a row-by-row Python reading of the raw export."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from docshift.plans import marketplace as jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request, sf001, odd):
    folder = sf001 if request.param == "sf0.01" else odd
    tables = {
        t: pq.read_table(os.path.join(folder, f"{t}.parquet")).to_pylist()
        for t in ("mkt_customers", "mkt_products", "mkt_orders", "mkt_order_items", "mkt_reviews")
    }
    return folder, tables


def _dense_ids(values):
    return {v: i for i, v in enumerate(sorted(values), start=1)}


def _round2(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _timestamp_date(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})", text)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups())).date()
    except ValueError:
        return None


def _title_runs(text: str) -> str:
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), text)


def test_conform_users(spark, raw):
    folder, t = raw
    got = {r["customer_id"]: r.asDict() for r in jobs.conform_users(spark, folder).collect()}
    ids = _dense_ids(c["customer_id"] for c in t["mkt_customers"])
    assert len(got) == len(t["mkt_customers"])
    for c in t["mkt_customers"]:
        u = got[c["customer_id"]]
        assert u["id"] == ids[c["customer_id"]]
        assert u["name"] == "User_" + c["customer_unique_id"][:8]
        assert u["email"] == f"user{u['id']}@example.com"
        assert u["country"] == (c["customer_state"] if c["customer_state"] is not None else "BR")
        assert dt.date(2021, 1, 1) <= u["created_at"] <= dt.date(2022, 12, 30)
        assert u["age"] is None


def test_conform_products(spark, raw):
    folder, t = raw
    got = {r["product_id"]: r.asDict() for r in jobs.conform_products(spark, folder).collect()}
    ids = _dense_ids(p["product_id"] for p in t["mkt_products"])
    assert len(got) == len(t["mkt_products"])
    for p in t["mkt_products"]:
        c = got[p["product_id"]]
        assert c["id"] == ids[p["product_id"]]
        assert c["name"] == "Product_" + p["product_id"][:8]
        category = p["product_category_name"] if p["product_category_name"] is not None else "general"
        assert c["category"] == _title_runs(category.replace("_", " ")), p
        assert 5.0 <= c["price"] <= 500.0 and _round2(c["price"]) == c["price"]
        assert 0 <= c["stock"] <= 499
        assert dt.date(2021, 1, 1) <= c["created_at"] <= dt.date(2022, 12, 30)


def test_title_runs_examples():
    assert _title_runs("tools-hardware 2nd") == "Tools-Hardware 2Nd"
    assert _title_runs("general") == "General"


def test_conform_orders(spark, raw):
    folder, t = raw
    got = {r["order_id"]: r.asDict() for r in jobs.conform_orders(spark, folder).collect()}
    users = _dense_ids(c["customer_id"] for c in t["mkt_customers"])
    ids = _dense_ids(o["order_id"] for o in t["mkt_orders"])
    assert len(got) == len(t["mkt_orders"])
    for o in t["mkt_orders"]:
        c = got[o["order_id"]]
        assert c["id"] == ids[o["order_id"]]
        if o["customer_id"] in users:
            assert c["user_id"] == users[o["customer_id"]]
        else:
            assert 1 <= c["user_id"] <= len(users)
        assert c["status"] == (o["order_status"] if o["order_status"] is not None else "delivered")
        assert c["created_at"] == (_timestamp_date(o["order_purchase_timestamp"]) or dt.date(2022, 1, 1)), o
        assert 20.0 <= c["total_amount"] <= 800.0


def test_conform_order_items(spark, raw):
    folder, t = raw
    orders = _dense_ids(o["order_id"] for o in t["mkt_orders"])
    products = _dense_ids(p["product_id"] for p in t["mkt_products"])
    kept = [i for i in t["mkt_order_items"] if i["order_id"] in orders and i["product_id"] in products]
    want = sorted(
        (orders[i["order_id"]], i["order_item_id"], products[i["product_id"]],
         50.0 if i["price"] is None or math.isnan(i["price"]) else _round2(i["price"]))
        for i in kept
    )
    got = sorted((r.asDict() for r in jobs.conform_order_items(spark, folder).collect()), key=lambda r: r["id"])
    assert [r["id"] for r in got] == list(range(1, len(want) + 1))
    assert sorted((r["order_id"], r["product_id"], r["unit_price"]) for r in got) == sorted(
        (w[0], w[2], w[3]) for w in want
    )
    keys = [(r["order_id"], r["product_id"]) for r in got]
    assert [k[0] for k in keys] == sorted(k[0] for k in keys)
    for r in got:
        assert 1 <= r["quantity"] <= 3
        assert r["subtotal"] == _round2(r["unit_price"] * r["quantity"])


def test_conform_reviews(spark, raw):
    folder, t = raw
    rows = t["mkt_reviews"]
    got = sorted((r.asDict() for r in jobs.conform_reviews(spark, folder).collect()), key=lambda r: r["id"])
    assert len(got) == len(rows)

    def order_key(r):
        fields = (r["review_id"], r["order_id"], r["review_creation_date"], r["review_comment_message"])
        return tuple((v is not None, v or "") for v in fields)

    for review, c in zip(sorted(rows, key=order_key), got):
        score = review["review_score"]
        if score is None or math.isnan(score):
            rating = 3
        else:
            rating = min(5, max(1, math.trunc(score)))
        assert c["rating"] == rating, review
        text = review["review_comment_message"]
        assert c["review_text"] == ("No comment" if text is None else text[:200])
        created = review["review_creation_date"]
        m = re.match(r"(\d{4}-\d{2}-\d{2})[ T]\d{2}:\d{2}", created) if created else None
        day = None
        if m:
            try:
                day = dt.date.fromisoformat(m.group(1))
            except ValueError:
                day = None
        assert c["created_at"] == (day or dt.date(2022, 6, 1)), review


def test_marketplace_events(spark, raw):
    folder, t = raw
    users, products = len(t["mkt_customers"]), len(t["mkt_products"])
    events = [r.asDict() for r in jobs.marketplace_events(spark, folder).collect()]
    assert sorted(e["id"] for e in events) == list(range(1, 3 * len(t["mkt_orders"]) + 1))
    start = dt.datetime(2022, 1, 1)
    for e in events:
        assert 1 <= e["user_id"] <= users
        if e["event_type"] in ("page_view", "add_to_cart", "purchase"):
            assert 1 <= e["product_id"] <= products
            assert e["metadata"] == f'{{"page":"/product/{e["product_id"]}"}}'
        else:
            assert e["event_type"] in ("search", "login", "logout", "wishlist")
            assert e["product_id"] is None and e["metadata"] == '{"page":"/home"}'
        assert re.fullmatch(r"sess_[1-9][0-9]{3}", e["session_id"])
        assert start <= e["timestamp"] <= start + dt.timedelta(days=600, seconds=86400)
    again = sorted(tuple(r) for r in jobs.marketplace_events(spark, folder).repartition(3).collect())
    assert again == sorted(tuple(e.values()) for e in events)
