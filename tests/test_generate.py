"""Generated tables keep their promised domains, keys and references, and the same
seed gives the same rows at any partition count."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest

from docshift.operators import generate as G

USERS, PRODUCTS, ORDERS, REVIEWS, EVENTS = 300, 40, 700, 500, 900


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def shop(spark):
    users = G.generate_users(spark, USERS, 7)
    products = G.generate_products(spark, PRODUCTS, 7)
    base = G.generate_orders_base(spark, ORDERS, USERS, 7)
    items = G.generate_order_items(base, products, 7)
    orders = G.generate_orders(base, items)
    reviews = G.generate_reviews(spark, REVIEWS, USERS, PRODUCTS, 7)
    events = G.generate_events(spark, EVENTS, USERS, PRODUCTS, 7)
    frames = {"users": users, "products": products, "orders": orders, "items": items,
              "reviews": reviews, "events": events}
    return {k: [r.asDict() for r in v.collect()] for k, v in frames.items()}


def _in_days(value: dt.date, start: dt.date, days: int) -> bool:
    return start <= value <= start + dt.timedelta(days=days)


def test_users(shop):
    users = shop["users"]
    assert sorted(u["id"] for u in users) == list(range(1, USERS + 1))
    assert len({u["email"] for u in users}) == USERS
    for u in users:
        first, last = u["name"].split(" ")
        assert first in G.FIRST_NAMES and last in G.LAST_NAMES
        assert u["email"] == f"{first.lower()}.{last.lower()}{u['id']}@example.com"
        assert u["country"] in G.COUNTRIES and 18 <= u["age"] <= 65
        assert _in_days(u["created_at"], dt.date(2021, 1, 1), 900)


def test_products(shop):
    products = shop["products"]
    assert sorted(p["id"] for p in products) == list(range(1, PRODUCTS + 1))
    for p in products:
        adjective, noun, number = p["name"].split(" ")
        assert adjective in G.ADJECTIVES and noun in G.NOUNS and number == str(p["id"])
        assert p["category"] in G.CATEGORIES
        assert 5.0 <= p["price"] <= 500.0 and round(p["price"], 2) == p["price"]
        assert 0 <= p["stock"] <= 500
        assert _in_days(p["created_at"], dt.date(2021, 1, 1), 900)


def test_orders_and_items(shop):
    orders, items = shop["orders"], shop["items"]
    price = {p["id"]: p["price"] for p in shop["products"]}
    assert sorted(o["id"] for o in orders) == list(range(1, ORDERS + 1))
    assert [i["id"] for i in sorted(items, key=lambda i: i["id"])] == list(range(1, len(items) + 1))
    by_order = defaultdict(list)
    for i in sorted(items, key=lambda i: i["id"]):
        by_order[i["order_id"]].append(i)
    assert [i["order_id"] for i in sorted(items, key=lambda i: i["id"])] == sorted(i["order_id"] for i in items)
    for o in orders:
        lines = by_order[o["id"]]
        assert 1 <= len(lines) <= min(5, PRODUCTS)
        assert len({i["product_id"] for i in lines}) == len(lines)
        assert 1 <= o["user_id"] <= USERS and o["status"] in G.ORDER_STATUSES
        assert _in_days(o["created_at"], dt.date(2022, 1, 1), 730)
        assert o["total_amount"] == pytest.approx(round(sum(i["subtotal"] for i in lines), 2), abs=1e-9)
    for i in items:
        assert 1 <= i["quantity"] <= 4
        assert i["unit_price"] == price[i["product_id"]]
        assert i["subtotal"] == round(i["unit_price"] * i["quantity"], 2)


def test_reviews_and_events(shop):
    assert sorted(r["id"] for r in shop["reviews"]) == list(range(1, REVIEWS + 1))
    for r in shop["reviews"]:
        assert 1 <= r["user_id"] <= USERS and 1 <= r["product_id"] <= PRODUCTS
        assert 1 <= r["rating"] <= 5 and r["review_text"] in G.REVIEW_TEXTS
        assert _in_days(r["created_at"], dt.date(2022, 1, 1), 730)
    assert sorted(e["id"] for e in shop["events"]) == list(range(1, EVENTS + 1))
    start = dt.datetime(2022, 1, 1)
    for e in shop["events"]:
        assert 1 <= e["user_id"] <= USERS and e["event_type"] in G.EVENT_TYPES
        if e["event_type"] in G.PRODUCT_EVENTS:
            assert 1 <= e["product_id"] <= PRODUCTS
        else:
            assert e["product_id"] is None
        assert re.fullmatch(r"sess_[1-9][0-9]{3}", e["session_id"])
        assert start <= e["timestamp"] <= start + dt.timedelta(days=730, seconds=86400)
        ip = re.fullmatch(r'\{"ip":"([0-9.]+)"\}', e["metadata"]).group(1)
        octets = [int(x) for x in ip.split(".")]
        assert len(octets) == 4 and all(0 <= x <= 255 for x in octets)
        assert octets[0] == 10 or (octets[0] == 172 and 16 <= octets[1] <= 31) or octets[:2] == [192, 168]


def test_same_seed_same_rows_at_any_partition_count(spark):
    one = G.generate_users(spark, 200, 3)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = G.generate_users(spark, 200, 3).repartition(5)
        base = G.generate_orders_base(spark, 150, 200, 3).repartition(7)
        items = G.generate_order_items(base, G.generate_products(spark, 30, 3).repartition(2), 3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert _rows(one) == _rows(again)
    reference = G.generate_order_items(G.generate_orders_base(spark, 150, 200, 3), G.generate_products(spark, 30, 3), 3)
    assert _rows(items) == _rows(reference)
    assert _rows(G.generate_users(spark, 200, 4)) != _rows(one)


def test_small_catalog_caps_lines_per_order(spark):
    base = G.generate_orders_base(spark, 60, 10, 1)
    items = G.generate_order_items(base, G.generate_products(spark, 2, 1), 1).collect()
    per_order = defaultdict(set)
    for i in items:
        per_order[i["order_id"]].add(i["product_id"])
    assert len(per_order) == 60 and all(1 <= len(p) <= 2 for p in per_order.values())


@pytest.mark.parametrize("share", [0.02, 1 / 3, 0.9])
def test_the_largest_parent_has_the_share_asked_for(spark, share):
    counts = [r["count"] for r in G.generate_orders_base(spark, 20_000, USERS, 7, share).groupBy("user_id").count().orderBy("user_id").collect()]
    assert counts[0] == max(counts) == pytest.approx(20_000 * share, rel=0.1)
    users = G.generate_orders_base(spark, 20_000, USERS, 7, share).agg({"user_id": "max"}).first()[0]
    assert users <= USERS
    few, many = (G.generate_orders_base(spark.newSession(), 500, USERS, 7, share).repartition(n) for n in (1, 7))
    assert _rows(few) == _rows(many)
