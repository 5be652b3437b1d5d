"""Document builders against a row-by-row Python reading of the source tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from docshift.plans import documents as jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, sf001, odd):
    folder = sf001 if request.param == "sf0.01" else odd
    names = ("user_accounts", "catalog_products", "purchase_orders", "order_lines", "product_reviews", "site_events")
    return folder, {t: pq.read_table(os.path.join(folder, f"{t}.parquet")).to_pylist() for t in names}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_embed_order_items(spark, source):
    folder, t = source
    names = {p["id"]: p["name"] for p in t["catalog_products"]}
    lines = defaultdict(list)
    for line in t["order_lines"]:
        lines[line["order_id"]].append(line)
    got = [r.asDict(recursive=True) for r in jobs.embed_order_items(spark, folder).collect()]
    assert len(got) == len(t["purchase_orders"])
    by_id = defaultdict(list)
    for g in got:
        by_id[g["order_id"]].append(g)
    for order in t["purchase_orders"]:
        doc = by_id[order["id"]][0]
        for c in ("user_id", "status", "total_amount", "created_at"):
            assert _same(doc[c], order[c]), (order["id"], c)
        want = [
            (x["id"], x["product_id"], x["quantity"], x["unit_price"], x["subtotal"], names.get(x["product_id"]))
            for x in sorted(lines[order["id"]], key=lambda x: x["id"])
        ]
        items = [(i["item_id"], i["product_id"], i["quantity"], i["unit_price"], i["subtotal"], i["product_name"])
                 for i in doc["items"]]
        assert len(items) == len(want), order["id"]
        for have, expected in zip(items, want):
            assert all(_same(a, b) for a, b in zip(have, expected)), (order["id"], have, expected)


def test_product_documents(spark, source):
    folder, t = source
    reviews = defaultdict(list)
    for r in t["product_reviews"]:
        reviews[r["product_id"]].append(r)
    got = {r["product_id"]: r.asDict(recursive=True) for r in jobs.product_documents(spark, folder).collect()}
    assert len(got) == len(t["catalog_products"])
    for p in t["catalog_products"]:
        s = got[p["id"]]["review_summary"]
        mine = reviews[p["id"]]
        ratings = [r["rating"] for r in mine if r["rating"] is not None]
        assert s["total_reviews"] == len(mine), p["id"]
        assert s["avg_rating"] == (pytest.approx(sum(ratings) / len(ratings)) if ratings else None), p["id"]
        dates = [r["created_at"] for r in mine if r["created_at"] is not None]
        assert s["last_updated"] == (max(dates) if dates else None), p["id"]


def test_review_documents(spark, source):
    folder, t = source
    products = {p["id"]: (p["name"], p["category"]) for p in t["catalog_products"]}
    users = {u["id"]: u["name"] for u in t["user_accounts"]}
    got = sorted((r.asDict(recursive=True) for r in jobs.review_documents(spark, folder).collect()),
                 key=lambda d: (d["review_id"], repr(d)))
    assert len(got) == len(t["product_reviews"])
    for d in got:
        p = products.get(d["product_id"])
        assert d["product_snapshot"] == ({"name": p[0], "category": p[1]} if p else None), d["review_id"]
        known = d["user_id"] is not None and d["user_id"] in users
        assert d["user_snapshot"] == ({"name": users[d["user_id"]]} if known else None), d["review_id"]


def test_event_documents(spark, source):
    folder, t = source
    got = [r.asDict() for r in jobs.event_documents(spark, folder).collect()]
    assert len(got) == len(t["site_events"])
    by_id = defaultdict(list)
    for e in t["site_events"]:
        by_id[e["id"]].append(e)
    for d in got:
        raw = by_id[d["event_id"]][0]
        try:
            parsed = json.loads(raw["metadata"]) if raw["metadata"] is not None else None
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            assert d["metadata"] is None, raw
            continue
        assert set(d["metadata"]) == set(parsed), raw
        for k, v in parsed.items():
            if isinstance(v, str):
                assert d["metadata"][k] == v, raw
