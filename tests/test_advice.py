"""Design decisions checked by applying their rules by hand to the measured inputs,
and the query-log patterns against a direct reading of the log."""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from docshift import model as M
from docshift.plans import advice, profiling, workload


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def _log(folder):
    return pq.read_table(os.path.join(folder, "query_log.parquet")).to_pylist()


def _expected_embedding(fanout):
    strategy = {}
    candidates = {}
    for parent, child, mean in fanout:
        if child in M.UNBOUNDED_CHILDREN or child in M.TIME_SERIES_TABLES or not mean < 50:
            strategy[(parent, child)] = "reference"
        else:
            candidates.setdefault(child, []).append((mean, parent))
    for child, options in candidates.items():
        best = min(options)
        for mean, parent in options:
            strategy[(parent, child)] = "embed" if (mean, parent) == best else "reference"
    return strategy


def test_decide_embedding(spark, folder):
    fanout = [(r[0], r[1], r[3]) for r in profiling.measure_fanout(spark, folder).collect()]
    got = {(r[0], r[1]): (r[2], r[3]) for r in advice.decide_embedding(spark, folder).collect()}
    want = _expected_embedding(fanout)
    assert got.keys() == want.keys()
    means = {(p, c): m for p, c, m in fanout}
    for edge, strategy in want.items():
        assert got[edge][1] == strategy, edge
        # measure_fanout rounds to 4 decimals; the decision keeps the exact mean.
        assert got[edge][0] == pytest.approx(means[edge], abs=5.001e-5), edge


def test_decide_snapshots(spark, folder):
    decisions = {(r[0], r[1]): r[3] for r in advice.decide_embedding(spark, folder).collect()}
    pairs = {(r[0], r[1]): r[3] for r in workload.join_pairs(spark, folder).collect()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in advice.decide_snapshots(spark, folder).collect()}
    referenced = [e for e, s in decisions.items() if s == "reference"]
    assert sorted(got) == sorted(referenced)
    for parent, child in referenced:
        ratio = pairs.get(tuple(sorted((M.TABLE_TO_LOG_NAME[parent], M.TABLE_TO_LOG_NAME[child]))), 0.0)
        forced = (parent, child) == (M.PRODUCTS, M.REVIEWS)
        assert got[(parent, child)][0] == pytest.approx(ratio)
        assert got[(parent, child)][1] == (ratio >= 0.02 or forced), (parent, child)


def test_access_patterns(spark, folder):
    log = _log(folder)
    hits = Counter()
    pair_queries = Counter()
    for q in log:
        names = set(q["tables"] or []) - {None}
        for n in names:
            hits[n] += 1
        if q["is_join"]:
            for pair in combinations(sorted(names), 2):
                pair_queries[pair] += 1

    def count(condition):
        return sum(1 for q in log if condition(set(q["tables"] or []) - {None}, q["is_join"]))

    def has(names, is_join, a, b):
        return bool(is_join) and a in names and b in names

    want = {}
    p1 = count(lambda n, j: has(n, j, "orders", "users") or has(n, j, "order_items", "orders"))
    if pair_queries[("orders", "users")] or pair_queries[("order_items", "orders")]:
        want[1] = ("user_with_orders", p1)
    heavy = hits["reviews"] > 100
    if pair_queries[("products", "reviews")] or heavy:
        want[2] = ("product_with_reviews",
                   count(lambda n, j: has(n, j, "products", "reviews") or (heavy and "reviews" in n)))
    if hits["events"]:
        want[3] = ("event_log", count(lambda n, j: "events" in n))
    if pair_queries[("order_items", "products")]:
        want[4] = ("items_with_product_snapshot", count(lambda n, j: has(n, j, "order_items", "products")))
    got = {r[0]: (r[1], r[2]) for r in workload.access_patterns(spark, folder).collect()}
    assert got == want


def test_classify_tables(spark, folder):
    log = _log(folder)
    decisions = {(r[0], r[1]): r[3] for r in advice.decide_embedding(spark, folder).collect()}
    rows = {t: pq.read_metadata(os.path.join(folder, f"{t}.parquet")).num_rows for t in M.SHOP_TABLES}
    total = sum(rows.values())
    got = {r[0]: (r[1], r[2], r[3], r[4]) for r in advice.classify_tables(spark, folder).collect()}
    assert sorted(got) == sorted(M.SHOP_TABLES)
    for table in M.SHOP_TABLES:
        name = M.TABLE_TO_LOG_NAME[table]
        touching = [q for q in log if name in (q["tables"] or [])]
        hits = len(touching)
        write_share = sum(1 for q in touching if q["is_write"]) / hits if hits else None
        schema = pq.read_schema(os.path.join(folder, f"{table}.parquet"))
        has_time = any(str(f.type).startswith("timestamp") for f in schema)
        hosts = [p for (p, c), s in decisions.items() if c == table and s == "embed"]
        embeds_into = any(p == table and s == "embed" for (p, c), s in decisions.items())
        if table in M.TIME_SERIES_TABLES or (has_time and write_share is not None and write_share > 0.60):
            model = "time-series"
        elif rows[table] <= 0.05 * total and (write_share is None or write_share <= 0.10) and not embeds_into:
            model = "key-value"
        else:
            model = "document"
        model_got, host_got, hits_got, share_got = got[table]
        assert (model_got, host_got, hits_got) == (model, hosts[0] if hosts else None, hits), table
        assert share_got == (pytest.approx(write_share) if write_share is not None else None), table
