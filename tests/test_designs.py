"""Designs priced against documents added up one by one, on a made-up shop."""

from __future__ import annotations

import pytest

from docshift import model as M
from docshift.operators import designs
from docshift.plans import advice


def test_sizes_and_costs_equal_a_plain_sum(spark):
    # A whole number has 8 bytes and a null none, so a row's size follows from its width.
    make = lambda rows, names: spark.createDataFrame(rows, ", ".join(f"{n} long" for n in names.split()))
    tables = {
        M.USERS: make([(1,), (2,)], "id"),
        M.PRODUCTS: make([(7, 0), (8, 0)], "id price"),
        M.ORDERS: make([(10, 1), (11, 1), (12, 2), (13, 99), (14, None)], "id user_id"),
        M.LINES: make([(20, 10, 7), (21, 10, 7), (22, 13, 8), (23, 99, 7), (24, 12, 99)], "id order_id product_id"),
        M.REVIEWS: make([(30, 1, 7)], "id user_id product_id"),
        M.EVENTS: make([(40 + i, 2, 8) for i in range(9)], "id user_id product_id"),
    }
    log = spark.createDataFrame(
        [(["orders", "order_items"], False), (["order_items", "orders"], False), (["users", "other"], True)], "tables array<string>, is_write boolean"
    )
    decisions = spark.createDataFrame([(M.USERS, M.ORDERS, "embed"), (M.ORDERS, M.LINES, "embed")], "parent_table string, child_table string, strategy string")
    rows = {tuple(r)[:4]: r for r in designs.compare_designs(tables, log, decisions).collect()}
    assert len(rows) == 54 and [k for k, r in rows.items() if r.advised] == [("users", "orders", "own", "own")]
    # User 1 with two orders and two lines; user 2 with an order and a line.
    nested = rows["users", "orders", "own", "own"]
    sizes = [8 + 2 * 16 + 2 * 24, 8 + 16 + 24]
    assert nested.largest_document == 1.75 * max(sizes)
    assert nested.cost == pytest.approx(2 * (0.3e-6 + 0.009 * 1.75 * sum(sizes) / 2 / 1024**3) + 1e-6, rel=1e-12)
    apart = rows["own", "own", "own", "own"]
    assert apart.largest_document == 1.75 * 24
    assert apart.cost == pytest.approx(2 * (0.6e-6 + 0.009 * 1.75 * ((4 * 16 + 8) / 5 + 24) / 1024**3) + 1e-6, rel=1e-12)
    assert rows["own", "own", "own", "users"].largest_document == 1.75 * (8 + 9 * 24)
    assert rows["own", "products", "own", "own"].largest_document == 1.75 * (16 + 3 * 24)
    assert [r.cost for r in rows.values() if r.best] == [min(r.cost for r in rows.values() if r.fits)] * sum(r.best for r in rows.values())


def test_designs_of_given_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = advice.compare_designs(spark, folder).collect()
        assert len(rows) == 54 and sum(r.advised for r in rows) == 1 and any(r.best for r in rows)
