"""Changed documents against collections built anew from the changed tables."""

from __future__ import annotations

import json
import os

import pytest

from tests.conftest import data_root
from docshift import model as M
from docshift.operators import catch_up, documents
from docshift.plans import cutover
from docshift.sources.catalog import read_catalog, read_table


def changed_rows(rows: list, log: list, key: str) -> list[dict]:
    """Plain replay: the newest entry of each row decides."""
    out, newest = {r["id"]: r.asDict() for r in rows}, {}
    for entry in log:
        if entry[key] not in newest or entry["seq"] > newest[entry[key]]["seq"]:
            newest[entry[key]] = entry
    for i, entry in newest.items():
        out.pop(i, None)
        if entry["op"] != "delete":
            out[i] = {**{c: entry[c] for c in rows[0].asDict() if c != "id"}, "id": i}
    return list(out.values())


def collections(tables: dict) -> dict:
    users, products, orders, lines, reviews = (tables[n] for n in cutover.DOCUMENT_TABLES)
    built = {
        "users": documents.user_documents(users, orders, lines, products),
        "products": documents.product_documents(products, reviews),
        "reviews": documents.review_documents(reviews, products, users),
    }
    out = {}
    for name, df in built.items():
        for r in df.collect():
            value = {k: None if k.endswith("_snapshot") and v and not any(v) else v for k, v in r.asDict().items()}
            out[name, r[0]] = repr(value)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_changed_documents_equal_a_new_export(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    tables = read_catalog(spark, tables_dir, cutover.DOCUMENT_TABLES)
    log = {n: read_table(spark, tables_dir, f"{n}_changes").collect() for n in ("user", "product", "order")}
    now = dict(tables)
    for name, entries, key in (
        (M.USERS, log["user"], "id"), (M.PRODUCTS, log["product"], "id"),
        (M.ORDERS, [e for e in log["order"] if e.line_id is None], "order_id"), (M.LINES, [e for e in log["order"] if e.line_id is not None], "line_id"),
    ):
        rows = changed_rows(tables[name].collect(), entries, key)
        now[name] = spark.createDataFrame([tuple(r[c] for c in tables[name].columns) for r in rows], tables[name].schema)
    before, after = collections(tables), collections(now)
    want = {k: "insert" if k not in before else "delete" if k not in after else "replace" for k in before | after if before.get(k) != after.get(k)}
    got = cutover.catch_up_documents(spark, tables_dir).collect()
    assert len(got) == len(want) > 0
    assert {(r.collection, r.document_key): r.action for r in got} == want


def test_written_documents_and_stale_entries(spark, tmp_path):
    # A made-up shop of two users, whose log has a late update after a delete.
    user = "id long, name string, email string, country string, created_at date, age int"
    tables = {
        M.USERS: spark.createDataFrame([(1, "Ann", None, None, None, 3), (2, "Bo", None, None, None, 4)], user),
        M.PRODUCTS: spark.createDataFrame([(7, "Lamp", "Home", 1.0, 1, None)], "id long, name string, category string, price double, stock int, created_at date"),
        M.ORDERS: spark.createDataFrame([(5, 1, "pending", 2.0, None)], "id long, user_id long, status string, total_amount double, created_at date"),
        M.LINES: spark.createDataFrame([(9, 5, 7, 1, 1.0, 1.0)], "id long, order_id long, product_id long, quantity int, unit_price double, subtotal double"),
        M.REVIEWS: spark.createDataFrame([(3, 2, 7, 5, "ok", None)], "id long, user_id long, product_id long, rating int, review_text string, created_at date"),
    }
    log = spark.createDataFrame([(4, "delete", 2, None), (3, "update", 2, "late"), (4, "delete", 2, None), (5, "insert", 8, "Cy")], "seq long, op string, id long, name string")
    changes = {M.USERS: catch_up.latest_changes(log.selectExpr("*", "'' email", "'' country", "date(null) created_at", "1 age"), "id", tables[M.USERS].columns[1:])}
    done = cutover.write_changed_documents(spark, catch_up.changed_documents(tables, changes), str(tmp_path))
    assert {tuple(r) for r in done.collect()} == {("users", 2, "delete"), ("users", 8, "insert"), ("reviews", 3, "replace")}
    read = lambda folder: [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/{folder}").collect()]
    assert read("users/deletes") == [{"user_id": 2}]
    assert read("users/upserts")[0]["name"] == "Cy" and read("reviews/upserts")[0]["product_snapshot"]["name"] == "Lamp"


def test_streamed_order_changes_equal_one_batch(spark, sf001, tmp_path):
    tables = read_catalog(spark, sf001, cutover.DOCUMENT_TABLES)
    log = read_table(spark, sf001, "order_changes")
    inbox, rows = f"{tmp_path}/inbox", lambda df: sorted(repr(r) for r in df.collect())
    stream = lambda: spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(inbox)
    # The newest changes come first, and some again after a restart.
    log.where("seq % 3 = 0 or op = 'delete'").repartition(2).write.parquet(f"{inbox}/first")
    cutover.sync_orders(spark, tables, stream(), str(tmp_path))
    log.where("seq % 3 > 0").write.parquet(f"{inbox}/second")
    log.where("op = 'delete'").write.parquet(f"{inbox}/third")
    streamed = cutover.sync_orders(spark, tables, stream(), str(tmp_path))
    assert rows(streamed) == rows(catch_up.changed_documents(tables, catch_up.order_changes(log, tables))["users"]) != []
