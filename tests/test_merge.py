"""Merging an export into a running shop, once and again."""

from __future__ import annotations

from pyspark.sql import functions as F

from docshift import model as M
from docshift.operators.merge import highest_id
from docshift.plans import marketplace
from docshift.sources.catalog import read_catalog, read_table


def test_second_import_adds_only_what_is_new(spark, sf001, tmp_path):
    raw = f"{tmp_path}/raw"
    for name in M.MARKET_TABLES:
        table = read_table(spark, sf001, name)
        # The first export lacks a third of the customers, and half of the orders with all of theirs.
        if name == "mkt_customers":
            table = table.where("customer_id > '5'")
        if "order_id" in table.columns:
            table = table.where("order_id > '8'")
        table.write.parquet(f"{raw}/{name}.parquet")
    first = marketplace.merge_export(spark, sf001, raw, f"{tmp_path}/first")
    shop, once = read_catalog(spark, sf001, M.SHOP_TABLES), read_catalog(spark, f"{tmp_path}/first", M.SHOP_TABLES[:5])
    for name, table in once.items():
        added = table.join(shop[name].select("id"), "id", "left_anti")
        assert table.count() == shop[name].count() + added.count() and added.count()
        assert added.agg(F.min("id")).first()[0] == highest_id(shop, name) + 1
        assert shop[name].exceptAll(table).count() == 0
    users = once[M.USERS].join(shop[M.USERS], "id", "left_anti")
    assert users.where("email <> concat('user', id, '@example.com')").count() == 0
    lines = once[M.LINES].join(shop[M.LINES], "id", "left_anti")
    assert lines.join(once[M.ORDERS].select(F.col("id").alias("order_id")), "order_id", "left_anti").count() == 0

    read_table(spark, sf001, M.EVENTS).write.parquet(f"{tmp_path}/first/{M.EVENTS}.parquet")
    same = marketplace.merge_export(spark, f"{tmp_path}/first", raw, f"{tmp_path}/same", first)
    assert same.exceptAll(first).count() == 0 == first.exceptAll(same).count()
    for name, table in read_catalog(spark, f"{tmp_path}/same", M.SHOP_TABLES[:5]).items():
        assert table.count() == once[name].count()
    more = marketplace.merge_export(spark, f"{tmp_path}/first", sf001, f"{tmp_path}/more", first)
    assert first.exceptAll(more).count() == 0 and more.count() > first.count()
    for name, table in read_catalog(spark, f"{tmp_path}/more", M.SHOP_TABLES[:5]).items():
        assert table.groupBy("id").count().where("count > 1").count() == 0
        assert once[name].exceptAll(table).count() == 0
