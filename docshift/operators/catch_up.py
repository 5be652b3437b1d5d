"""Bringing exported document collections up to date with the shop's change logs.

A log entry holds a whole row as it was after the change.  Of each row only the entry with
the highest sequence number counts, so late and repeated entries change nothing.  From the
changed rows follow the documents that may differ: a user's, when the user, one of their
orders or one of its lines changed, or a product in them was renamed; a review's, when its
product or author was.  Only those are built, once from the tables as exported and once
from the tables as changed, and compared.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift import model as M
from docshift.operators.documents import product_documents, review_documents, user_documents

#: Each collection's key.
COLLECTIONS = {"users": "user_id", "products": "product_id", "reviews": "review_id"}


def latest_changes(log: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per ``key`` the row as its newest log entry leaves it, as ``id`` and ``columns``,
    with ``deleted``."""
    newest = log.groupBy(F.col(key).alias("id")).agg(F.max_by(F.struct((F.col("op") == "delete").alias("deleted"), *columns), "seq").alias("row"))
    return newest.select("id", "row.*")


def order_changes(log: DataFrame, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The newest change of every changed order and line, by table.

    Both share a log; entries of lines have a ``line_id``.
    """
    columns = lambda name: [c for c in tables[name].columns if c != "id"]
    return {
        M.ORDERS: latest_changes(log.where("line_id is null"), "order_id", columns(M.ORDERS)),
        M.LINES: latest_changes(log.where("line_id is not null"), "line_id", columns(M.LINES)),
    }


def shop_changes(user_log: DataFrame, product_log: DataFrame, order_log: DataFrame, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The newest change of every changed row, by table."""
    logs = {M.USERS: user_log, M.PRODUCTS: product_log}
    changes = {name: latest_changes(log, "id", [c for c in tables[name].columns if c != "id"]) for name, log in logs.items()}
    return changes | order_changes(order_log, tables)


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` with changed rows replaced, new ones added and deleted ones gone."""
    stays = table.join(changes, "id", "left_anti").select(*table.columns)
    return stays.unionByName(changes.where(~F.col("deleted")).select(*table.columns))


def _renamed(before: DataFrame, changes: DataFrame, names: list[str]) -> DataFrame:
    """Ids of changed rows whose copied fields differ from before."""
    own = F.struct(*names)
    old = before.join(changes.select("id"), "id", "left_semi").select("id", own.alias("old"))
    new = changes.where(~F.col("deleted")).select("id", own.alias("new"))
    return old.join(new, "id", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("id")


def _ids(*columns: DataFrame) -> DataFrame:
    """All ids of some one-column frames, each once."""
    return reduce(DataFrame.union, columns).toDF("id").where("id is not null").distinct()


def _only(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    return table.join(ids.select(F.col("id").alias(column)), column, "left_semi").select(*table.columns)


def _compare(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``action`` and new ``document`` of each document that differs."""
    whole = F.struct(*(c for c in before.columns if c != key))
    both = before.select(key, whole.alias("old")).join(after.select(key, whole.alias("document")), key, "full")
    action = F.when(F.col("old").isNull(), "insert").when(F.col("document").isNull(), "delete").otherwise("replace")
    return both.where(~F.col("old").eqNullSafe(F.col("document"))).select(key, action.alias("action"), "document")


def _with_empty_snapshots_missing(reviews: DataFrame) -> DataFrame:
    """A snapshot without any value is the same as none."""
    def unless_empty(name: str) -> Column:
        filled = (F.col(f"{name}.{field}").isNotNull() for field in reviews.schema[name].dataType.names)
        return F.when(reduce(Column.__or__, filled), F.col(name))

    return reviews.withColumns({name: unless_empty(name) for name in ("product_snapshot", "user_snapshot")})


def changed_documents(tables: Mapping[str, DataFrame], changes: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Per collection the documents that the changes affect: its key, the ``action``
    (insert, replace or delete) and the new ``document``, null when deleted.

    ``tables`` are the shop tables as exported; ``changes`` come from :func:`shop_changes`
    and may leave tables out.
    """
    now = {name: apply_changes(df, changes[name]) if name in changes else df for name, df in tables.items()}
    nothing = tables[M.USERS].select("id").where("false")
    changed = {name: changes[name].select("id") if name in changes else nothing for name in tables}
    renamed = {
        name: _renamed(tables[name], changes[name], fields) if name in changes else nothing
        for name, fields in ((M.USERS, ["name"]), (M.PRODUCTS, ["name", "category"]))
    }

    # Orders that differ or hold a line that does, and from them their users, then and now.
    lines, both = tables[M.LINES], lambda name: tables[name].unionByName(now[name])
    orders = _ids(
        changed[M.ORDERS], _only(both(M.LINES), "id", changed[M.LINES]).select("order_id"), _only(lines, "product_id", renamed[M.PRODUCTS]).select("order_id")
    )
    users = _ids(changed[M.USERS], _only(both(M.ORDERS), "id", orders).select("user_id"))
    reviews = tables[M.REVIEWS]
    touched = _ids(*(_only(reviews, column, renamed[name]).select("id") for column, name in (("product_id", M.PRODUCTS), ("user_id", M.USERS))))
    reviews = _only(reviews, "id", touched)

    def build(shop: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        own = _only(shop[M.ORDERS], "user_id", users)
        bought = _only(shop[M.LINES], "order_id", own.select("id"))
        return {
            "users": user_documents(_only(shop[M.USERS], "id", users), own, bought, shop[M.PRODUCTS]),
            "products": product_documents(
                _only(shop[M.PRODUCTS], "id", changed[M.PRODUCTS]), _only(shop[M.REVIEWS], "product_id", changed[M.PRODUCTS])
            ),
            "reviews": _with_empty_snapshots_missing(review_documents(reviews, shop[M.PRODUCTS], shop[M.USERS])),
        }

    before, after = build(tables), build(now)
    return {name: _compare(before[name], after[name], key) for name, key in COLLECTIONS.items()}
