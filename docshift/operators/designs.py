"""Pricing every way to embed or reference the shop's tables.

Bytes are added up per parent once: what a user's orders, their lines, reviews and events
take, what a product's and an order's do.  The largest and mean document of any design are
then sums of a few of these columns, all worked out in one pass, and the logged workload
comes down to one row for each set of tables that queries touch.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift import model as M
from docshift.functions.expressions import row_bytes

#: Where the rows of each table can live, by the names of the query log: alone or in a parent's document.
PLACES = {
    "orders": ("own", "users"),
    "order_items": ("own", "orders", "products"),
    "reviews": ("own", "users", "products"),
    "events": ("own", "users", "products"),
}
#: Bytes of a document for each logical byte of its rows, and the most a document may have.
DOCUMENT_FACTOR, DOCUMENT_LIMIT = 1.75, 16_777_216
#: Dollars for a write, for a read, and for the share of a document's GB that each read transfers.
WRITE_COST, READ_COST, TRANSFER_COST = 1.00 / 10**6, 0.30 / 10**6, 0.09 * 0.10


def designs() -> Iterator[dict[str, str]]:
    """Every choice of a place for each table."""
    return (dict(zip(PLACES, places, strict=True)) for places in product(*PLACES.values()))


def collection_of(table: str, design: Mapping[str, str]) -> str:
    """The collection in whose documents a table's rows lie."""
    while design.get(table, "own") != "own":
        table = design[table]
    return table


def _sized(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Per possible collection its root rows, with the bytes that each table adds to them."""
    rows = {}
    for name, table in M.LOG_NAMES.items():
        keys = [c for c in ("id", "user_id", "product_id", "order_id") if c in tables[table].columns]
        rows[name] = tables[table].select(*keys, row_bytes(tables[table].schema).alias(name))

    def within(parents: DataFrame, children: DataFrame, key: str, *names: str) -> DataFrame:
        inside = children.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(*(F.sum(n).alias(n) for n in names))
        return parents.join(inside, "id", "left").fillna(0, list(names))

    orders = within(rows["orders"], rows["order_items"], "order_id", "order_items")
    users, goods = within(rows["users"], orders, "user_id", "orders", "order_items"), within(rows["products"], rows["order_items"], "product_id", "order_items")
    for name in ("reviews", "events"):
        users, goods = within(users, rows[name], "user_id", name), within(goods, rows[name], "product_id", name)
    return {**rows, "users": users, "products": goods, "orders": orders}


def document_sizes(tables: Mapping[str, DataFrame]) -> dict[tuple[str, ...], tuple[float, float]]:
    """Largest and mean document by the tables that it holds, its own first."""
    sizes = {}
    for name, rows in _sized(tables).items():
        others = [c for c in PLACES if c in rows.columns and c != name]
        kinds = [(name, *some) for n in range(len(others) + 1) for some in combinations(others, n)]
        total = lambda kind: sum((F.col(c) for c in kind[1:]), F.col(kind[0]))
        found = rows.agg(*(f(total(kind)) for kind in kinds for f in (F.max, F.avg))).first()
        for i, kind in enumerate(kinds):
            sizes[kind] = tuple(DOCUMENT_FACTOR * (x or 0) for x in found[2 * i : 2 * i + 2])
    return sizes


def compare_designs(tables: Mapping[str, DataFrame], log: DataFrame, decisions: DataFrame) -> DataFrame:
    """Largest document and cost of the logged workload under each design.

    ``best`` marks the cheapest of those whose documents all fit, ``advised`` the one that
    ``decisions`` (an embed or reference strategy for each parent and child) describe.
    """
    sizes = document_sizes(tables)
    used = F.array_sort(F.array_intersect("tables", F.array(*map(F.lit, M.LOG_NAMES))))
    queries = log.groupBy(used.alias("tables"), "is_write").count().collect()
    advised = dict.fromkeys(PLACES, "own")
    for r in decisions.where("strategy = 'embed'").collect():
        advised[M.TABLE_TO_LOG_NAME[r.child_table]] = M.TABLE_TO_LOG_NAME[r.parent_table]

    rows = []
    for design in designs():
        held = {c: (c, *(t for t in PLACES if t != c and collection_of(t, design) == c)) for c in M.LOG_NAMES if collection_of(c, design) == c}
        read = {c: READ_COST + TRANSFER_COST * sizes[kind][1] / 1024**3 for c, kind in held.items()}
        cost = 0.0
        for q in queries:
            touched = sorted({collection_of(t, design) for t in q.tables})
            cost += q["count"] * sum(WRITE_COST if q.is_write else read[c] for c in touched)
        largest = max(sizes[kind][0] for kind in held.values())
        rows.append((*design.values(), float(largest), largest <= DOCUMENT_LIMIT, cost, design == advised))
    cheapest = min((r[6] for r in rows if r[5]), default=None)
    rows = [(*r[:7], r[5] and r[6] == cheapest, r[7]) for r in rows]
    columns = ", ".join(f"{t}_in string" for t in PLACES)
    return log.sparkSession.createDataFrame(rows, f"{columns}, largest_document double, fits boolean, cost double, best boolean, advised boolean")
