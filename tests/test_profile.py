"""Profiling checked against column-by-column brute force in DuckDB and Python."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from docshift import model as M
from docshift.operators import profile as P
from docshift.sources.catalog import read_catalog
from tests.conftest import duckdb_views


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setting(request, spark, sf001, odd):
    folder = sf001 if request.param == "sf0.01" else odd
    return read_catalog(spark, folder, M.SOURCE_TABLES), duckdb_views(folder)


def _columns(con, table):
    return [(f'"{r[0]}"', r[1]) for r in con.execute(f"DESCRIBE {table}").fetchall()]


def _is_float(duck_type: str) -> bool:
    return duck_type in ("DOUBLE", "FLOAT")


def test_profile_tables(setting):
    tables, con = setting
    got = {r["table_name"]: (r["rows"], r["columns"], r["bytes"]) for r in P.profile_tables(tables).collect()}
    for table in M.SOURCE_TABLES:
        cols = _columns(con, table)
        parts = []
        for name, kind in cols:
            if kind == "VARCHAR":
                parts.append(f"coalesce(strlen({name}), 0)")
            elif kind == "VARCHAR[]":
                parts.append(f"coalesce(list_sum(list_transform({name}, lambda x: coalesce(strlen(x), 0))), 0)")
            elif _is_float(kind):
                parts.append(f"CASE WHEN {name} IS NULL OR isnan({name}) THEN 0 ELSE 8 END")
            else:
                parts.append(f"CASE WHEN {name} IS NULL THEN 0 ELSE 8 END")
        rows, size = con.execute(f"SELECT count(*), coalesce(sum({' + '.join(parts)}), 0) FROM {table}").fetchone()
        assert got[table] == (rows, len(cols), size), table


def _half_up_ratio(part: int, rows: int) -> float:
    if not rows:
        return 0.0
    exact = Decimal(part) / Decimal(rows)
    return float(exact.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def test_profile_nulls_and_cardinality(setting):
    tables, con = setting
    nulls = {(r[0], r[1]): (r[2], r[3]) for r in P.profile_nulls(tables).collect()}
    distinct = {(r[0], r[1]): (r[2], r[3]) for r in P.profile_cardinality(tables).collect()}
    for table in M.SOURCE_TABLES:
        rows = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        for name, kind in _columns(con, table):
            value = f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END" if _is_float(kind) else name
            n, d = con.execute(f"SELECT count(*) FILTER (WHERE ({value}) IS NULL), count(DISTINCT {value}) FROM {table}").fetchone()
            key = (table, name.strip('"'))
            assert nulls[key] == (n, pytest.approx(_half_up_ratio(n, rows))), key
            assert distinct[key] == (d, pytest.approx(_half_up_ratio(d, rows))), key


_PATTERNS = [
    ("long", lambda v: re.fullmatch(r"-?[0-9]+", v) is not None and -(2**63) <= int(v) < 2**63),
    ("double", lambda v: re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?", v) is not None),
    ("boolean", lambda v: v.lower() in ("true", "false")),
    ("date", lambda v: _parses(v, r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")),
    ("timestamp", lambda v: _parses(v.replace("T", " ", 1) if re.fullmatch(r"\d{4}-\d{2}-\d{2}T.*", v) else v,
                                    r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S")),
]


def _parses(v: str, shape: str, fmt: str) -> bool:
    if re.fullmatch(shape, v) is None:
        return False
    try:
        dt.datetime.strptime(v, fmt)
        return True
    except ValueError:
        return False


def test_infer_column_types(setting):
    tables, con = setting
    got = {(r[0], r[1]): r[2] for r in P.infer_column_types(tables).collect()}
    for table in M.SOURCE_TABLES:
        for name, kind in _columns(con, table):
            if kind != "VARCHAR":
                continue
            values = [r[0] for r in con.execute(f"SELECT DISTINCT {name} FROM {table} WHERE {name} IS NOT NULL").fetchall()]
            expected = "string"
            if values:
                expected = next((t for t, fits in _PATTERNS if all(fits(v) for v in values)), "string")
            assert got[(table, name.strip('"'))] == expected, (table, name)


def test_infer_types_of_made_up_text(spark):
    # Made-up text columns, one per inferred type, plus spaces and an impossible date.
    rows = [
        ("007", "1.5", "TRUE", "2022-02-28", "2022-01-01T10:11:12", " 5", "2022-02-30", None),
        ("-12", "2e3", "false", "2023-12-31", "2022-01-01 00:00:00", "6", "2022-01-01", None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string, h string")
    got = {r[0]: r[1] for r in P.infer_text_types(df).collect()}
    assert got == {"a": "long", "b": "double", "c": "boolean", "d": "date", "e": "timestamp",
                   "f": "string", "g": "string", "h": "string"}


def test_primary_key_threshold_is_strict(spark):
    # 19 distinct ids in 20 rows is exactly 0.95: not a key; 20 in 20 is.
    ids = [(i,) for i in range(19)] + [(0,)]
    tables = {"t": spark.createDataFrame(ids, "id bigint"), "u": spark.createDataFrame([(i,) for i in range(20)], "id bigint"),
              "empty": spark.createDataFrame([], "id bigint")}
    got = {r[0]: r[3] for r in P.detect_primary_keys(tables, {"t": "id", "u": "id", "empty": "id"}).collect()}
    assert got == {"t": False, "u": True, "empty": False}


def test_empty_table_profiles_to_zero(spark):
    tables = {"empty": spark.createDataFrame([], "id bigint, name string, price double")}
    assert [tuple(r) for r in P.profile_tables(tables).collect()] == [("empty", 0, 3, 0)]
    assert sorted(tuple(r) for r in P.profile_nulls(tables).collect()) == [
        ("empty", "id", 0, 0.0), ("empty", "name", 0, 0.0), ("empty", "price", 0, 0.0)]


def _lowest_at_rank(sorted_counts, p):
    needed = p * len(sorted_counts)
    for i, v in enumerate(sorted_counts, start=1):
        if i >= needed:
            return v
    return sorted_counts[-1]


def test_fanout_skew_matches_brute_force(setting):
    tables, con = setting
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in P.fanout_skew(tables, M.SHOP_EDGES).collect()}
    assert len(got) == len(M.SHOP_EDGES)
    for e in M.SHOP_EDGES:
        counts = sorted(
            n for (n,) in con.execute(
                f"SELECT count(*) FROM {e.child} c WHERE c.{e.column} IN "
                f"(SELECT {e.parent_column} FROM {e.parent} WHERE {e.parent_column} IS NOT NULL) "
                f"GROUP BY c.{e.column}"
            ).fetchall()
        )
        parents, matched, p50, p99, top, share = got[(e.parent, e.child, e.column)]
        assert (parents, matched) == (len(counts), sum(counts)), e
        if counts:
            assert top == counts[-1], e
            assert share == pytest.approx(_half_up_ratio(counts[-1], sum(counts))), e
            # With fewer parents than the sketch accuracy the percentiles are exact.
            assert (p50, p99) == (_lowest_at_rank(counts, 0.5), _lowest_at_rank(counts, 0.99)), e
        else:
            assert (p50, p99, top, share) == (0, 0, 0, 0.0), e


def test_detect_foreign_keys_matches_brute_force(setting):
    tables, con = setting
    got = {(r[0], r[1]): (r[2], r[3]) for r in P.detect_foreign_keys(tables, M.DECLARED_EDGES, M.DECLARED_KEYS).collect()}
    primary = {(r[0], r[1]) for r in P.detect_primary_keys(tables, M.DECLARED_KEYS).collect() if r[3]}
    want = {}
    for table in M.SOURCE_TABLES:
        for name, _ in _columns(con, table):
            column = name.strip('"')
            if not column.endswith("_id") or (table, column) in primary:
                continue
            target = P.referenced_table(table, column, list(tables), M.DECLARED_EDGES)
            if target is None:
                want[(table, column)] = (None, None)
                continue
            parent_column = next(
                (e.parent_column for e in M.DECLARED_EDGES if e.child == table and e.column == column),
                M.DECLARED_KEYS.get(target, "id"),
            )
            n, found = con.execute(
                f"SELECT count(*), count(*) FILTER (WHERE k IN (SELECT {parent_column} FROM {target})) "
                f"FROM (SELECT DISTINCT {name} AS k FROM {table} WHERE {name} IS NOT NULL)"
            ).fetchone()
            want[(table, column)] = (target, _half_up_ratio(found, n) if n else None)
    assert got.keys() == want.keys()
    for key, (target, ratio) in want.items():
        assert got[key][0] == target, key
        assert got[key][1] == (pytest.approx(ratio) if ratio is not None else None), key


def test_approx_cardinality_within_stated_error(setting):
    tables, con = setting
    shop = {t: tables[t] for t in M.SHOP_TABLES + (M.QUERY_LOG,)}
    got = {(r[0], r[1]): (r[2], r[3]) for r in P.profile_cardinality(shop, approx=True, skip_arrays=True).collect()}
    expected_keys = set()
    for table in shop:
        rows = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        for name, kind in _columns(con, table):
            if kind.endswith("[]"):
                continue
            key = (table, name.strip('"'))
            expected_keys.add(key)
            value = f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END" if _is_float(kind) else name
            exact = con.execute(f"SELECT count(DISTINCT {value}) FROM {table}").fetchone()[0]
            approx, ratio = got[key]
            if exact < 100:
                assert abs(approx - exact) <= 5, (key, approx, exact)
            else:
                assert abs(approx - exact) <= 0.15 * exact, (key, approx, exact)
            assert ratio == pytest.approx(_half_up_ratio(approx, rows)), key
    assert set(got) == expected_keys
