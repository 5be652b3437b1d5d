"""Storage, cost and provider figures recomputed by hand from exact counts."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest

from docshift import model as M
from docshift.operators import profile as P
from docshift.plans import advice
from docshift.sources.catalog import read_catalog
from tests.conftest import duckdb_views

# Provider rates: $/GB stored, $/M reads, $/M writes, $/GB network.
RATES = [
    ("AWS", 0.25, 0.30, 1.00, 0.09),
    ("Azure", 0.25, 0.35, 1.10, 0.087),
    ("GCP", 0.23, 0.28, 0.95, 0.085),
    ("DigitalOcean", 0.20, 0.0, 0.0, 0.01),
]


def _round(x: float, digits: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def measured(request, spark, sf001, odd):
    folder = sf001 if request.param == "sf0.01" else odd
    tables = read_catalog(spark, folder, M.SHOP_TABLES)
    raw = {r["table_name"]: r["bytes"] for r in P.profile_tables(tables).collect()}
    con = duckdb_views(folder)
    r, w, days = con.execute(
        "SELECT count(*) FILTER (WHERE NOT is_write), count(*) FILTER (WHERE is_write), "
        "date_diff('day', min(CAST(ts AS DATE)), max(CAST(ts AS DATE))) + 1 FROM query_log"
    ).fetchone()
    reads, writes = r * 30 // days, w * 30 // days
    egress = reads * 2.5 * 0.10 / (1024.0 * 1024.0)
    return folder, raw, reads, writes, egress


def test_estimate_storage(spark, measured):
    folder, raw, *_ = measured
    got = {row[0]: tuple(row[1:]) for row in advice.estimate_storage(spark, folder).collect()}
    for name, size in list(raw.items()) + [("total", sum(raw.values()))]:
        document = size * 1.25 * 1.4 / 1024**3
        want = (size, _round(size / 1024**2, 2), _round(document, 4), _round(document * 0.15, 4),
                _round(document * 1.15, 4))
        assert got[name][0] == want[0], name
        assert got[name][1:] == pytest.approx(want[1:], abs=1e-9), name


def test_cost_breakdown_and_providers(spark, measured):
    folder, raw, reads, writes, egress = measured
    g = sum(raw.values()) * 1.25 * 1.4 / 1024**3 * 1.15
    storage, read, write, egress_cost = g * 0.25, reads / 1e6 * 0.30, writes / 1e6 * 1.00, egress * 0.09
    total = storage + read + write + egress_cost
    baseline = g * 0.10 + (reads + writes) / 1e6 * 0.20 + 0.12 * 730
    savings = baseline - total
    want = [_round(x, 4) for x in (storage, read, write, egress_cost, total, baseline, savings)]
    want.append(_round(savings / baseline * 100, 2) if baseline else 0.0)
    (row,) = advice.cost_breakdown(spark, folder).collect()
    assert list(row) == pytest.approx(want, abs=1e-9)

    costs = [(name, g * s + reads / 1e6 * rr + writes / 1e6 * ww + egress * n) for name, s, rr, ww, n in RATES]
    cheapest = min(range(len(costs)), key=lambda i: (costs[i][1], i))
    got = {row[0]: (row[1], row[2]) for row in advice.compare_providers(spark, folder).collect()}
    assert got == {name: (pytest.approx(_round(c, 4), abs=1e-9), i == cheapest) for i, (name, c) in enumerate(costs)}


def test_cost_by_table(spark, measured):
    folder, raw, reads, writes, egress = measured
    g = sum(raw.values()) * 1.25 * 1.4 / 1024**3 * 1.15
    total = g * 0.25 + reads / 1e6 * 0.30 + writes / 1e6 * 1.00 + egress * 0.09
    con = duckdb_views(folder)
    rows = {t: con.execute(f"SELECT count(*) FROM {t}").fetchone()[0] for t in M.SHOP_TABLES}
    hits = dict(con.execute("SELECT name, count(*) FROM (SELECT unnest(tables) AS name FROM query_log) GROUP BY name").fetchall())
    got = {r[0]: tuple(r[1:]) for r in advice.cost_by_table(spark, folder).collect()}
    assert sorted(got) == sorted(M.SHOP_TABLES)
    for t in M.SHOP_TABLES:
        share = _round(total * rows[t] / sum(rows.values()), 4) if sum(rows.values()) else 0.0
        want = (rows[t], _round(raw[t] / 1024.0, 1), _round(raw[t] * 1.25 * 1.4 / 1024.0, 1),
                hits.get(M.TABLE_TO_LOG_NAME[t], 0), share)
        assert got[t][0] == want[0] and got[t][3] == want[3], t
        assert got[t][1:3] + got[t][4:] == pytest.approx(want[1:3] + want[4:], abs=1e-9), t


def test_migration_advisor_repeats_its_parts(spark, measured):
    folder = measured[0]
    (row,) = advice.migration_advisor(spark, folder).collect()
    (model,) = advice.recommend_store_model(spark, folder).collect()
    (cost,) = advice.cost_breakdown(spark, folder).collect()
    storage = {r["table_name"]: r["total_gb"] for r in advice.estimate_storage(spark, folder).collect()}
    strategies = [r["strategy"] for r in advice.decide_embedding(spark, folder).collect()]
    assert (row["model"], row["confidence"], row["wide_column_flag"]) == (
        model["model"], model["confidence"], model["wide_column_flag"])
    assert row["storage_gb"] == storage["total"]
    assert (row["monthly_cost"], row["baseline_cost"], row["savings"], row["savings_pct"]) == (
        cost["total_cost"], cost["baseline_cost"], cost["savings"], cost["savings_pct"])
    assert (row["embedded_edges"], row["referenced_edges"]) == (strategies.count("embed"), strategies.count("reference"))
