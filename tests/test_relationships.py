"""Discovered references against plain sets, on given tables and on a planted key."""

from __future__ import annotations

from docshift.operators.relationships import discover_relationships
from docshift.plans import profiling
from docshift.sources.catalog import read_catalog


def plain(tables: dict) -> dict:
    columns = {}
    for t, df in tables.items():
        rows = df.collect()
        for name, kind in df.dtypes:
            if kind in ("int", "bigint", "string"):
                columns[t, name] = ({r[name] for r in rows} - {None}, len(rows))
    out = {}
    for name, (own, _) in columns.items():
        found = [
            (-len(own & theirs) / len(own | theirs), *key, len(own & theirs) / len(own))
            for key, (theirs, n) in columns.items()
            if key != name and len(theirs) > 0.95 * n and own & theirs
        ]
        if found:
            overlap, table, column, contained = min(found)
            out[name] = (table, column, -overlap, contained)
    return out


def test_references_equal_plain_sets(spark, sf001, odd):
    for folder in (sf001, odd):
        want = plain(read_catalog(spark, folder, profiling.SEARCHED_TABLES))
        got = {(r[0], r[1]): tuple(r)[2:] for r in profiling.discover_relationships(spark, folder).collect()}
        assert got == want and want


def test_planted_reference_without_a_telling_name(spark):
    # Made-up tables: "buyer" refers to "nr", whose width differs; a text never equals a number.
    people = spark.createDataFrame([(i, str(i), "x" * 99 + str(i)) for i in range(50)], "nr int, word string, long string")
    sales = spark.createDataFrame([(i % 40, "x" * 99 + "7") for i in range(200)] + [(None, None)], "buyer long, remark string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in discover_relationships({"people": people, "sales": sales}).collect()}
    assert got == {("sales", "buyer"): ("people", "nr", 0.8, 1.0), ("sales", "remark"): ("people", "long", 0.02, 1.0)}
