"""Document checks against brute force over the collected documents, and the JSON
Lines and time-series writers against exact round trips."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from docshift import model as M
from docshift.plans import documents as jobs
from docshift.sources import documents as out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(request, spark, sf001, odd):
    folder = sf001 if request.param == "sf0.01" else odd
    cols = jobs.collections(spark, folder)
    docs = {name: [r.asDict(recursive=True) for r in df.collect()] for name, df in cols.items()}
    return folder, cols, docs


def _values(doc, parts):
    """Every value reached by a dotted path, one per array element on the way."""
    if not parts:
        return [doc]
    value = doc.get(parts[0]) if isinstance(doc, dict) else None
    if isinstance(value, list):
        found = []
        for element in value:
            found.extend(_values(element, parts[1:]) if len(parts) > 1 else [element])
        return found
    if len(parts) > 1:
        return _values(value, parts[1:]) if isinstance(value, dict) else [None]
    return [value]


def _breaks(rule, value) -> bool:
    if rule.rule == "required":
        return value is None
    if value is None:
        return False
    if isinstance(value, float) and math.isnan(value):
        return rule.rule in ("minimum", "maximum")
    if rule.rule == "minimum":
        return value < rule.bound
    if rule.rule == "maximum":
        return value > rule.bound
    return value not in rule.values


def _compact(value):
    if isinstance(value, dict):
        return {k: _compact(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_compact(v) for v in value]
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return value


def _key(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _from_extended_json(value):
    if isinstance(value, dict):
        if set(value) == {"$date"}:
            millis = int(value["$date"]["$numberLong"])
            return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis)
        return {k: _from_extended_json(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_from_extended_json(v) for v in value]
    return value


def _as_written(value):
    """What a document looks like after the JSON round trip: nulls left out, dates
    as midnight instants."""
    if isinstance(value, dict):
        return {k: _as_written(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_as_written(v) for v in value]
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return value


def test_json_lines_round_trip(spark, built):
    _, cols, docs = built
    target = os.path.join(tempfile.mkdtemp(prefix="jsonl-"), "users")
    written = out.write_document_json_lines(cols["users"], target)
    assert written == len(docs["users"])
    out.write_document_json_lines(cols["users"], target)
    lines = [r.value for r in spark.read.text(target).collect()]
    assert len(lines) == written
    back = sorted((_from_extended_json(json.loads(line)) for line in lines), key=lambda d: d["user_id"])
    want = sorted((_as_written(d) for d in docs["users"]), key=lambda d: d["user_id"])
    assert back == want


def test_time_series_round_trip_and_layout(spark, built):
    folder, cols, docs = built
    target = os.path.join(tempfile.mkdtemp(prefix="series-"), "events")
    out.write_event_time_series(cols["events"], target)
    counts = {r[0]: r[1] for r in out.time_series_day_counts(spark, target).collect()}
    per_day = Counter(e["timestamp"].date() if e["timestamp"] else None for e in docs["events"])
    assert counts == dict(per_day)
    back = spark.read.parquet(target).drop("day")
    assert sorted(map(repr, (tuple(r) for r in back.select(*cols["events"].columns).collect()))) == sorted(
        map(repr, (tuple(r) for r in cols["events"].collect()))
    )
    for day_dir in sorted(os.listdir(target)):
        if not day_dir.startswith("day="):
            continue
        for name in os.listdir(os.path.join(target, day_dir)):
            if not name.endswith(".parquet"):
                continue
            rows = pq.read_table(os.path.join(target, day_dir, name), columns=["user_id", "timestamp"]).to_pylist()
            ordering = [(r["user_id"] is not None, r["user_id"] or 0, r["timestamp"]) for r in rows]
            assert ordering == sorted(ordering), (day_dir, name)


def test_user_documents_nest_every_matched_child(spark, built):
    folder, _, docs = built
    tables = {t: spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in (M.USERS, M.ORDERS, M.LINES)}
    orders = defaultdict(int)
    for r in tables[M.ORDERS].collect():
        orders[r["user_id"]] += 1
    for d in docs["users"]:
        assert len(d["orders"]) == orders.get(d["user_id"], 0)


def _instances(doc, parts):
    """Every instance of a dotted path: one per document, or per array element for
    the parts below an array; a missing parent object gives a null instance."""
    value = doc.get(parts[0]) if isinstance(doc, dict) else None
    if len(parts) == 1:
        return [value]
    if isinstance(value, list):
        return [x for element in value for x in _instances(element, parts[1:])]
    return _instances(value, parts[1:])


def _clean(value):
    return None if isinstance(value, float) and math.isnan(value) else value
