"""Streaming jobs end in the batch answer however the input is split, ordered,
redelivered or restarted from the checkpoint."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docshift.operators.documents import event_documents
from docshift.streaming import changes as CH
from docshift.streaming import events as EV
from docshift.streaming import reviews as RV


def _split(table, parts: int):
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _drop_into(folder: str, name: str, table) -> None:
    pq.write_table(table, os.path.join(folder, name))


def _event_key(row):
    d = row.asDict()
    d["metadata"] = tuple(sorted(d["metadata"].items())) if d["metadata"] is not None else None
    return tuple(d.values())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_event_ingest_survives_restarts_and_redelivery(spark, folder_name, sf001, odd):
    source = os.path.join(sf001 if folder_name == "sf0.01" else odd, "site_events.parquet")
    table = pq.read_table(source)
    schema = spark.read.parquet(source).schema
    work = tempfile.mkdtemp(prefix="ingest-")
    inbox, target, checkpoint = (os.path.join(work, d) for d in ("inbox", "events", "checkpoint"))
    os.makedirs(inbox)
    first, second, third = _split(table, 3)
    # Later parts arrive first, and a copy of the first part is redelivered at the end.
    _drop_into(inbox, "a.parquet", third)
    _drop_into(inbox, "b.parquet", first)
    EV.stream_event_ingest(_stream(spark, inbox, schema), target, checkpoint).awaitTermination()
    _drop_into(inbox, "c.parquet", second)
    _drop_into(inbox, "d.parquet", first)
    EV.stream_event_ingest(_stream(spark, inbox, schema), target, checkpoint).awaitTermination()
    EV.stream_event_ingest(_stream(spark, inbox, schema), target, checkpoint).awaitTermination()

    got = sorted(map(_event_key, EV.read_ingested_events(spark, target, schema).collect()), key=repr)
    want = sorted(
        map(_event_key, event_documents(spark.read.parquet(source)).dropDuplicates(["event_id"]).collect()), key=repr
    )
    assert got == want


def test_event_ingest_of_nothing_and_of_events_without_a_time(spark, odd, tmp_path):
    events = spark.read.parquet(os.path.join(odd, "site_events.parquet"))
    target = f"{tmp_path}/events"
    assert EV.read_ingested_events(spark, target, events.schema).count() == 0
    batch = events.limit(3).withColumn("timestamp", F.lit(None).cast(events.schema["timestamp"].dataType))
    for _ in range(2):
        EV.append_new_events(batch, target)
    stored = EV.read_ingested_events(spark, target, events.schema)
    assert stored.count() == batch.select("id").distinct().count()
    assert stored.columns == event_documents(events).columns
    assert all(d.startswith("day=") for d in os.listdir(target) if not d.startswith(("_", ".")))


def _batch_summary(rows):
    acc = defaultdict(lambda: [0, 0, 0, None])
    for r in rows:
        if r["product_id"] is None:
            continue
        a = acc[r["product_id"]]
        a[2] += 1
        if r["rating"] is not None:
            a[0] += r["rating"]
            a[1] += 1
        if r["created_at"] is not None and (a[3] is None or r["created_at"] > a[3]):
            a[3] = r["created_at"]
    return {k: (a[0] / a[1] if a[1] else None, a[2], a[3]) for k, a in acc.items()}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_review_summary_equals_batch_after_restart(spark, folder_name, sf001, odd):
    source = os.path.join(sf001 if folder_name == "sf0.01" else odd, "product_reviews.parquet")
    table = pq.read_table(source).sort_by([("created_at", "descending")])
    schema = spark.read.parquet(source).schema
    work = tempfile.mkdtemp(prefix="reviews-")
    inbox, target, checkpoint = (os.path.join(work, d) for d in ("inbox", "summary", "checkpoint"))
    os.makedirs(inbox)
    parts = _split(table, 4)
    # Newest reviews first, so every later batch brings late reviews.
    for i, part in enumerate(parts[:2]):
        _drop_into(inbox, f"{i}.parquet", part)
    RV.stream_review_summary(_stream(spark, inbox, schema), target, checkpoint).awaitTermination()
    for i, part in enumerate(parts[2:], start=2):
        _drop_into(inbox, f"{i}.parquet", part)
    RV.stream_review_summary(_stream(spark, inbox, schema), target, checkpoint).awaitTermination()
    RV.stream_review_summary(_stream(spark, inbox, schema), target, checkpoint).awaitTermination()

    got = {r[0]: (r[1], r[2], r[3]) for r in RV.read_review_summary(spark, target).collect()}
    want = _batch_summary(table.to_pylist())
    assert got.keys() == want.keys()
    for k, (avg, n, last) in want.items():
        assert got[k][1:] == (n, last), k
        assert got[k][0] == pytest.approx(avg), k


def test_review_summary_storage_stays_small(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="summary-"), "summary")
    schema = "product_id long, rating_sum long, rating_count long, total_reviews long, last_updated timestamp_ntz"
    want = {}
    for batch_id in range(11):
        # Made-up totals: batch n updates products n and n + 1 of five.
        rows = [(p % 5, 4 * batch_id, batch_id, batch_id + 1, None) for p in (batch_id, batch_id + 1)]
        want |= {r[0]: r[3] for r in rows}
        for _ in range(2):  # the second time is a replay after a restart
            RV.write_summary_batch(spark.createDataFrame(rows, schema), batch_id, target, fold_every=3)
            assert {r.product_id: r.total_reviews for r in RV.read_review_summary(spark, target).collect()} == want
    assert spark.read.parquet(target).count() <= 2 * 5 + 3 * 2


SNAPSHOT = [(1, "pending", 10.0), (2, "pending", 20.0), (3, "shipped", 30.0), (4, "pending", 40.0)]
# Made-up change feed: key 1 changes twice (higher sequence listed first), key 2 is
# deleted and then gets a stale update, key 5 is inserted, key 4 is deleted and
# re-inserted with a higher sequence.
FEED = [
    (1, 3, "upsert", "delivered", 10.0),
    (1, 2, "upsert", "shipped", 10.0),
    (2, 5, "delete", None, None),
    (2, 4, "upsert", "shipped", 20.0),
    (5, 1, "upsert", "pending", 55.0),
    (4, 1, "delete", None, None),
    (4, 2, "upsert", "pending", 44.0),
]
EXPECTED = {(1, "delivered", 10.0), (3, "shipped", 30.0), (4, "pending", 44.0), (5, "pending", 55.0)}


def test_resolve_changes_highest_sequence_wins(spark):
    snapshot = spark.createDataFrame(SNAPSHOT, "id bigint, status string, total double")
    feed = spark.createDataFrame(FEED, "id bigint, seq bigint, op string, status string, total double")
    assert {tuple(r) for r in CH.resolve_changes(snapshot, feed, "id").collect()} == EXPECTED
    reversed_feed = spark.createDataFrame(FEED[::-1], feed.schema)
    assert {tuple(r) for r in CH.resolve_changes(snapshot, reversed_feed, "id").collect()} == EXPECTED


def test_change_log_stream_in_batches_and_restart(spark):
    snapshot = spark.createDataFrame(SNAPSHOT, "id bigint, status string, total double")
    schema = "id bigint, seq bigint, op string, status string, total double"
    work = tempfile.mkdtemp(prefix="changes-")
    inbox, log, checkpoint = (os.path.join(work, d) for d in ("inbox", "log", "checkpoint"))
    os.makedirs(inbox)
    spark.createDataFrame(FEED[3:], schema).coalesce(1).write.parquet(os.path.join(inbox, "first"))

    def stream():
        return _stream(spark, os.path.join(inbox, "*"), schema)

    CH.stream_change_sync(stream(), log, checkpoint).awaitTermination()
    spark.createDataFrame(FEED[:3], schema).coalesce(1).write.parquet(os.path.join(inbox, "second"))
    CH.stream_change_sync(stream(), log, checkpoint).awaitTermination()
    CH.stream_change_sync(stream(), log, checkpoint).awaitTermination()
    assert {tuple(r) for r in CH.current_documents(spark, snapshot, log, "id").collect()} == EXPECTED
