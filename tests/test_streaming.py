"""Streaming jobs over a small made-up stream agree with the batch operators."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sessionkit.operators.sessions import gap_session_table
from sessionkit.sources.tables import SCHEMAS
from sessionkit.streaming import jobs
from tests.samples import at


def _frame(spark, rows):
    data = [(eid, u, c, "p", et, at(t), at(r), "https://shop.example/p") for eid, u, c, et, t, r in rows]
    return spark.createDataFrame(data, SCHEMAS["shop_events"])


def _run(spark, root, batches, start):
    source, checkpoint, sink = (os.path.join(root, d) for d in ("source", "checkpoint", "sink"))
    query = None
    for i, rows in enumerate(batches):
        _frame(spark, rows).coalesce(1).write.parquet(os.path.join(source, f"b{i}"))
        if query is None:
            query = start(jobs.read_event_stream(spark, os.path.join(source, "*")), checkpoint, sink)
        query.processAllAvailable()
    query.stop()
    return checkpoint, sink


def test_stream_sessions_equal_batch_sessions(spark, scratch):
    # made-up arrivals: two users, a pause of exactly 300 s, a late bridging event and a future-dated row
    first = [(1, "u", "A", "page_view", 0, 1), (2, "u", "A", "page_view", 300, 301), (3, "u", "A", "page_view", 900, 901),
             (4, "v", "B", "page_view", 50, 51), (5, "v", "B", "page_view", 5000, 400)]
    second = [(6, "u", "A", "page_view", 600, 2000), (7, "u", "A", "purchase", 200000, 200001),
              (8, "v", "B", "page_view", 200100, 200101)]
    checkpoint, sink = _run(spark, scratch, [first, second], jobs.start_gap_sessions)
    got = jobs.final_gap_sessions(spark, checkpoint, sink)
    kept = _frame(spark, first + second).where(
        F.unix_micros("event_time") - F.unix_micros("received_time") <= 300_000_000)
    want = gap_session_table(kept)
    cols = ["user_id", "category", "session_start", "session_end", "n_events", "duration_s"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    assert got.where((F.col("user_id") == "u") & (F.col("n_events") == 4)).count() == 1


def test_stream_user_totals_survive_restart(spark, scratch):
    batches = [[(i, f"u{i % 3}", "A", "purchase" if i % 4 == 0 else "page_view", i * 10, i * 10 + 1)
                for i in range(b * 10, b * 10 + 10)] for b in range(3)]
    source, checkpoint, sink = (os.path.join(scratch, d) for d in ("source", "checkpoint", "sink"))
    snapshot = os.path.join(scratch, "snapshot")
    for i, rows in enumerate(batches):
        _frame(spark, rows).coalesce(1).write.parquet(os.path.join(source, f"b{i}"))
        q = jobs.start_updates(jobs.user_total_stream(jobs.read_event_stream(spark, os.path.join(source, "*"))),
                               checkpoint, sink)
        q.processAllAvailable()
        q.stop()
        if i == 1:
            jobs.compact_updates(spark, sink, ["user_id"], snapshot)
    got = {r.user_id: (r.events, r.purchases) for r in jobs.latest_rows(spark, sink, ["user_id"]).collect()}
    compacted = {r.user_id: (r.events, r.purchases)
                 for r in jobs.latest_rows(spark, sink, ["user_id"], snapshot=snapshot).collect()}
    assert compacted == got
    flat = [r for b in batches for r in b]
    want = {}
    for eid, u, c, et, t, r in flat:
        e, p = want.get(u, (0, 0))
        want[u] = (e + 1, p + (et == "purchase"))
    assert got == want


def test_dedup_stream_passes_each_event_once(spark, scratch):
    rows = [(1, "u", "A", "page_view", 0, 1), (1, "u", "A", "page_view", 0, 50), (2, "u", "A", "page_view", 5, 6)]
    again = [(1, "u", "A", "page_view", 0, 100), (3, "u", "A", "page_view", 9, 110)]
    _, sink = _run(spark, scratch, [rows, again], lambda s, c, k: jobs.start_append(jobs.dedup_stream(s), c, k))
    ids = sorted(r.event_id for r in spark.read.parquet(sink).collect())
    assert ids == [1, 2, 3]

