"""Jobs write what they return, replace earlier output and survive restarts."""

from __future__ import annotations

import os

from sessionkit.plans import incremental, session_store
from sessionkit.functions.time import utc_date
from sessionkit.operators.sessions import gap_session_table
from sessionkit.sources.events import bind_events
from sessionkit.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_batches_restart_anywhere(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    events = bind_events(read_table(spark, base, "shop_events"),
                         columns=["event_id", "user_id", "category", "event_time", "received_time"])
    out = os.path.join(scratch, "inc")
    assert len(session_store.update_sessions(spark, events, out, stop_after=3).batches) == 3
    assert len(session_store.update_sessions(spark, events, out, stop_after=5).batches) == 8
    final = incremental.incremental_session_batches(spark, base, out)
    once = gap_session_table(events).select("user_id", "category", "session_start", "session_end",
                                            "n_events", "duration_s")
    assert _rows(final.select(*once.columns)) == _rows(once)
    done = session_store.read_manifest(spark, out)
    assert done.version == len(done.batches) == events.select(utc_date("received_time")).distinct().count()
