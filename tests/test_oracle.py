"""Every query with reference SQL agrees with DuckDB over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from sessionkit.plans import (
                               sessions)
from tests import oracle

FOLDERS = [f for f in os.environ.get("SESSIONKIT_TEST_FOLDERS", "sf0.01,odd").split(",") if f]


def _nested_rows(df):
    import pandas as pd

    def instant(v):
        t = pd.Timestamp(v)
        return (t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t).value // 1000

    rows = []
    for r in df.itertuples(index=False):
        events = tuple((e["event_id"], e["product"], e["event_type"], instant(e["event_time"]))
                       for e in (x.asDict() if hasattr(x, "asDict") else x for x in r.events))
        rows.append((r.user_id, r.category, instant(r.session_start), instant(r.session_end), r.n_events, events))
    return sorted(rows, key=lambda x: (x[0], x[1], x[2]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_nested_sessions_match_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = _nested_rows(sessions.collect_sessions(spark, base).toPandas())
    want = _nested_rows(oracle.duck(base).execute(sessions.COLLECT_SESSIONS_SQL).df())
    assert got == want
