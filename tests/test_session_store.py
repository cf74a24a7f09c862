"""The stored session table equals one run over all events, whatever arrives when."""

from __future__ import annotations

import datetime as dt
import random

from sessionkit.operators.sessions import gap_session_table
from sessionkit.plans import session_store

COLUMNS = ["user_id", "category", "session_start", "session_end", "n_events"]
SCHEMA = "event_id long, user_id string, category string, event_time timestamp, received_time timestamp"


def _day(n: float) -> dt.datetime:
    return dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


def _events(seed: int, n: int = 300) -> list[tuple]:
    """Made-up events around midnight, some of them up to three days late, one clock years off."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        time = _day(rng.randrange(5)) + dt.timedelta(seconds=rng.randrange(-1500, 1500))
        rows.append((i, rng.choice("ab"), rng.choice("xy"), time, max(time, _day(0)) + dt.timedelta(days=rng.choice([0, 0, 0, 1, 3]))))
    return [*rows, (n, "a", "x", _day(-9000), _day(2)), (n + 1, "a", "x", _day(400), _day(1))]


def _check(spark, rows, root) -> session_store.Manifest:
    events = spark.createDataFrame(rows, SCHEMA)
    stored = session_store.update_sessions(spark, events, root)
    assert _rows(session_store.read_sessions(spark, stored)) == _rows(gap_session_table(events))
    return stored


def test_days_in_any_order_and_grown_days(spark, scratch):
    rows = _events(1)
    received = lambda *days: [r for r in rows if (r[4].date() - _day(0).date()).days in days]
    _check(spark, received(1, 3), scratch)
    _check(spark, received(1, 2, 3), scratch)
    some = received(0, 4, 5, 6, 7, 8)
    _check(spark, received(1, 2, 3) + some[::2], scratch)
    _check(spark, rows, scratch)  # days 0 and 4 on have grown
    before = session_store.read_manifest(spark, scratch)
    assert _check(spark, rows, scratch).version == before.version  # nothing left to do


def test_only_touched_dates_are_written(spark, scratch):
    rows = [(i, "a", "x", _day(i + 0.5), _day(i + 0.5)) for i in range(4)]
    first = _check(spark, rows, scratch)
    # a late event on day 1, and one that moves the start of day 3's session to the day before
    more = [(10, "a", "x", _day(1.5) + dt.timedelta(seconds=200), _day(5)), (11, "a", "y", _day(3) - dt.timedelta(seconds=1), _day(5))]
    second = _check(spark, [*rows, *more], scratch)
    changed = {d for d in second.dates if second.dates[d] != first.dates.get(d)}
    assert _day(0).date() not in changed and _day(1).date() in changed


def test_leftovers_of_a_stopped_run_do_not_count(spark, scratch):
    rows = _events(2)
    events = spark.createDataFrame(rows, SCHEMA)
    stored = session_store.update_sessions(spark, events, scratch, stop_after=2)
    # made-up leftovers: the next update wrote sessions but no manifest
    wrong = spark.createDataFrame([("z", "z", _day(0), _day(0), 99, _day(0).date())], session_store.SESSION + ", start_date date")
    wrong.write.partitionBy("start_date").parquet(f"{scratch}/sessions/{stored.version + 1:06d}")
    _check(spark, rows, scratch)


def test_no_events(spark, scratch):
    assert session_store.read_sessions(spark, session_store.update_sessions(spark, spark.createDataFrame([], SCHEMA), scratch)).count() == 0
