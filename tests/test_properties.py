"""Properties checked against brute-force Python on random small tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from sessionkit.operators.sessions import gap_session_table, interleaved_session_numbers, label_gap_sessions
from sessionkit.plans.incremental import upsert_sessions
from sessionkit.plans.sessions import merge_fragments
from sessionkit.plans.stats import bands, time_spent_by_user
from tests import samples
from tests.samples import at


def random_rows(seed: int, n: int = 300, span: int = 6000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = rnd.choice([rnd.randrange(span), rnd.randrange(span) + rnd.random(), rnd.randrange(0, span, 300)])
        user = rnd.choice(["u1", "u2", "anonymous", "a,b", 'q"t', "é"])
        cat = rnd.choice(["A", "B", " a", "A "])
        prod = rnd.choice(["p", "q", "r", None])
        rows.append((i, user, cat, prod, rnd.choice(["page_view", "purchase"]), t))
    for _ in range(n // 10):  # repeated deliveries of existing events
        rows.append(rnd.choice(rows))
    return rows


def brute_sessions(rows, gap=300):
    by_key = {}
    for eid, u, c, p, et, t in rows:
        by_key.setdefault((u, c), []).append((t, eid))
    out = set()
    for (u, c), evs in by_key.items():
        evs.sort()
        start = prev = evs[0][0]
        n = 0
        for t, _ in evs:
            if int(t // 1) - int(prev // 1) > gap:
                out.add((u, c, round(start, 6), round(prev, 6), n))
                start, n = t, 0
            prev, n = t, n + 1
        out.add((u, c, round(start, 6), round(prev, 6), n))
    return out


def _sec(ts):
    return round((ts.replace(tzinfo=samples.BASE.tzinfo) - samples.BASE).total_seconds(), 6)


def test_gap_sessions_match_brute_force_for_any_order_and_partitioning(spark):
    for seed in (1, 2):
        rows = random_rows(seed)
        want = brute_sessions(rows)
        for parts, shuffle in ((1, None), (7, seed)):
            t = gap_session_table(samples.events(spark, rows, shuffle_seed=shuffle, partitions=parts))
            got = {(r.user_id, r.category, _sec(r.session_start), _sec(r.session_end), r.n_events)
                   for r in t.collect()}
            assert got == want


def test_labels_agree_with_session_table(spark):
    ev = samples.events(spark, random_rows(3))
    lab = label_gap_sessions(ev).groupBy("user_id", "category", "session_start", "session_end").count()
    tab = gap_session_table(ev).select("user_id", "category", "session_start", "session_end",
                                       F.col("n_events").alias("count"))
    assert sorted(lab.collect()) == sorted(tab.collect())


def brute_runs(rows):
    by_user = {}
    for eid, u, c, p, et, t in rows:
        by_user.setdefault(u, []).append((t, eid, p))
    out = {}
    for u, evs in by_user.items():
        evs.sort(key=lambda x: (x[0], x[1]))
        n, prev = 0, None
        for t, eid, p in evs:
            if prev is None or ((t, eid) != prev[:2] and (p is None or p != prev[2])):
                n += 1
            prev = (t, eid, p)
            out.setdefault(f"{u}_{n}", []).append(t)
    return {k: (round(min(v), 6), round(max(v), 6), len(v)) for k, v in out.items()}


def brute_interleaved(rows, gap=300):
    evs = sorted(((u, t, eid, c) for eid, u, c, p, et, t in rows), key=lambda x: (x[0], x[1], x[2]))
    last = {}
    starts = []
    for u, t, eid, c in evs:
        prev = last.get((u, c))
        starts.append(1 if prev is None or int(t // 1) - int(prev // 1) > gap else 0)
        last[(u, c)] = t
    keys = [(u, t, eid) for u, t, eid, c in evs]
    number, groups, i = 0, {}, 0
    while i < len(evs):
        j = i
        while j < len(evs) and keys[j] == keys[i]:
            j += 1
        number += sum(starts[i:j])
        for u, t, eid, c in evs[i:j]:
            groups.setdefault((u, c, number), []).append(t)
        i = j
    return {(u, c, n): (round(min(v), 6), round(max(v), 6), len(v)) for (u, c, n), v in groups.items()}


def test_interleaved_numbers_match_brute_force(spark):
    rows = random_rows(6, n=150)
    got = {(r.user_id, r.category, r.number): (_sec(r.session_start), _sec(r.session_end), r.n_events)
           for r in interleaved_session_numbers(samples.events(spark, rows)).collect()}
    assert got == brute_interleaved(rows)


def _fragments(spark, spans):
    rows = [(f"f{i:03d}", u, c, at(a), at(b), n, "edge", at(0)) for i, (u, c, a, b, n) in enumerate(spans)]
    schema = ("fragment_id string, user_id string, category string, fragment_start timestamp, "
              "fragment_end timestamp, n_events long, collector string, written_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_merging_split_sessions_equals_whole(spark):
    rows = random_rows(7)
    whole = {(r.user_id, r.category, _sec(r.session_start), _sec(r.session_end), r.n_events)
             for r in gap_session_table(samples.events(spark, rows)).collect()}
    rnd = random.Random(7)
    pieces = [[], [], []]
    for r in rows:
        pieces[rnd.randrange(3)].append(r)
    spans = []
    for piece in pieces:
        for r in gap_session_table(samples.events(spark, piece)).collect():
            spans.append((r.user_id, r.category, _sec(r.session_start), _sec(r.session_end), r.n_events))
    merged = merge_fragments(_fragments(spark, spans))
    got = {(r.user_id, r.category, _sec(r.session_start), _sec(r.session_end), r.n_events) for r in merged.collect()}
    assert got == whole
    again = merge_fragments(merged.select(
        F.col("first_fragment_id").alias("fragment_id"), "user_id", "category",
        F.col("session_start").alias("fragment_start"), F.col("session_end").alias("fragment_end"),
        "n_events", F.lit("x").alias("collector"), F.col("session_start").alias("written_at")))
    assert {(r.user_id, r.category, _sec(r.session_start), _sec(r.session_end), r.n_events)
            for r in again.collect()} == got


def test_upserting_in_batches_equals_one_upsert(spark):
    rows = random_rows(8)
    ev = samples.events(spark, rows).where(F.col("user_id").isNotNull())
    empty = spark.createDataFrame([], "user_id string, category string, session_start timestamp, "
                                      "session_end timestamp, n_events long")
    first, second = ev.where(F.col("event_id") % 2 == 0), ev.where(F.col("event_id") % 2 == 1)
    stepwise = upsert_sessions(upsert_sessions(empty, first), second)
    once = gap_session_table(ev).select("user_id", "category", "session_start", "session_end", "n_events")
    assert sorted(stepwise.collect()) == sorted(once.collect())


def test_bands_add_up_to_users(spark):
    t = gap_session_table(samples.events(spark, random_rows(9)))
    per_user = time_spent_by_user(t)
    users = {r.category: r.n for r in per_user.groupBy("category").agg(F.count("*").alias("n")).collect()}
    for r in bands(per_user).collect():
        assert r.users_low + r.users_mid + r.users_high == users[r.category]
