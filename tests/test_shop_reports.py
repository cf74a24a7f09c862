"""Open sessions, product weeks, erasure, sessions over all feeds and the return forecast, on rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from sessionkit.plans import assortment, capacity, erasure, feeds, returning
from sessionkit.sources.tables import SCHEMAS

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
EVENT = "user_id string, category string, product string, event_type string, event_time timestamp, in_catalog boolean"


def _at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def _second(time: dt.datetime) -> int:
    return int((time.astimezone(dt.timezone.utc) - START).total_seconds() // 1)


def test_open_sessions_match_a_count_of_every_second(spark):
    rng = random.Random(3)
    spans = [(a, a + rng.choice([0, 0.5, 1, 300, 4000, 9000])) for a in (rng.choice([rng.randrange(20_000), 3599, 3600, 7199.9]) for _ in range(150))]
    spans += [(100_000, 100_000)]  # alone in its hour
    open_at = Counter(s for a, b in spans for s in range(int(a), int(b) + 1))
    want = {}
    for hour in {s // 3600 for s in open_at}:
        seconds = {s: n for s, n in open_at.items() if s // 3600 == hour}
        peak = max(seconds.values())
        want[hour * 3600] = (peak, min(s for s, n in seconds.items() if n == peak), sum(seconds.values()))
    rows = spark.createDataFrame([(_at(a), _at(b)) for a, b in spans], "session_start timestamp, session_end timestamp")
    got = capacity.open_by_hour(rows.repartition(3)).collect()
    assert {_second(r.hour): (r.peak_sessions, _second(r.peak_at), r.open_s) for r in got} == want and len(got) == len(want)
    assert capacity.open_by_hour(rows.limit(0)).count() == 0


def test_product_weeks_rank_and_compare_with_the_calendar_week_before(spark):
    catalog = spark.createDataFrame([("a", "x", 2.0), ("b", "x", None), ("c", "x", 1.0), ("d", None, 1.0), (None, "x", 1.0)],
                                    "product string, category string, list_price double")
    day = 86400
    rows = [("u", "a", "page_view", 0), ("u", "a", "page_view", 1), ("v", "a", "purchase", 7 * day - 1), ("u", "b", "page_view", 5),
            ("u", "b", "page_view", 7 * day), ("u", "a", None, 7 * day), ("u", "c", "page_view", 21 * day), ("u", "b", "purchase", 21 * day)]
    events = spark.createDataFrame([(u, "x", p, k, _at(t), True) for u, p, k, t in rows] + [("w", "x", "a", "page_view", _at(14 * day), False)], EVENT)
    got = {((r.week - START.date()).days // 7, r.product): tuple(r)[3:] for r in assortment.product_weeks(events, catalog).collect()}
    assert got == {  # views, visitors, adds, purchases, revenue, rank, change
        (0, "a"): (2, 2, 0, 1, 2.0, 1, None), (0, "b"): (1, 1, 0, 0, None, 2, None), (0, "c"): (0, 0, 0, 0, 0.0, 3, None),
        (0, "d"): (0, 0, 0, 0, 0.0, 1, None),
        (1, "a"): (0, 1, 0, 0, 0.0, 2, -1), (1, "b"): (1, 1, 0, 0, None, 1, 1), (1, "c"): (0, 0, 0, 0, 0.0, 2, 1), (1, "d"): (0, 0, 0, 0, 0.0, 1, 0),
        (3, "a"): (0, 0, 0, 0, 0.0, 2, None), (3, "b"): (0, 1, 0, 1, None, 2, None), (3, "c"): (1, 1, 0, 0, 0.0, 1, None),
        (3, "d"): (0, 0, 0, 0, 0.0, 1, None)}
    assert assortment.product_weeks(events.limit(0), catalog).count() == 0


def test_erased_visitors_leave_every_other_row_as_it_was(spark, scratch):
    gone = ['x,"1"', "userId", " y", ""]
    lines = ["category,product,userId,eventTime,eventType", "", None, 'a,b,"x,""1""",,', "a,b, y,t,e,too,many", "a,b,y,t,e", "a,b,y,t,e",
             'a,b,"x,""1""', 'a,b," y', "a,b", "a,b,,t,e", 'a,"b,x, y', "a,b, y\r"]
    feed = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)] + [("f", 5, "a,b,y,t,e")], SCHEMAS["landing_lines"])
    visitors = spark.createDataFrame([(g,) for g in gone], "visitor string")
    erased = erasure.erase_visitors(feed.repartition(3), visitors, scratch + "/lines", ["file_name", "line_no"])
    assert {r.visitor: r.rows_erased for r in erased.collect()} == {'x,"1"': 2, " y": 3, "": 1}
    left = spark.read.parquet(scratch + "/lines").collect()
    assert sorted(r.line_no for r in left) == [0, 1, 2, 5, 5, 6, 9, 11] and {r.line for r in left} <= set(lines)


def test_a_visitor_with_most_rows_is_erased_and_null_ids_stay(spark, scratch):
    rows = [(f"f{i}", "anonymous" if i % 3 else None, "c", START, START, 1, None, None) for i in range(600)]
    feed = spark.createDataFrame(rows, SCHEMAS["session_fragments"])
    visitors = spark.createDataFrame([("anonymous",), ("nobody",)], "visitor string")
    erased = erasure.erase_visitors(feed, visitors, scratch + "/fragments", ["fragment_id"]).collect()
    assert [tuple(r) for r in erased] == [("anonymous", 400)]
    assert spark.read.parquet(scratch + "/fragments").where("user_id is null").count() == 200


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_over_all_feeds_match_brute_force(spark, seed):
    rng, rows, at = random.Random(seed), [], 0.0
    for _ in range(300):
        at += rng.choice([0, 0.5, 10, 300, 301, 700])
        source = rng.choice(feeds.SOURCES)
        length, n = (rng.choice([0, 50, 1500]), rng.randrange(1, 9)) if source == "edge" else (0, 1)
        rows.append((rng.choice(["u", "v"]), rng.choice(["c", None]), at, at + length, source, n))
    want, current = [], {}
    for user, category, a, b, source, n in sorted((r for r in rows if r[1]), key=lambda r: (r[0], r[2], r[3])):
        session = current.get(user)
        if session is None or int(a) > int(session[1]) + 300:
            session = current[user] = [a, b, Counter()]
            want.append((user, session))
        session[1] = max(session[1], b)
        session[2][source] += n
    point = "user_id string, category string, event_time timestamp"
    span = "user_id string, category string, fragment_start timestamp, fragment_end timestamp, n_events long"
    events = [spark.createDataFrame([(u, c, _at(a)) for u, c, a, _, s, _ in rows if s == source], point) for source in feeds.SOURCES[:2]]
    fragments = spark.createDataFrame([(u, c, _at(a), _at(b), n) for u, c, a, b, s, n in rows if s == "edge"], span)
    got = [(r.user_id, r.session_start.astimezone(dt.timezone.utc), r.session_end.astimezone(dt.timezone.utc), r.collected, r.exported, r.edge)
           for r in feeds.sessions_of_feeds(*events, fragments.repartition(4)).collect()]
    assert sorted(got) == sorted((u, _at(a), _at(b), *(n[s] for s in feeds.SOURCES)) for u, (a, b, n) in want)


def _days(spark, rows):
    return spark.createDataFrame([(u, START.date() + dt.timedelta(days=d), 1, 0) for u, d in rows], "user_id string, day date, events long, carts long")


def test_forecast_learns_habits_and_never_sees_the_week_it_forecasts(spark):
    rng = random.Random(5)
    regular = [(f"r{i}", d) for i in range(60) for d in range(28) if rng.random() < 0.4]
    single = [(f"s{i}", rng.randrange(21)) for i in range(200)]
    since = START.date() + dt.timedelta(days=21)
    before = [r for r in regular + single if r[1] < 21]
    known = {r.user_id: r.return_probability for r in returning.return_forecast(_days(spark, regular + single), since).collect()}
    alone = {r.user_id: r.return_probability for r in returning.return_forecast(_days(spark, before), since).collect()}
    assert known.keys() == {u for u, _ in before} and all(0 <= p <= 1 for p in known.values())
    assert known == pytest.approx(alone)
    mean = lambda kind: sum(p for u, p in known.items() if u[0] == kind) / sum(u[0] == kind for u in known)
    assert mean("r") > 0.7 > 0.3 > mean("s")
    quality = returning.forecast_quality(spark.createDataFrame(list(known.items()), "user_id string, return_probability double"),
                                         _days(spark, regular + single), since).first()
    assert quality.visitors == len(known) and quality.area_under_curve > 0.9 and quality.squared_error < 0.5 * quality.squared_error_of_share


def test_forecast_without_earlier_weeks(spark):
    since = START.date() + dt.timedelta(days=7)
    assert [tuple(r) for r in returning.return_forecast(_days(spark, [("u", 1), ("v", 9)]), since).collect()] == [("u", 0.5)]
    empty = returning.return_forecast(_days(spark, [("u", 1)]).limit(0), since)
    assert empty.count() == 0 and returning.forecast_quality(empty, _days(spark, [("u", 1)]), since).first().visitors == 0
