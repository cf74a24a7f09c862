"""Curated events and the reports on them, against brute force and on odd rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import random

from sessionkit.plans import curation
from sessionkit.plans.common import shop_events
from sessionkit.sources.tables import SCHEMAS

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
WEEK = 7 * 86400


def _event(i, user="u", category="Toys ", product="Kite", kind="page_view", at=0.0, received=None, url=None):
    time = None if at is None else START + dt.timedelta(seconds=at)
    return (i, user, category, product, kind, time, START + dt.timedelta(seconds=(at or 0) if received is None else received), url)


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["shop_events"]).repartition(3)


def test_every_event_is_routed_once(spark, scratch):
    catalog = spark.createDataFrame([("Kite", "toys"), ("KITE", "retro"), ("Lamp", "home")], "product string, category string")
    rows = [_event(1), _event(1, product="kite", received=50), _event(2, product=" kite "), _event(3, product="KITE"),
            _event(4, product="Boat", category=" Sea"), _event(5, product=None, category=None), _event(6, user=None, at=None),
            _event(7, at=None), _event(8, at=301, received=0), _event(9, at=300, received=0), _event(10, received=WEEK),
            _event(11, received=WEEK + 1, product="lamp")]
    for _ in range(2):  # a second run replaces the first
        curation.route_events(_events(spark, rows), catalog, scratch + "/events")
    good = {r.event_id: (r.product, r.category, r.in_catalog) for r in curation.read_events(spark, scratch + "/events").collect()}
    assert good == {1: ("Kite", "toys", True), 2: ("KITE", "retro", True), 3: ("KITE", "retro", True), 4: ("Boat", "sea", False),
                    5: (None, None, False), 9: ("Kite", "toys", True), 10: ("Kite", "toys", True)}
    bad = {r.event_id: (r.reason, r.product, r.category) for r in curation.read_events(spark, scratch + "/events", "rejected").collect()}
    assert bad == {6: ("missing_user", "Kite", "Toys "), 7: ("missing_time", "Kite", "Toys "), 8: ("future", "Kite", "Toys "), 11: ("stale", "lamp", "Toys ")}


def test_no_events_give_an_empty_table(spark, scratch):
    catalog = spark.createDataFrame([], "product string, category string")
    curation.route_events(_events(spark, [_event(1)]).limit(0), catalog, scratch + "/events")
    events = curation.read_events(spark, scratch + "/events")
    assert events.count() == 0
    assert curation.credited_purchases(events).count() == 0 and curation.cart_lines(events).count() == 0
    assert spark.createDataFrame([], "day date, category string, brand string, user_id string, list_price double").transform(
        curation.revenue_by_level).count() == 0


def test_campaigns_are_read_from_the_query_only(spark):
    urls = {"http://s/?utm_campaign=a%20b&utm_campaign=c": "a%20b", "http://s/?x=1&utm_campaign=&utm_campaign=c#utm_campaign=d": "c",
            "http://s/utm_campaign=a": "", "http://s/?not_utm_campaign=a": "", "http://s/?a=?utm_campaign=x&utm_campaign=y=z": "y=z", "": ""}
    got = spark.createDataFrame([(u,) for u in urls], "url string").select("url", curation.campaign_of("url")).collect()
    assert {u: c for u, c in got} == urls


def _visits(seed: int) -> list[tuple]:
    """Made-up visits with ties, pauses of exactly a week and one second more, and few products."""
    rng, at, rows = random.Random(seed), 0.0, []
    for i in rng.sample(range(10_000), 400):
        at += rng.choice([0, 0, 0.25, 30, 3600, 90_000, WEEK, WEEK + 1])
        kind = rng.choice(["page_view", "add_to_cart", "add_to_cart", "remove_from_cart", "purchase"])
        url = rng.choice([None, "http://s/?utm_campaign=", f"http://s/?utm_campaign=c{i % 9}"])
        rows.append(_event(i, rng.choice(["anonymous", "anonymous", "v"]), product=rng.choice(["p", "q", None]), kind=kind, at=at, url=url))
    return rows


def test_attribution_matches_brute_force(spark):
    rows = sorted(_visits(1), key=lambda r: (r[5], r[0]))
    last, want = {}, set()
    for i, user, _, _, kind, time, _, url in rows:
        if url and not url.endswith("="):
            last[user] = (url.split("=")[1], i, time)
        if kind == "purchase":
            touch = last.get(user)
            want.add((i, user, time, *(touch if touch and (time - touch[2]).total_seconds() <= WEEK else (None, None, None))))
    got = curation.credited_purchases(_events(spark, rows)).collect()
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    assert {(r[0], r[1], utc(r[2]), r[3], r[4], utc(r[5])) for r in got} == want and len(got) == len(want)


def test_cart_lines_match_brute_force(spark):
    rows = sorted(_visits(2), key=lambda r: (r[5], r[0]))
    lines, current = [], {}
    for i, user, _, product, kind, time, *_ in rows:
        if product is None or kind == "page_view":
            continue
        line = current.get((user, product))
        if kind != "add_to_cart":
            if line:
                line[4:] = ["purchased" if kind == "purchase" else "removed", time]
            current[user, product] = None
        elif line:
            line[3] += 1
        else:
            current[user, product] = [i, user, product, 1, "abandoned", None]
            lines.append(current[user, product])
    got = curation.cart_lines(_events(spark, rows)).collect()
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    assert {(r.event_id, r.user_id, r.product, r.adds, r.outcome, utc(r.closed_at)) for r in got} == {tuple(x) for x in lines}
    assert len(got) == len(lines) and sum(r.adds for r in got) == sum(r[4] == "add_to_cart" and r[3] is not None for r in rows)


def test_buyers_are_distinct_on_every_level(spark):
    rows = [("2026-03-02", "toys", None, "a", 2.0), ("2026-03-02", "toys", "x", "a", None), ("2026-03-02", None, None, "a", None), ("2026-03-03", "toys", "x", "a", 1.0),
            ("2026-03-03", "toys", "x", "b", 1.0)]
    bought = spark.createDataFrame(rows, "day string, category string, brand string, user_id string, list_price double")
    got = {tuple(r) for r in curation.revenue_by_level(bought).collect()}
    assert {r[1:] for r in got if r[0] == 0} == {(None, None, None, 5, 2, 2, 4.0)}
    assert {r[1:] for r in got if r[0] == 1} == {("2026-03-02", None, None, 3, 1, 2, 2.0), ("2026-03-03", None, None, 2, 2, 0, 2.0)}
    assert (2, "2026-03-02", None, None, 1, 1, 1, 0.0) in got and (3, "2026-03-02", None, None, 1, 1, 1, 0.0) in got and len(got) == 10


def test_written_tables_agree(spark, data_root, scratch):
    base = data_root + "/sf0.001"
    credited = curation.campaign_attribution_job(spark, base, scratch)
    campaigns = spark.read.parquet(scratch + "/campaigns")
    assert campaigns.agg({"purchases": "sum"}).first()[0] == credited.count()
    ids = curation.read_events(spark, scratch + "/events").select("event_id").unionByName(
        curation.read_events(spark, scratch + "/events", "rejected").select("event_id"))
    assert sorted(r[0] for r in ids.collect()) == sorted(r[0] for r in shop_events(spark, base).select("event_id").distinct().collect())
