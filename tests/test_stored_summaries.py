"""Answers from stored summaries, load manifests and suggestions, against exact figures."""

from __future__ import annotations

import collections
import datetime as dt
import os

from pyspark.sql import functions as F

from sessionkit.operators.sessions import gap_session_table
from sessionkit.plans import curation, loading, recommend, summaries

LINE = "toys,Kite,{},2026-03-0{} 10:00:00,page_view"


def test_rolling_medians_stay_within_their_rank_error(spark, data_root, scratch):
    got = summaries.rolling_week_medians_job(spark, data_root + "/sf0.01", scratch).collect()
    sessions = gap_session_table(curation.read_events(spark, scratch + "/events").where("category is not null"))
    by = collections.defaultdict(list)
    for r in sessions.select("category", F.date_format("session_start", "yyyy-MM-dd").alias("day"), "duration_s").collect():
        for i in range(7):
            by[r.category, dt.date.fromisoformat(r.day) + dt.timedelta(days=i)].append(r.duration_s)
    assert {(r.category, r.week_end) for r in got} == by.keys()
    for r in got:
        values = sorted(by[r.category, r.week_end])
        n, middle = len(values), -(-len(values) // 2)
        places = [i + 1 for i, v in enumerate(values) if v == r.median_s]
        assert r.n_sessions == n and min(abs(p - middle) for p in places) <= 1 + 0.01 * n


def test_overlap_counts_a_visitor_once_over_all_weeks(spark):
    week = lambda n: dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(weeks=n)
    rows = [("a", f"u{i}", week(i % 3)) for i in range(30_000)] + [("b", f"u{i}", week(1)) for i in range(20_000, 45_000)]
    rows += [("a", "u1", week(2)), ("c", "x", week(0)), ("c", "x", week(0))]
    weekly = summaries.weekly_visitors(spark.createDataFrame(rows, "category string, user_id string, event_time timestamp"))
    assert weekly.count() == 5
    got = {(r.category_a, r.category_b): r for r in summaries.audience_overlap(weekly).collect()}
    assert got.keys() == {("a", "b"), ("a", "c"), ("b", "c")}
    ab = got["a", "b"]
    for value, exact in ((ab.users_a, 30_000), (ab.users_b, 25_000), (ab.either, 45_000)):
        assert abs(value - exact) <= 0.05 * exact
    assert abs(ab.shared - 10_000) <= 0.05 * 45_000 and got["a", "c"].shared == 0 and got["a", "c"].users_b == 1


def test_files_are_loaded_once(spark, scratch):
    # made-up exports: b repeats a, c differs in one line number, d has only lines to reject
    files = {"b": [(1, LINE.format("u", 2)), (2, "")], "a": [(1, LINE.format("u", 2)), (2, "")], "c": [(2, LINE.format("u", 2)), (1, "")],
             "d": [(1, "x"), (2, "toys,Kite,,t,v")]}
    lines = lambda names: spark.createDataFrame([(n, *line) for n in names for line in files[n]], "file_name string, line_no long, line string")
    manifest = lambda names: {r.file_name: r for r in loading.load_files(lines(names), scratch).collect()}
    events = lambda: sorted(r.file_name for r in spark.read.parquet(scratch + "/events").collect())
    first = manifest("bcd")
    assert events() == ["b", "c"] and [first[n].duplicate_of for n in "bcd"] == [None] * 3
    assert (first["d"].valid_rows, first["d"].rejected_rows, first["d"].first_event) == (0, 2, None)
    assert manifest("bcd") == first and len(os.listdir(scratch + "/events")) == 1  # nothing new, nothing written
    assert manifest("abcd")["a"].duplicate_of == "b" and events() == ["b", "c"]  # what is loaded stays loaded


def test_suggestions_beat_frequent_products_and_see_no_later_move(spark, data_root, scratch):
    base = data_root + "/sf0.1"
    found = recommend.next_product_recommender(spark, base, scratch)
    quality = spark.read.parquet(scratch + "/quality").first()
    assert quality.later_moves > 10_000 and quality.hit_share >= 1.2 * quality.frequent_share
    catalog = spark.read.parquet(base + "/product_catalog.parquet")
    per = found.groupBy("product").agg(F.count_distinct("suggested").alias("n"), F.max("rank").alias("top"), F.count_if(F.col("product") == F.col("suggested")).alias("own"))
    assert per.where("n = 10 and top = 10 and own = 0").count() == per.count() == catalog.count()
    assert found.join(catalog, found.suggested == catalog.product, "left_anti").count() == 0


def test_moves_follow_a_visitor_over_slabs(spark):
    at = lambda s: dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    rows = [("u", at(0), 1, "a"), ("u", at(0), 2, "b"), ("u", at(9000), 3, "b"), ("u", at(90_000), 4, "a"), ("v", at(5), 5, "c")]
    moves = recommend.product_moves(spark.createDataFrame(rows, "user_id string, event_time timestamp, event_id long, product string"))
    assert sorted((r.came_from, r.product) for r in moves.collect()) == [("a", "b"), ("b", "a")]
