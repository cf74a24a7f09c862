"""Queries without an exact SQL form: approximations, ranking, models."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from sessionkit.plans import behaviour, stats, traffic
from sessionkit.plans.common import shop_events
from sessionkit.sources.tables import read_table


def _rank_ok(values, v, q, slack=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    return any(values[p - 1] == v and abs(p - target) <= slack * n for p in range(1, n + 1))


def test_approximate_quantiles_within_rank_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    sessions = stats.sessions_300(spark, base).select("category", "duration_s").toPandas()
    by_cat = sessions.groupby("category")["duration_s"].apply(list).to_dict()
    for r in stats.median_duration_approx(spark, base).collect():
        assert r.n_sessions == len(by_cat[r.category])
        assert _rank_ok(by_cat[r.category], r.median_s, 0.5)
    for r in stats.duration_quantiles_approx(spark, base).collect():
        vals = by_cat[r.category]
        assert r.p50_s <= r.p90_s <= r.p99_s
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            assert _rank_ok(vals, v, q)


def test_approximate_distinct_users_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    ev = shop_events(spark, base).where(F.col("user_id").isNotNull() & F.col("category").isNotNull())
    exact = {r.category: (r.u, r.n) for r in ev.groupBy("category").agg(
        F.count_distinct("user_id").alias("u"), F.count("*").alias("n")).collect()}
    for r in traffic.approx_distinct_users_by_category(spark, base).collect():
        u, n = exact[r.category]
        assert r.events == n and abs(r.users_approx - u) <= 0.05 * u


def test_distinct_counts_of_few_and_busy_visitors(spark):
    # made-up events: one visitor above the limit for estimates, one with nulls and repeats, one with a single row
    row = ("'toys' AS category", "if(user = 'few' AND id % 3 = 0, NULL, concat('p', id % 40)) AS product", "'search' AS event_type",
           "timestamp_seconds(1772000000 + id) AS event_time", "timestamp_seconds(1772000001 + id) AS received_time", "'x' AS page_url")
    busy, few, once = (spark.range(n).withColumn("user", F.lit(user)).selectExpr("id AS event_id", "user AS user_id", *row)
                       for user, n in (("busy", 5000), ("few", 300), ("once", 1)))
    events = busy.union(few).union(once)
    got = {r.user_id: (r.rows, r.ids, r.products, r.categories) for r in behaviour.user_features(events).collect()}
    estimates = few.agg(F.approx_count_distinct("event_id", 0.02), F.approx_count_distinct("product", 0.02)).first()
    assert got == {"busy": (5000, 5000, 40, 1), "few": (300, *estimates, 1), "once": (1, 1, 1, 1)}


def test_bot_scores_are_held_out(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    feats = behaviour.user_features(shop_events(spark, base))
    labels = read_table(spark, base, "bot_reviews")
    scored = {r.user_id: (r.bot_score, r.is_bot_pred) for r in behaviour.score_bots(feats, labels).collect()}
    users = shop_events(spark, base).where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert len(scored) == users
    assert all(0.0 <= s <= 1.0 and p == (1 if s >= 0.5 else 0) for s, p in scored.values())
    victim = labels.orderBy("user_id").first().user_id
    flipped = labels.withColumn("is_bot", F.when(F.col("user_id") == victim, 1 - F.col("is_bot"))
                                .otherwise(F.col("is_bot")))
    again = behaviour.score_bots(feats, flipped).where(F.col("user_id") == victim).first()
    assert abs(again.bot_score - scored[victim][0]) < 1e-9


def test_segments_cover_every_user_once(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    seg = behaviour.user_segments(spark, base)
    rows = seg.collect()
    assert len({r.user_id for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= set(range(4))
    again = {r.user_id: r.segment for r in behaviour.user_segments(spark, base).collect()}
    assert all(again[r.user_id] == r.segment for r in rows)


def test_salted_co_view_pairs_equal_unsalted(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    from sessionkit.plans.common import session_events
    ev = session_events(spark, base)
    plain = behaviour.co_view_pairs(ev, wide_session=10**9)
    salted = behaviour.co_view_pairs(ev, wide_session=2, buckets=5)
    assert sorted(plain.collect()) == sorted(salted.collect())
    assert plain.count() > 0


def test_bot_filtered_report_leaves_predicted_bots_out(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    report = behaviour.bot_filtered_session_report(spark, base, scratch)
    bots = {r.user_id for r in spark.read.parquet(os.path.join(scratch, "scores"))
            .where("is_bot_pred = 1").collect()}
    ev = shop_events(spark, base).where(F.col("user_id").isNotNull() & F.col("category").isNotNull()
                                        & F.col("event_time").isNotNull())
    users = {}
    for r in ev.select("category", "user_id").distinct().collect():
        if r.user_id not in bots:
            users[r.category] = users.get(r.category, 0) + 1
    bands = {}
    for r in report.where(F.col("metric").startswith("users_")).collect():
        bands[r.category] = bands.get(r.category, 0) + r.value
    assert bands == users


def test_every_user_gets_a_bot_score_when_folds_lack_a_class(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    events = shop_events(spark, base)
    users = events.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    scored = behaviour.score_bots(behaviour.user_features(events), read_table(spark, base, "bot_reviews"))
    assert scored.count() == users == scored.select("user_id").distinct().count()
    assert scored.where("bot_score is null or bot_score not between 0 and 1").count() == 0
