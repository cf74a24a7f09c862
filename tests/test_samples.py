"""Exact results on the click sample and on edge cases the sample misses."""

from __future__ import annotations

from pyspark.sql import functions as F

from sessionkit.functions.time import epoch_second
from sessionkit.operators.intervals import merge_intervals
from sessionkit.operators.nested import collect_sessions, flatten_sessions
from sessionkit.operators.sessions import (gap_session_table, interleaved_session_numbers,
                                           label_gap_sessions, number_sessions)
from sessionkit.plans.sessions import merge_fragments
from sessionkit.plans.stats import bands, median_by, time_spent_by_user
from sessionkit.sources.events import bind_events
from tests import samples
from tests.samples import at


EXPECTED_SESSIONS = [  # number, user, category, start, end, n_events, duration_s
    (1, "amy", "garden", 40, 180, 3, 141), (2, "amy", "toys", 250, 260, 2, 11),
    (3, "amy", "garden", 700, 980, 2, 281), (4, "bo", "toys", 15, 500, 3, 486),
    (5, "bo", "toys", 801, 801, 1, 1), (6, "cy", "garden", 0, 60, 2, 61),
    (7, "cy", "garden", 3600, 3600, 1, 1), (8, "cy", "toys", 3605, 4000, 3, 396),
]


def _secs(ts) -> float:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=samples.BASE.tzinfo)
    v = (ts - samples.BASE).total_seconds()
    return int(v) if v == int(v) else v


def test_gap_sessions_and_numbers(spark):
    table = number_sessions(gap_session_table(samples.clicks(spark)))
    got = sorted((r.session_number, r.user_id, r.category, _secs(r.session_start), _secs(r.session_end),
                  r.n_events, r.duration_s) for r in table.collect())
    assert got == EXPECTED_SESSIONS


def test_labels_keep_every_row(spark):
    labelled = label_gap_sessions(samples.clicks(spark))
    assert labelled.count() == 17
    assert labelled.select("session_id").distinct().count() == 8
    per_session = labelled.groupBy("session_id").agg(F.countDistinct("session_start", "session_end").alias("b"))
    assert per_session.where("b != 1").count() == 0


def test_long_gap_has_one_session_per_key(spark):
    assert gap_session_table(samples.clicks(spark), gap=18000).count() == 5


def test_statistics(spark):
    sessions = gap_session_table(samples.clicks(spark))
    med = {r.category: r.median_s for r in median_by(sessions).collect()}
    assert med == {"garden": 61, "toys": 11}
    med_ev = {r.category: r.median_s for r in median_by(sessions, weight="event").collect()}
    assert med_ev == {"garden": 122, "toys": 22}
    b = {r.category: (r.users_low, r.users_mid, r.users_high)
         for r in bands(time_spent_by_user(sessions)).collect()}
    assert b == {"garden": (0, 1, 1), "toys": (1, 0, 2)}
    weighted = {r.category: tuple(r)[1:] for r in bands(time_spent_by_user(sessions, "event"), (60, 90)).collect()}
    assert weighted == {"garden": (0, 0, 2), "toys": (1, 0, 2)}


def test_unsorted_input_on_gap_boundary(spark):
    rows = [(i, "u", "c", "p", "view", s) for i, s in enumerate([1800, 600, 10, 1500, 310, 1200, 11, 2101])]
    got = sorted((_secs(r.session_start), _secs(r.session_end))
                 for r in gap_session_table(samples.events(spark, rows)).collect())
    assert got == [(10, 600), (1200, 1800), (2101, 2101)]


def _spans(spark, times, gap=300):
    rows = [(i, "u", "c", "p", "view", s) for i, s in enumerate(times)]
    t = gap_session_table(samples.events(spark, rows), gap=gap)
    return sorted((r.session_start, r.session_end, r.duration_s) for r in t.collect())


def test_boundary_subsecond_and_bridging(spark):
    assert [(_secs(a), _secs(b)) for a, b, _ in _spans(spark, [0, 300, 601])] == [(0, 300), (601, 601)]
    [(start, end, dur)] = _spans(spark, [0.1, 300.9])
    assert dur == 301 and abs(_secs(start) - 0.1) < 1e-6 and abs(_secs(end) - 300.9) < 1e-6
    assert [(_secs(a), _secs(b)) for a, b, _ in _spans(spark, [2100, 2700, 2400])] == [(2100, 2700)]


def test_sessions_long_past_many_slabs(spark):
    times = list(range(0, 200 * 299, 299))
    [(start, end, dur)] = _spans(spark, times)
    assert _secs(start) == 0 and _secs(end) == times[-1] and dur == times[-1] + 1


def test_interleaving_splits_only_on_request(spark):
    rows = [(1, "u", "A", "p", "view", 0), (2, "u", "B", "p", "view", 10), (3, "u", "A", "p", "view", 20)]
    ev = samples.events(spark, rows)
    assert gap_session_table(ev).count() == 2
    split = interleaved_session_numbers(ev)
    got = sorted((r.category, r.number, r.n_events) for r in split.collect())
    assert got == [("A", 1, 1), ("A", 2, 1), ("B", 2, 1)]


def test_fragment_merge_takes_latest_end_and_nested(spark):
    def frags(spans):
        rows = [(f"f{i}", "u", "c", at(a), at(b), 1, "edge", at(0)) for i, (a, b) in enumerate(spans)]
        schema = ("fragment_id string, user_id string, category string, fragment_start timestamp, "
                  "fragment_end timestamp, n_events long, collector string, written_at timestamp")
        return spark.createDataFrame(rows, schema)
    [m] = merge_fragments(frags([(0, 100), (200, 500)])).collect()
    assert (_secs(m.session_start), _secs(m.session_end), m.n_fragments) == (0, 500, 2)
    [m] = merge_fragments(frags([(0, 1000), (10, 20), (1200, 1250)])).collect()
    assert (_secs(m.session_start), _secs(m.session_end), m.n_fragments, m.first_fragment_id) == (0, 1250, 3, "f0")


def test_null_keys_and_times_are_dropped(spark):
    rows = [(1, None, "A", "p", "v", 0), (2, "u", None, "p", "v", 0), (3, "u", "A", "p", "v", None),
            (4, "u", "A", "p", "v", 5)]
    assert bind_events(samples.events(spark, rows)).count() == 1


def test_band_limits_and_even_median(spark):
    per_user = spark.createDataFrame([("c", f"u{i}", t) for i, t in enumerate([59, 60, 299, 300])],
                                     "category string, user_id string, total_s long")
    [r] = bands(per_user).collect()
    assert (r.users_low, r.users_mid, r.users_high) == (1, 2, 1)
    s = spark.createDataFrame([("c", d, 1) for d in [10, 20, 30, 40]], "category string, duration_s long, n_events long")
    assert median_by(s).collect()[0].median_s == 20


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], samples.EVENT_SCHEMA)
    t = gap_session_table(empty)
    assert t.count() == 0 and "duration_s" in t.columns


def test_nested_round_trip_equals_labels(spark):
    ev = samples.clicks(spark)
    flat = flatten_sessions(collect_sessions(ev)).select("event_id", "session_id", "session_start", "session_end")
    direct = label_gap_sessions(ev).select("event_id", "session_id", "session_start", "session_end")
    assert sorted(flat.collect()) == sorted(direct.collect())
    nested = collect_sessions(ev).where(F.col("n_events") == 3).collect()[0]
    times = [e.event_time for e in nested.events]
    assert times == sorted(times)


def test_merge_intervals_matches_events_as_points(spark):
    ev = samples.clicks(spark)
    merged = merge_intervals(bind_events(ev), ["user_id", "category"], "event_time", "event_time", 300,
                             aggs=[F.count(F.lit(1)).alias("_c")], merge_aggs=[F.sum("_c").alias("n")])
    got = sorted((r.user_id, r.category, _secs(r.session_start), r.n) for r in merged.collect())
    want = sorted((u, c, s, n) for _, u, c, s, _, n, _ in EXPECTED_SESSIONS)
    assert got == want
    assert merged.where(epoch_second("session_end") < epoch_second("session_start")).count() == 0


def test_csv_exports_read_split_and_typed(spark, scratch):
    import os
    from sessionkit.sources.landing import bind_csv_events, read_events_csv
    # made-up export lines: a quoted comma, doubled quotes, a repeated header, a bad time
    text = ("category,product,userId,eventTime,eventType\n"
            'book,"Pen, blue",u1,2026-03-02 10:00:00,page_view\n'
            'book,"The ""Best"" Pen",u1,2026-03-02 10:01:00,purchase\n'
            "category,product,userId,eventTime,eventType\n"
            "book,x,u2,2026-02-30 10:00:00,page_view\n")
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write(text)
    rows = read_events_csv(spark, scratch)
    assert rows.count() == 3
    typed = sorted(r.product for r in bind_csv_events(rows).collect())
    assert typed == ["Pen, blue", 'The "Best" Pen']


def test_nested_parts_flatten_to_the_same_rows(spark):
    ev = samples.clicks(spark)
    parts = collect_sessions(ev, part_s=60)
    assert parts.count() > collect_sessions(ev).count()
    flat = flatten_sessions(parts).select("event_id", "session_id")
    direct = label_gap_sessions(ev).select("event_id", "session_id")
    assert sorted(flat.collect()) == sorted(direct.collect())


def test_very_long_csv_fields_and_lines(spark):
    from sessionkit.sources.landing import WELL_FORMED, raw_fields
    # made-up export lines: one long quoted field, one line of commas only, one quote left open after many fields
    quoted = '"' + 'a, ""b"" ' * 12_000 + '"'
    lines = spark.createDataFrame([(1, f"toys,{quoted},u1,2026-03-02 10:00:00,view"), (2, "," * 20_000),
                                   (3, "," * 20_000 + '"open')], "n int, line string")
    got = {r.n: (r.fields, r.ok) for r in lines.select(
        "n", F.size(raw_fields(F.col("line"))).alias("fields"),
        F.concat(F.lit(","), "line").rlike(WELL_FORMED).alias("ok")).collect()}
    assert got == {1: (5, True), 2: (20_001, True), 3: (20_001, False)}


def test_csv_sink_returns_every_value(spark, scratch):
    from sessionkit.sources.sinks import read_csv, write_csv
    values = ["", None, "a\nb", "a\r\nb", "a\rb", 'say "hi"', "back\\slash", " edge ", ",", '"']
    df = spark.createDataFrame(list(enumerate(values)), "n int, v string")
    write_csv(df, scratch + "/out")
    assert dict(map(tuple, read_csv(spark, scratch + "/out", df.schema).collect())) == dict(enumerate(values))


def test_spelling_key_trims_blanks_of_any_script(spark):
    from sessionkit.functions.text import spelling_key
    df = spark.createDataFrame([("\u00a0Kitchen\u3000",), (" KITCHEN\t",)], "c string")
    assert {r[0] for r in df.select(spelling_key("c")).collect()} == {"kitchen"}
