"""Column helpers: ids, epoch seconds, UTC dates and parsing."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from sessionkit.functions.keys import session_key
from sessionkit.functions.time import epoch_second, parse_utc, utc_date


def test_session_ids_are_injective_for_tricky_text(spark):
    # made-up keys whose plain concatenations collide
    texts = ["a", "a|", "|a", "1:a", "a|1:b", "b", "", "|", ":", '"q"', "\u00e9", "e\u0301", "日本", "~", None]
    rows = [(u, c, s) for u, c in itertools.product(texts, texts) for s in (0, 1, -1, 12)]
    df = spark.createDataFrame(rows, "user_id string, category string, sec long")
    ids = df.select(session_key(["user_id", "category"], F.col("sec")).alias("id")).collect()
    assert len({r.id for r in ids}) == len(rows)
    again = df.select(session_key(["user_id", "category"], F.col("sec")).alias("id")).collect()
    assert [r.id for r in ids] == [r.id for r in again]


def test_epoch_seconds_floor_and_utc_dates(spark):
    utc = dt.timezone.utc
    rows = [(dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=utc),),
            (dt.datetime(2026, 3, 2, 0, 0, 0, 1, tzinfo=utc),)]
    out = spark.createDataFrame(rows, "t timestamp").select(epoch_second("t").alias("s"), utc_date("t").alias("d")).collect()
    assert [r.s for r in out] == [-1, 1772409600]
    assert [str(r.d) for r in out] == ["1969-12-31", "2026-03-02"]


def test_utc_parsing_is_strict_and_zone_free(spark):
    texts = ["2026-03-02 10:00:00", "2026-02-30 10:00:00", "2026-03-02 24:00:00", "n/a"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = [r.s for r in df.select(F.unix_seconds(parse_utc(F.col("x"))).alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [1772445600, None, None, None]
