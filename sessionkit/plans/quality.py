"""Data-quality reports: repeated deliveries, bad clocks, late data, spelling variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionkit.functions.text import spelling_key
from sessionkit.functions.time import epoch_second, floor_div, utc_date, utc_instant
from sessionkit.operators.intervals import slab_width
from sessionkit.operators.sessions import gap_session_table, session_groups, slab_session_map
from sessionkit.plans.common import shop_events
from sessionkit.plans.sql import sessions_cte
from sessionkit.sources.events import bind_events
from sessionkit.sources.tables import EVENT_COLUMNS, read_table

FUTURE_US = 300 * 1_000_000
STALE_US = 7 * 86400 * 1_000_000


def dedup_deliveries(events: DataFrame, key: str = "event_id", received: str = "received_time") -> DataFrame:
    """One row per ``key``: the delivery received first.

    A grouped ``min`` over (received time, row) is combined map-side, so a
    task forwards one row per id it saw instead of every copy.
    """
    others = [c for c in events.columns if c not in (key, received)]
    packed = F.struct(F.col(received).alias(received), *[F.col(c).alias(c) for c in others])
    first = events.groupBy(key).agg(F.min(packed).alias("_r"))
    return first.select(key, *[F.col(f"_r.{c}").alias(c) for c in [received, *others]]).select(*events.columns)


def events_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events with repeated deliveries removed, keeping each id's earliest delivery."""
    return dedup_deliveries(shop_events(spark, base_dir).select(*EVENT_COLUMNS))


EVENTS_DEDUP_SQL = """SELECT event_id, user_id, category, product, event_type, event_time, received_time, page_url
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_time) AS rn FROM shop_events)
WHERE rn = 1"""


def _skew_us():
    return F.unix_micros("received_time") - F.unix_micros("event_time")


def event_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows failing each validation rule, with the total, one row per rule."""
    ev = shop_events(spark, base_dir)
    skew = _skew_us()
    rules = [("null_user_id", F.col("user_id").isNull()),
             ("null_category", F.col("category").isNull()),
             ("null_product", F.col("product").isNull()),
             ("null_event_type", F.col("event_type").isNull()),
             ("null_event_time", F.col("event_time").isNull()),
             ("future_time", F.coalesce(-skew > FUTURE_US, F.lit(False))),
             ("stale_time", F.coalesce(skew > STALE_US, F.lit(False)))]
    agg = ev.agg(*[F.count_if(c).alias(name) for name, c in rules],
                 F.count(F.lit(1)).alias("_total"), F.count_distinct("event_id").alias("_ids"))
    names = [n for n, _ in rules] + ["repeat_delivery"]
    values = [F.col(n) for n, _ in rules] + [F.col("_total") - F.col("_ids")]
    pairs = F.array(*[F.struct(F.lit(n).alias("rule"), v.cast("long").alias("failing"))
                      for n, v in zip(names, values)])
    return agg.select(F.inline(pairs), F.col("_total").alias("total"))


EVENT_VALIDATION_REPORT_SQL = """WITH t AS (SELECT count(*) AS total FROM shop_events),
r AS (
  SELECT 'null_user_id' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS failing FROM shop_events
  UNION ALL SELECT 'null_category', count(*) FILTER (WHERE category IS NULL) FROM shop_events
  UNION ALL SELECT 'null_product', count(*) FILTER (WHERE product IS NULL) FROM shop_events
  UNION ALL SELECT 'null_event_type', count(*) FILTER (WHERE event_type IS NULL) FROM shop_events
  UNION ALL SELECT 'null_event_time', count(*) FILTER (WHERE event_time IS NULL) FROM shop_events
  UNION ALL SELECT 'future_time', count(*) FILTER (WHERE epoch_us(event_time) - epoch_us(received_time) > 300000000) FROM shop_events
  UNION ALL SELECT 'stale_time', count(*) FILTER (WHERE epoch_us(received_time) - epoch_us(event_time) > 604800000000) FROM shop_events
  UNION ALL SELECT 'repeat_delivery', count(*) - count(DISTINCT event_id) FROM shop_events
)
SELECT rule, failing, total FROM r, t"""


def clock_skew_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose device time is over 300 s after receipt ('future') or over 7 days before ('stale')."""
    ev = shop_events(spark, base_dir).where(F.col("event_time").isNotNull())
    skew = _skew_us()
    reason = F.when(-skew > FUTURE_US, "future").when(skew > STALE_US, "stale")
    return (ev.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("event_id", "user_id", "event_time", "received_time", "reason",
                    F.expr("(unix_micros(received_time) - unix_micros(event_time)) div 1000000").alias("skew_s")))


CLOCK_SKEW_EVENTS_SQL = """SELECT event_id, user_id, event_time, received_time,
       CASE WHEN epoch_us(event_time) - epoch_us(received_time) > 300000000 THEN 'future' ELSE 'stale' END AS reason,
       CAST(trunc((epoch_us(received_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS skew_s
FROM shop_events
WHERE event_time IS NOT NULL AND (epoch_us(event_time) - epoch_us(received_time) > 300000000
                                  OR epoch_us(received_time) - epoch_us(event_time) > 604800000000)"""


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of receipt: rows, rows late by over an hour and over a day, rows without time."""
    ev = shop_events(spark, base_dir)
    skew = _skew_us()
    return ev.groupBy(utc_date("received_time").alias("received_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(skew > 3600 * 1_000_000, F.lit(False))).alias("late_1h"),
        F.count_if(F.coalesce(skew > 86400 * 1_000_000, F.lit(False))).alias("late_1d"),
        F.count_if(F.col("event_time").isNull()).alias("no_time"))


LATE_ARRIVAL_REPORT_SQL = """SELECT CAST(make_timestamp(epoch_us(received_time)) AS DATE) AS received_date,
       count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_time) - epoch_us(event_time) > 3600000000) AS late_1h,
       count(*) FILTER (WHERE epoch_us(received_time) - epoch_us(event_time) > 86400000000) AS late_1d,
       count(*) FILTER (WHERE event_time IS NULL) AS no_time
FROM shop_events GROUP BY 1"""


def category_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw category spellings that share a canonical form with another spelling, with row counts."""
    ev = shop_events(spark, base_dir).where(F.col("category").isNotNull())
    raw = ev.groupBy(F.col("category").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    raw = raw.withColumn("canonical", spelling_key("raw"))
    n = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return raw.withColumn("_n", n).where(F.col("_n") > 1).select("canonical", "raw", "rows")


CATEGORY_SPELLING_VARIANTS_SQL = """WITH r AS (
  SELECT category AS raw, count(*) AS rows,
         lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS canonical
  FROM shop_events WHERE category IS NOT NULL GROUP BY category
)
SELECT canonical, raw, rows FROM (SELECT *, count(*) OVER (PARTITION BY canonical) AS n FROM r) WHERE n > 1"""


def fragment_fault() -> Column:
    """The first check that a stored fragment fails, or null."""
    return (F.when(F.col("fragment_end").isNull(), "null_end")
            .when(F.col("fragment_end") < F.col("fragment_start"), "end_before_start")
            .when(F.col("category").isNull(), "null_category")
            .when(F.col("n_events") < 1, "no_events"))


def fragment_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored fragments that fail validation, with the first failing check."""
    f = read_table(spark, base_dir, "session_fragments")
    return (f.withColumn("reason", fragment_fault()).where(F.col("reason").isNotNull())
            .select("fragment_id", "user_id", "collector", "reason"))


FRAGMENT_QUARANTINE_SQL = """SELECT fragment_id, user_id, collector,
       CASE WHEN fragment_end IS NULL THEN 'null_end'
            WHEN fragment_end < fragment_start THEN 'end_before_start'
            WHEN category IS NULL THEN 'null_category'
            ELSE 'no_events' END AS reason
FROM session_fragments
WHERE fragment_end IS NULL OR fragment_end < fragment_start OR category IS NULL OR n_events < 1"""


CUTOFF = "2026-03-16 00:00:00"


def revised_sessions(events: DataFrame, cutoff: str, gap: int = 300) -> DataFrame:
    """Sessions published from rows received before ``cutoff`` that later rows changed.

    Added rows only extend or merge sessions, so each early session lies in
    one final session; it is found by an equi-join on (key, slab of the early
    start), since that start is itself an event of the final sessionization.
    """
    keys = ["user_id", "category"]
    early_rows = events.where(F.col("received_time") < utc_instant(cutoff))
    early = gap_session_table(early_rows, gap=gap)
    _, groups = session_groups(events, keys, "event_time", gap)
    final = slab_session_map(groups, keys, "_fid", "final_start", "final_end", "_fn")
    early = early.withColumn("_slab", floor_div(epoch_second("session_start"), slab_width(gap)))
    changed = ((F.col("final_start") != F.col("session_start")) | (F.col("final_end") != F.col("session_end"))
               | (F.col("_fn") != F.col("n_events")))
    return (early.join(final, [*keys, "_slab"]).where(changed)
            .select(*keys, "session_start", "session_end", "n_events", "final_start", "final_end"))


def late_session_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions published at the 2026-03-16 cutoff that later-arriving events changed."""
    ev = bind_events(shop_events(spark, base_dir), columns=["event_id", "user_id", "category",
                                                           "event_time", "received_time"])
    return revised_sessions(ev, CUTOFF)


LATE_SESSION_REVISIONS_SQL = ("WITH early_rows AS (SELECT * FROM shop_events WHERE received_time < TIMESTAMPTZ '"
                              + CUTOFF + "+00'), "
                              + sessions_cte(300, "early_rows", "_e") + ", "
                              + sessions_cte(300, "shop_events", "_f") + """
SELECT e.user_id, e.category, e.session_start, e.session_end, e.n_events,
       f.session_start AS final_start, f.session_end AS final_end
FROM sessions_e e JOIN sessions_f f
  ON e.user_id = f.user_id AND e.category = f.category
 AND f.session_start <= e.session_start AND f.session_end >= e.session_end
WHERE NOT (f.session_start = e.session_start AND f.session_end = e.session_end
           AND f.n_events = e.n_events)""")


def canonical_category_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap sessions keyed by the canonical category, so spelling variants share sessions.

    The category is trimmed of edge white space and lower-cased before
    binding; otherwise sessions follow the 300-second gap rule.
    """
    ev = shop_events(spark, base_dir).withColumn("category", spelling_key("category"))
    return gap_session_table(bind_events(ev)).select(
        "user_id", "category", "session_start", "session_end", "n_events", "duration_s")


CANONICAL_CATEGORY_SESSIONS_SQL = ("WITH canon AS (SELECT * REPLACE (lower(regexp_replace(category, "
                                   "'^\\s+|\\s+$', '', 'g')) AS category) FROM shop_events), "
                                   + sessions_cte(300, "canon") + """
SELECT user_id, category, session_start, session_end, n_events, duration_s FROM sessions""")
