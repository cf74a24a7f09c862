"""Session labelling, session tables, ids, numbering and fragment merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.operators.intervals import merge_intervals
from sessionkit.operators.nested import collect_sessions as nest_sessions
from sessionkit.operators.nested import flatten_sessions as unnest_sessions
from sessionkit.operators.sessions import (gap_session_table, interleaved_session_numbers,
                                           label_gap_sessions, number_sessions, session_keys)
from sessionkit.plans.common import session_events, shop_events
from sessionkit.plans.sql import EVENTS_CTE, SESSION_ID_EXPR, SESSIONS_300, sessions_cte
from sessionkit.sources.events import bind_events, valid_fragments
from sessionkit.sources.tables import read_table

LABEL_COLUMNS = ["event_id", "user_id", "category", "event_time", "session_id",
                 "session_start", "session_end"]
SESSION_COLUMNS = ["user_id", "category", "session_start", "session_end", "n_events", "duration_s"]


def bound_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event rows with user, category and time present, fields unchanged."""
    return bind_events(shop_events(spark, base_dir))


BOUND_EVENTS_SQL = """SELECT event_id, user_id, category, product, event_type, event_time
FROM shop_events
WHERE user_id IS NOT NULL AND category IS NOT NULL AND event_time IS NOT NULL"""


def gap_sessions(spark: SparkSession, base_dir: str, gap: int = 300) -> DataFrame:
    """Every event labelled with its gap session's id and first and last event time."""
    return label_gap_sessions(session_events(spark, base_dir), gap=gap).select(*LABEL_COLUMNS)


def _labels_sql(gap: int) -> str:
    return "WITH " + sessions_cte(gap) + f""",
labelled AS (
  SELECT n.event_id, n.user_id, n.category, n.event_time, s.start_sec,
         s.session_start, s.session_end
  FROM numbered n JOIN sessions s USING (user_id, category, seq)
)
SELECT event_id, user_id, category, event_time, {SESSION_ID_EXPR} AS session_id,
       session_start, session_end
FROM labelled"""


GAP_SESSIONS_SQL = _labels_sql(300)


def gap_sessions_30min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap sessions at the coarser 1,800-second gap."""
    return gap_sessions(spark, base_dir, gap=1800)


GAP_SESSIONS_30MIN_SQL = _labels_sql(1800)


def session_table(spark: SparkSession, base_dir: str, gap: int = 300) -> DataFrame:
    """One row per gap session with bounds, event count and duration in seconds."""
    return gap_session_table(session_events(spark, base_dir), gap=gap).select(*SESSION_COLUMNS)


SESSION_TABLE_SQL = "WITH " + SESSIONS_300 + """
SELECT user_id, category, session_start, session_end, n_events, duration_s FROM sessions"""


def session_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each session's deterministic id, a function of its keys and whole start second."""
    sessions = gap_session_table(session_events(spark, base_dir))
    return session_keys(sessions).select("user_id", "category", "session_start", "session_id")


SESSION_IDS_SQL = "WITH " + SESSIONS_300 + f"""
SELECT user_id, category, session_start, {SESSION_ID_EXPR} AS session_id FROM sessions"""


def session_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sessions numbered 1..N in (user, start, category) order."""
    sessions = gap_session_table(session_events(spark, base_dir))
    return number_sessions(sessions).select(
        "user_id", "category", "session_start", "session_end", "n_events", "session_number")


SESSION_NUMBERS_SQL = "WITH " + SESSIONS_300 + """
SELECT user_id, category, session_start, session_end, n_events,
       row_number() OVER (ORDER BY user_id, session_start, category) AS session_number
FROM sessions"""


def session_numbers_interleave_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session groups under one counter running over each user's events in time order.

    Interleaved categories of one user split sessions, as a single running
    count of start flags over (user, time) does.
    """
    return interleaved_session_numbers(session_events(spark, base_dir)).select(
        "user_id", "category", "number", "session_start", "session_end", "n_events")


SESSION_NUMBERS_INTERLEAVE_SPLIT_SQL = "WITH " + EVENTS_CTE + """,
flagged AS (
  SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY user_id, category
                                           ORDER BY event_time, event_id) <= 300
                 THEN 0 ELSE 1 END AS is_new
  FROM ev
), counted AS (
  SELECT *, sum(is_new) OVER (ORDER BY user_id, event_time, event_id
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS number
  FROM flagged
)
SELECT user_id, category, number, min(event_time) AS session_start,
       max(event_time) AS session_end, count(*) AS n_events
FROM counted GROUP BY user_id, category, number"""


def collect_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap sessions as nested records holding their events in time order."""
    return nest_sessions(session_events(spark, base_dir))


COLLECT_SESSIONS_SQL = "WITH " + sessions_cte(300) + """
SELECT s.user_id, s.category, s.session_start, s.session_end, s.n_events,
       list({'event_id': n.event_id, 'product': n.product, 'event_type': n.event_type,
             'event_time': n.event_time}
            ORDER BY n.event_time, n.event_id, n.product NULLS FIRST, n.event_type NULLS FIRST) AS events
FROM sessions s JOIN numbered n USING (user_id, category, seq)
GROUP BY s.user_id, s.category, s.seq, s.session_start, s.session_end, s.n_events"""


def flatten_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested sessions turned back into one row per event with session id and bounds."""
    flat = unnest_sessions(nest_sessions(session_events(spark, base_dir)))
    return flat.select("event_id", "user_id", "category", "product", "event_type", "event_time",
                       "session_id", "session_start", "session_end")


FLATTEN_SESSIONS_SQL = "WITH " + sessions_cte(300) + f"""
SELECT n.event_id, n.user_id, n.category, n.product, n.event_type, n.event_time,
       {SESSION_ID_EXPR.replace('user_id', 's.user_id').replace('category', 's.category')} AS session_id,
       s.session_start, s.session_end
FROM numbered n JOIN sessions s USING (user_id, category, seq)"""


def merge_fragments(fragments: DataFrame, gap: int = 300) -> DataFrame:
    """Merge stored partial sessions of a (user, category) that overlap, nest or lie within ``gap``."""
    first = F.min(F.struct(F.col("fragment_start").alias("s"), F.col("fragment_id").alias("id")))
    merged = merge_intervals(
        valid_fragments(fragments), ["user_id", "category"], "fragment_start", "fragment_end", gap,
        aggs=[F.count(F.lit(1)).alias("_nf"), F.sum("n_events").alias("_ne"), first.alias("_first_f")],
        merge_aggs=[F.sum("_nf").alias("n_fragments"), F.sum("_ne").alias("n_events"),
                    F.min("_first_f").alias("_first_f")])
    return merged.select("user_id", "category", "session_start", "session_end", "n_fragments",
                         "n_events", F.col("_first_f.id").alias("first_fragment_id"))


def merge_session_fragments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole sessions from the collectors' partial session fragments."""
    return merge_fragments(read_table(spark, base_dir, "session_fragments"))


MERGE_SESSION_FRAGMENTS_SQL = """WITH f AS (
  SELECT *, CAST(floor(epoch_us(fragment_start) / 1000000) AS BIGINT) AS s0,
            CAST(floor(epoch_us(fragment_end) / 1000000) AS BIGINT) AS s1
  FROM session_fragments
  WHERE category IS NOT NULL AND fragment_end IS NOT NULL AND fragment_end >= fragment_start
), flagged AS (
  SELECT *, CASE WHEN s0 <= max(s1) OVER (PARTITION BY user_id, category
                                          ORDER BY s0, s1, fragment_start, fragment_end, fragment_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 300
                 THEN 0 ELSE 1 END AS is_new
  FROM f
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY user_id, category
                              ORDER BY s0, s1, fragment_start, fragment_end, fragment_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
  FROM flagged
)
SELECT user_id, category, min(fragment_start) AS session_start, max(fragment_end) AS session_end,
       count(*) AS n_fragments, sum(n_events) AS n_events,
       arg_min(fragment_id, (fragment_start, fragment_id)) AS first_fragment_id
FROM numbered GROUP BY user_id, category, seq"""


GAPS = (60, 300, 1800, 3600, 18000, 86400)


def gap_sensitivity(spark: SparkSession, base_dir: str, gaps=GAPS) -> DataFrame:
    """Number of sessions, multi-event sessions and events for each candidate gap."""
    events = session_events(spark, base_dir)
    parts = []
    for g in gaps:
        t = gap_session_table(events, gap=g)
        parts.append(t.agg(F.count(F.lit(1)).alias("sessions"),
                           F.count_if(F.col("n_events") >= 2).alias("multi_event"),
                           F.sum("n_events").alias("events"))
                     .select(F.lit(g).cast("long").alias("gap_s"), "sessions", "multi_event",
                             "events"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


GAP_SENSITIVITY_SQL = " UNION ALL ".join(
    f"""(WITH {sessions_cte(g)}
SELECT CAST({g} AS BIGINT) AS gap_s, count(*) AS sessions,
       count(*) FILTER (WHERE n_events >= 2) AS multi_event, sum(n_events) AS events
FROM sessions)""" for g in GAPS)
