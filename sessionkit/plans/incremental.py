"""Keeping a stored session table up to date as new events arrive.

Stored sessions and new events are both intervals of a (user, category):
a session is [start, end] worth ``n_events``, a new event is [t, t] worth one.
Merging them by the gap rule gives the same sessions as sessionizing all
events at once, because a stored session is exactly a chain of events whose
pauses are within the gap.  Only keys that received new events are merged;
the sessions of every other key are carried over unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.operators.intervals import merge_intervals
from sessionkit.operators.sessions import with_duration
from sessionkit.plans.common import run_folder, session_events
from sessionkit.plans.session_store import read_sessions, update_sessions
from sessionkit.plans.sessions import merge_fragments
from sessionkit.plans.sql import sessions_cte
from sessionkit.sources.events import bind_events
from sessionkit.sources.sinks import write_parquet
from sessionkit.sources.tables import read_table

KEYS = ["user_id", "category"]
STORED_COLUMNS = ["user_id", "category", "session_start", "session_end", "n_events"]


def upsert_sessions(stored: DataFrame, new_events: DataFrame, gap: int = 300,
                    time: str = "event_time") -> DataFrame:
    """Stored sessions after merging ``new_events`` into them.

    Sessions of keys without new events pass through untouched (a left anti
    join on the key); the rest are re-merged with the new events.
    """
    points = new_events.select(*KEYS, F.col(time).alias("session_start"),
                               F.col(time).alias("session_end"), F.lit(1).cast("long").alias("n_events"))
    touched = points.select(*KEYS).distinct()
    untouched = stored.join(touched, KEYS, "left_anti")
    affected = stored.join(touched, KEYS, "left_semi").unionByName(points)
    merged = merge_intervals(affected, KEYS, "session_start", "session_end", gap,
                             aggs=[F.sum("n_events").alias("_ne")],
                             merge_aggs=[F.sum("_ne").alias("n_events")])
    return untouched.select(*STORED_COLUMNS).unionByName(merged.select(*STORED_COLUMNS))


def stored_from_fragments(fragments: DataFrame, gap: int = 300) -> DataFrame:
    """A stored session table from collector fragments.

    Invalid fragments are dropped and overlapping, nested or adjacent pieces
    are merged, so the table holds whole sessions as an upsert expects.
    """
    return merge_fragments(fragments, gap).select(*STORED_COLUMNS)


def sessions_upsert_from_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the stored fragment table with all events: sessions within 300 s merge.

    The stored table is written first, the upserted table is written as a new
    version beside it and returned as read back.
    """
    out = run_folder(spark, "sessions_upsert", out_dir)
    stored_path, new_path = f"{out}/v0", f"{out}/v1"
    write_parquet(stored_from_fragments(read_table(spark, base_dir, "session_fragments")), stored_path)
    stored = spark.read.parquet(stored_path)
    write_parquet(upsert_sessions(stored, session_events(spark, base_dir)), new_path)
    return spark.read.parquet(new_path)


SESSIONS_UPSERT_FROM_EVENTS_SQL = """WITH iv AS (
  SELECT user_id, category, fragment_start AS s, fragment_end AS e, n_events FROM session_fragments
  WHERE category IS NOT NULL AND fragment_end IS NOT NULL AND fragment_end >= fragment_start
  UNION ALL
  SELECT user_id, category, event_time, event_time, 1 FROM shop_events
  WHERE user_id IS NOT NULL AND category IS NOT NULL AND event_time IS NOT NULL
), f AS (
  SELECT *, CAST(floor(epoch_us(s) / 1000000) AS BIGINT) AS s0,
            CAST(floor(epoch_us(e) / 1000000) AS BIGINT) AS s1 FROM iv
), flagged AS (
  SELECT *, CASE WHEN s0 <= max(s1) OVER (PARTITION BY user_id, category ORDER BY s0, s1
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 300
                 THEN 0 ELSE 1 END AS is_new FROM f
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY user_id, category ORDER BY s0, s1
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq FROM flagged
)
SELECT user_id, category, min(s) AS session_start, max(e) AS session_end, CAST(sum(n_events) AS BIGINT) AS n_events
FROM numbered GROUP BY user_id, category, seq"""


def incremental_session_batches(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Session table built batch by batch over days of arrival; equals one run over all events."""
    out = run_folder(spark, "incremental_sessions", out_dir)
    events = bind_events(read_table(spark, base_dir, "shop_events"),
                         columns=["event_id", "user_id", "category", "event_time", "received_time"])
    return with_duration(read_sessions(spark, update_sessions(spark, events, out)))


INCREMENTAL_SESSION_BATCHES_SQL = "WITH " + sessions_cte(300) + """
SELECT user_id, category, session_start, session_end, n_events, duration_s FROM sessions"""
