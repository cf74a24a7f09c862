"""How many sessions are open at once, to size the shop's servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionkit.functions.time import epoch_second, floor_div
from sessionkit.operators.sessions import gap_session_table
from sessionkit.plans.common import run_folder
from sessionkit.plans.curation import CURATED_CTE, curated_events_job

HOUR_S = 3600


def open_by_hour(sessions: DataFrame) -> DataFrame:
    """Per UTC hour the most sessions open in one second, the first such second, and all open seconds.

    A session is open from its first to its last whole second, both included.
    Each hour that it touches gets one opening and one closing; these shrink to
    one row per second before they are ordered, so an hour is at most 3,601 rows
    however many sessions it holds.  Hours without open sessions have no row.
    """
    spans = sessions.select(epoch_second("session_start").alias("first"), epoch_second("session_end").alias("last"))
    hours = F.explode(F.sequence(floor_div(F.col("first"), HOUR_S), floor_div(F.col("last"), HOUR_S)))
    parts = spans.select("*", hours.alias("hour")).select(
        "hour", F.greatest("first", F.col("hour") * HOUR_S).alias("first"),
        F.least("last", F.col("hour") * HOUR_S + HOUR_S - 1).alias("last"))
    opening = F.struct(F.col("first").alias("second"), F.lit(1).alias("change"), (F.col("last") - F.col("first") + 1).alias("open_s"))
    closing = F.struct((F.col("last") + 1).alias("second"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("open_s"))
    seconds = (parts.select("hour", F.inline(F.array(opening, closing))).groupBy("hour", "second")
               .agg(F.sum("change").alias("change"), F.sum("open_s").alias("open_s")))
    so_far = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (seconds.withColumn("open", F.sum("change").over(so_far)).groupBy("hour")
            .agg(F.min(F.struct((-F.col("open")).alias("less"), "second")).alias("peak"), F.sum("open_s").alias("open_s"))
            .select(F.timestamp_seconds(F.col("hour") * HOUR_S).alias("hour"), (-F.col("peak.less")).alias("peak_sessions"),
                    F.timestamp_seconds("peak.second").alias("peak_at"), "open_s"))


def peak_open_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The busiest second of every hour, from the gap sessions of curated events."""
    events = curated_events_job(spark, base_dir, run_folder(spark, "peak_open_sessions"))
    return open_by_hour(gap_session_table(events.where("category is not null")))


#: Counts open sessions second by second.
PEAK_OPEN_SESSIONS_SQL = f"""WITH {CURATED_CTE}, timed AS (
  SELECT user_id, category, CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT) AS s FROM curated WHERE category IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY user_id, category ORDER BY s) <= 300 THEN 0 ELSE 1 END AS opens FROM timed
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id, category ORDER BY s ROWS UNBOUNDED PRECEDING) AS n FROM flagged
), spans AS (
  SELECT min(s) AS a, max(s) AS b FROM numbered GROUP BY user_id, category, n
), seconds AS (
  SELECT s, count(*) AS open FROM (SELECT unnest(range(a, b + 1)) AS s FROM spans) GROUP BY s
)
SELECT to_timestamp(s // 3600 * 3600) AS hour, max(open) AS peak_sessions,
       to_timestamp(arg_min(s, (-open, s))) AS peak_at, CAST(sum(open) AS BIGINT) AS open_s
FROM seconds GROUP BY s // 3600"""
