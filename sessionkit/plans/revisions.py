"""How reports of a day change while late events still arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionkit.functions.time import epoch_second, floor_div
from sessionkit.operators.intervals import stitch, with_slab
from sessionkit.operators.sessions import KEYS
from sessionkit.plans.common import shop_events
from sessionkit.sources.events import bind_events

DAY_S = 86400


def daily_revisions(events: DataFrame, days: int = 5, gap: int = 300) -> DataFrame:
    """Session figures per start date and category as they stood 0 to ``days - 1`` days later.

    Figures of day S after k days come from the events received before the end
    of day S + k.  Events first shrink to one row per key, slab of time and day
    of receipt.  Each such row then joins only the cutoffs it can matter to:
    from its receipt, and from the day on which the longest session around it
    starts, to ``days`` days after its own date.  So one scan serves all
    cutoffs, and no row is copied more often than that.  Sessions then shrink to
    counts per duration, which hold the median, and a user counts with the
    first session of a day, so no step keeps lists of durations or users.
    The copies are made where the rows are sorted, so these are dealt over all
    ``spark.sql.shuffle.partitions`` instead of as few tasks as would do without copies.
    """
    keys = list(KEYS)
    slabs = with_slab(events, "event_time", gap).groupBy(*keys, "_slab", floor_div(epoch_second("received_time"), DAY_S).alias("_received")).agg(
        F.min("_sec").alias("_lo"), F.max("_sec").alias("_hi"))
    whole = Window.partitionBy(*keys, "_seq")
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    begins = stitch(slabs.repartition(tasks, *keys), keys, gap).select(*keys, "_lo", "_hi", "_received", floor_div(F.min("_lo").over(whole), DAY_S).alias("_begin"))
    first, last = F.greatest("_received", "_begin") + 1, floor_div(F.col("_hi") + gap, DAY_S) + days
    seen = begins.where(first <= last).select(*keys, "_lo", "_hi", F.explode(F.sequence(first, last)).alias("_cutoff"))
    sessions = stitch(seen, [*keys, "_cutoff"], gap).groupBy(*keys, "_cutoff", "_seq").agg(
        floor_div(F.min("_lo"), DAY_S).alias("_day"), (F.max("_hi") - F.min("_lo") + 1).alias("duration_s"))
    after = F.col("_cutoff") - F.col("_day") - 1
    figure = ["start_date", "days_after", "category"]
    nth = F.row_number().over(Window.partitionBy(*keys, "_cutoff", "_day").orderBy("_seq"))
    durations = (sessions.where(after.between(0, days - 1)).withColumn("_nth", nth)
                 .groupBy(F.date_from_unix_date(F.col("_day").cast("int")).alias("start_date"), after.cast("int").alias("days_after"), "category", "duration_s")
                 .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_nth") == 1).alias("_users")))
    upto = F.sum("_n").over(Window.partitionBy(*figure).orderBy("duration_s"))
    half = 2 * upto >= F.sum("_n").over(Window.partitionBy(*figure))
    return durations.withColumn("_half", half).groupBy(*figure).agg(
        F.sum("_n").alias("sessions"), F.sum("_users").alias("users"), F.sum(F.col("duration_s") * F.col("_n")).alias("total_s"),
        F.min(F.when(F.col("_half"), F.col("duration_s"))).alias("median_s"))


def daily_report_revisions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's sessions per category as known at its end and one to four days later."""
    return daily_revisions(bind_events(shop_events(spark, base_dir), columns=[*KEYS, "event_time", "received_time"]))


DAILY_REPORT_REVISIONS_JOB_SQL = """WITH ev AS (
  SELECT user_id, category, event_id, event_time, CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT) AS sec,
         CAST(floor(epoch_us(received_time) / 86400000000) AS BIGINT) AS received
  FROM shop_events WHERE user_id IS NOT NULL AND category IS NOT NULL AND event_time IS NOT NULL
), cutoffs AS (
  SELECT DISTINCT CAST(floor(sec / 86400) AS BIGINT) + k AS cutoff FROM ev, range(1, 6) AS r(k)
), flagged AS (
  SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY cutoff, user_id, category ORDER BY event_time, event_id) <= 300 THEN 0 ELSE 1 END AS is_new
  FROM cutoffs JOIN ev ON received < cutoff
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY cutoff, user_id, category ORDER BY event_time, event_id
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq FROM flagged
), sessions AS (
  SELECT cutoff, user_id, category, CAST(floor(min(sec) / 86400) AS BIGINT) AS day, max(sec) - min(sec) + 1 AS duration_s
  FROM numbered GROUP BY cutoff, user_id, category, seq
)
SELECT DATE '1970-01-01' + CAST(day AS INT) AS start_date, CAST(cutoff - day - 1 AS INT) AS days_after, category, count(*) AS sessions,
       count(DISTINCT user_id) AS users, CAST(sum(duration_s) AS BIGINT) AS total_s, CAST(quantile_disc(duration_s, 0.5) AS BIGINT) AS median_s
FROM sessions WHERE cutoff - day BETWEEN 1 AND 5 GROUP BY cutoff, day, category"""
