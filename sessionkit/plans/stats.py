"""Per-category and per-user statistics of gap sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.functions.time import utc_date
from sessionkit.operators.sessions import gap_session_table
from sessionkit.plans.common import session_events
from sessionkit.plans.sql import SESSIONS_300


def sessions_300(spark: SparkSession, base_dir: str, aggs=(), merge_aggs=()) -> DataFrame:
    """The 300-second gap session table, optionally with extra mergeable per-session measures."""
    return gap_session_table(session_events(spark, base_dir), aggs=aggs, merge_aggs=merge_aggs)


def lower_median(c: str) -> Column:
    """Exact lower median: the smallest v with at least half the values <= v."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").cast("long")


def median_by(sessions: DataFrame, by: str = "category", weight: str = "session",
              exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Median session duration per ``by``.

    ``weight="session"`` counts each session's duration once; ``"event"``
    multiplies it by the session's event count.  ``exact=False`` uses
    ``percentile_approx`` (rank error about n / accuracy), which keeps a
    bounded sketch per group instead of a count per distinct value.
    """
    value = F.col("duration_s") if weight == "session" else F.col("duration_s") * F.col("n_events")
    v = sessions.select(by, value.alias("_v"))
    med = lower_median("_v") if exact else F.percentile_approx("_v", 0.5, accuracy).cast("long")
    return v.groupBy(by).agg(med.alias("median_s"), F.count(F.lit(1)).alias("n_sessions"))


def median_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower median gap-session duration per category, each session counted once."""
    return median_by(sessions_300(spark, base_dir))


MEDIAN_DURATION_SQL = "WITH " + SESSIONS_300 + """
SELECT category, CAST(quantile_disc(duration_s, 0.5) AS BIGINT) AS median_s, count(*) AS n_sessions
FROM sessions GROUP BY category"""


def median_duration_event_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median of duration x event count per category, the event-weighted statistic."""
    return median_by(sessions_300(spark, base_dir), weight="event").select("category", "median_s")


MEDIAN_DURATION_EVENT_WEIGHTED_SQL = "WITH " + SESSIONS_300 + """
SELECT category, CAST(quantile_disc(duration_s * n_events, 0.5) AS BIGINT) AS median_s
FROM sessions GROUP BY category"""


def median_duration_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median duration per category from a bounded quantile sketch."""
    return median_by(sessions_300(spark, base_dir), exact=False)


def duration_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile session durations per category."""
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return (sessions_300(spark, base_dir).groupBy("category")
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("n_sessions"))
            .select("category", F.col("_q")[0].cast("long").alias("p50_s"),
                    F.col("_q")[1].cast("long").alias("p90_s"),
                    F.col("_q")[2].cast("long").alias("p99_s"), "n_sessions"))


def time_spent_by_user(sessions: DataFrame, weight: str = "session") -> DataFrame:
    """Total session time and session count per (category, user)."""
    value = F.col("duration_s") if weight == "session" else F.col("duration_s") * F.col("n_events")
    return sessions.groupBy("category", "user_id").agg(
        F.sum(value).alias("total_s"), F.count(F.lit(1)).alias("sessions"))


def user_time_spent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total gap-session time each user spent in each category."""
    return time_spent_by_user(sessions_300(spark, base_dir))


USER_TIME_SPENT_SQL = "WITH " + SESSIONS_300 + """
SELECT category, user_id, CAST(sum(duration_s) AS BIGINT) AS total_s, count(*) AS sessions
FROM sessions GROUP BY category, user_id"""


def bands(per_user: DataFrame, bounds=(60, 300),
          names=("users_low", "users_mid", "users_high")) -> DataFrame:
    """Users per category in three half-open bands of their total time.

    The per-user table has one row per (category, user), so plain conditional
    counts equal distinct user counts and no Expand of the rows is needed.
    """
    lo, hi = bounds
    t = F.col("total_s")
    return per_user.groupBy("category").agg(
        F.count_if(t < lo).alias(names[0]),
        F.count_if((t >= lo) & (t < hi)).alias(names[1]),
        F.count_if(t >= hi).alias(names[2]))


def time_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per category who spent under 1 min, 1 to 5 min, and 5 min or more."""
    return bands(time_spent_by_user(sessions_300(spark, base_dir)))


TIME_BANDS_SQL = "WITH " + SESSIONS_300 + """, per_user AS (
  SELECT category, user_id, sum(duration_s) AS total_s FROM sessions GROUP BY category, user_id
)
SELECT category, count(*) FILTER (WHERE total_s < 60) AS users_low,
       count(*) FILTER (WHERE total_s >= 60 AND total_s < 300) AS users_mid,
       count(*) FILTER (WHERE total_s >= 300) AS users_high
FROM per_user GROUP BY category"""


def time_bands_event_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per category by event-weighted total, cut at 60 and 90 s (less_1_min, from_1_to_1_5_min, more_5_min)."""
    per_user = time_spent_by_user(sessions_300(spark, base_dir), weight="event")
    return bands(per_user, (60, 90), ("less_1_min", "from_1_to_1_5_min", "more_5_min"))


TIME_BANDS_EVENT_WEIGHTED_SQL = "WITH " + SESSIONS_300 + """, per_user AS (
  SELECT category, user_id, sum(duration_s * n_events) AS total_s
  FROM sessions GROUP BY category, user_id
)
SELECT category, count(*) FILTER (WHERE total_s < 60) AS less_1_min,
       count(*) FILTER (WHERE total_s >= 60 AND total_s < 90) AS from_1_to_1_5_min,
       count(*) FILTER (WHERE total_s >= 90) AS more_5_min
FROM per_user GROUP BY category"""


def sessions_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions, distinct users and total session time per UTC start date and category."""
    s = sessions_300(spark, base_dir).withColumn("session_date", utc_date("session_start"))
    return s.groupBy("session_date", "category").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users"),
        F.sum("duration_s").alias("total_s"))


SESSIONS_PER_DAY_SQL = "WITH " + SESSIONS_300 + """
SELECT CAST(make_timestamp(start_sec * 1000000) AS DATE) AS session_date, category,
       count(*) AS sessions, count(DISTINCT user_id) AS users, CAST(sum(duration_s) AS BIGINT) AS total_s
FROM sessions GROUP BY 1, 2"""


def session_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per category in power-of-two duration buckets (1 s, 2-3 s, 4-7 s, ...)."""
    bucket = (F.length(F.bin("duration_s")) - 1).cast("int")
    s = sessions_300(spark, base_dir).withColumn("bucket", bucket)
    return (s.groupBy("category", "bucket").agg(F.count(F.lit(1)).alias("sessions"))
            .select("category", "bucket", F.expr("shiftleft(CAST(1 AS BIGINT), bucket)").alias("lower_s"),
                    (F.expr("shiftleft(CAST(1 AS BIGINT), bucket + 1)") - 1).alias("upper_s"),
                    "sessions"))


SESSION_LENGTH_HISTOGRAM_SQL = "WITH " + SESSIONS_300 + """, b AS (
  SELECT category, CAST(floor(log2(duration_s)) AS INTEGER) AS bucket FROM sessions
)
SELECT category, bucket, CAST(2 ** bucket AS BIGINT) AS lower_s,
       CAST(2 ** (bucket + 1) - 1 AS BIGINT) AS upper_s, count(*) AS sessions
FROM b GROUP BY category, bucket"""


def bounce_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of sessions per category whose rows are all one event (repeats still bounce)."""
    s = sessions_300(spark, base_dir,
                     aggs=[F.min("event_id").alias("_emin"), F.max("event_id").alias("_emax")],
                     merge_aggs=[(F.min("_emin") == F.max("_emax")).alias("_bounce")])
    return (s.groupBy("category").agg(F.count(F.lit(1)).alias("sessions"),
                                      F.count_if("_bounce").alias("bounces"))
            .withColumn("bounce_rate", F.col("bounces") / F.col("sessions")))


BOUNCE_RATE_BY_CATEGORY_SQL = "WITH " + SESSIONS_300.replace(
    "min(sec) AS start_sec", "min(sec) AS start_sec, count(DISTINCT event_id) AS n_ids") + """
SELECT category, count(*) AS sessions, count(*) FILTER (WHERE n_ids = 1) AS bounces,
       (count(*) FILTER (WHERE n_ids = 1)) / count(*) AS bounce_rate
FROM sessions GROUP BY category"""


def session_conversion_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of sessions per category holding a 'purchase' event."""
    bought = F.max(F.when(F.col("event_type") == "purchase", 1).otherwise(0))
    s = sessions_300(spark, base_dir, aggs=[bought.alias("_p")],
                     merge_aggs=[F.max("_p").alias("_bought")])
    return (s.groupBy("category").agg(F.count(F.lit(1)).alias("sessions"),
                                      F.count_if(F.col("_bought") == 1).alias("purchase_sessions"))
            .withColumn("conversion_rate", F.col("purchase_sessions") / F.col("sessions")))


SESSION_CONVERSION_BY_CATEGORY_SQL = "WITH " + SESSIONS_300.replace(
    "min(sec) AS start_sec",
    "min(sec) AS start_sec, max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS bought") + """
SELECT category, count(*) AS sessions, count(*) FILTER (WHERE bought = 1) AS purchase_sessions,
       (count(*) FILTER (WHERE bought = 1)) / count(*) AS conversion_rate
FROM sessions GROUP BY category"""


def user_session_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: sessions, events, time spent, categories and activity span."""
    return sessions_300(spark, base_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("n_events").alias("events"),
        F.sum("duration_s").alias("total_s"), F.count_distinct("category").alias("categories"),
        F.min("session_start").alias("first_event"), F.max("session_end").alias("last_event"))


USER_SESSION_PROFILE_SQL = "WITH " + SESSIONS_300 + """
SELECT user_id, count(*) AS sessions, CAST(sum(n_events) AS BIGINT) AS events,
       CAST(sum(duration_s) AS BIGINT) AS total_s, count(DISTINCT category) AS categories,
       min(session_start) AS first_event, max(session_end) AS last_event
FROM sessions GROUP BY user_id"""
