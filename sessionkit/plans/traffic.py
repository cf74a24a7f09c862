"""Traffic counts over events: daily and hourly activity, retention, heavy users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionkit.functions.time import hour_start, utc_date
from sessionkit.plans.common import shop_events


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users and event rows per UTC day of event time."""
    ev = shop_events(spark, base_dir).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return ev.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))


DAILY_ACTIVE_USERS_SQL = """SELECT CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS event_date,
       count(DISTINCT user_id) AS users, count(*) AS events
FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1"""


def hourly_events_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct users per category in fixed one-hour windows of event time."""
    ev = shop_events(spark, base_dir).where(F.col("category").isNotNull() & F.col("event_time").isNotNull())
    return (ev.groupBy(hour_start("event_time").alias("window_start"), "category")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "category", "events", "users"))


HOURLY_EVENTS_BY_CATEGORY_SQL = """WITH h AS (
  SELECT make_timestamp(CAST(floor(epoch_us(event_time) / 3600000000) AS BIGINT) * 3600000000) AS ws,
         category, user_id
  FROM shop_events WHERE category IS NOT NULL AND event_time IS NOT NULL
)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, category, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM h GROUP BY ws, category"""


def sliding_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users and rows in one-hour windows sliding every 15 minutes."""
    ev = shop_events(spark, base_dir).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return (ev.groupBy(F.window("event_time", "60 minutes", "15 minutes").alias("w"))
            .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "users", "events"))


SLIDING_ACTIVE_USERS_SQL = """WITH q AS (
  SELECT CAST(floor(epoch_us(event_time) / 900000000) AS BIGINT) AS q, user_id
  FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), w AS (
  SELECT q - k AS s, user_id FROM q, range(0, 4) t(k)
)
SELECT make_timestamp(s * 900000000) AS window_start, make_timestamp((s + 4) * 900000000) AS window_end,
       count(DISTINCT user_id) AS users, count(*) AS events
FROM w GROUP BY s"""


def event_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (category, event type) and their share of the category's rows."""
    ev = shop_events(spark, base_dir).where(F.col("category").isNotNull())
    counts = ev.groupBy("category", "event_type").agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy("category"))
    return counts.withColumn("share", F.col("events") / total)


EVENT_TYPE_MIX_SQL = """SELECT category, event_type, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM shop_events WHERE category IS NOT NULL GROUP BY category, event_type"""


def iso_week(d) -> F.Column:
    """Monday starting the ISO week of a date."""
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def retention_by_week(spark: SparkSession, base_dir: str, weeks: int = 3) -> DataFrame:
    """Weekly cohorts by first event, and how many are active 0..``weeks`` weeks later."""
    ev = shop_events(spark, base_dir).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    active = ev.select("user_id", iso_week(utc_date("event_time")).alias("week")).distinct()
    cohort = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    after = (F.datediff("week", "cohort_week") / 7).cast("int")
    hits = (active.join(cohort, "user_id").withColumn("weeks_after", after)
            .where(F.col("weeks_after") <= weeks)
            .groupBy("cohort_week", "weeks_after").agg(F.count(F.lit(1)).alias("active")))
    grid = sizes.select("cohort_week", "cohort_size",
                        F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("weeks_after"))
    return (grid.join(hits, ["cohort_week", "weeks_after"], "left")
            .select("cohort_week", "weeks_after", "cohort_size",
                    F.coalesce("active", F.lit(0)).cast("long").alias("active")))


RETENTION_BY_WEEK_SQL = """WITH a AS (
  SELECT DISTINCT user_id,
         CAST(date_trunc('week', CAST(make_timestamp(epoch_us(event_time)) AS DATE)) AS DATE) AS week
  FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), c AS (
  SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id
), s AS (
  SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week
), g AS (
  SELECT cohort_week, cohort_size, CAST(k AS INTEGER) AS weeks_after FROM s, range(0, 4) t(k)
), h AS (
  SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS weeks_after, count(*) AS active
  FROM a JOIN c USING (user_id) GROUP BY 1, 2
)
SELECT g.cohort_week, g.weeks_after, g.cohort_size, coalesce(h.active, 0) AS active
FROM g LEFT JOIN h USING (cohort_week, weeks_after)"""


def heavy_users(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Users with the most events (rank <= n, ties kept) and their share of all rows.

    The rank filter lets Spark keep only each task's top ranks before the
    single ordered window, so that window sees a bounded number of users.
    """
    ev = shop_events(spark, base_dir).where(F.col("user_id").isNotNull())
    counts = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    total = ev.count()
    ranked = (counts.withColumn("rank", F.rank().over(Window.orderBy(F.col("events").desc())))
              .where(F.col("rank") <= n))
    return ranked.select("user_id", "events", F.col("rank").cast("int"),
                         (F.col("events") / F.lit(float(max(total, 1)))).alias("share"))


HEAVY_USERS_SQL = """WITH c AS (
  SELECT user_id, count(*) AS events FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id
), r AS (
  SELECT *, CAST(rank() OVER (ORDER BY events DESC) AS INTEGER) AS rank,
         events / sum(events) OVER () AS share
  FROM c
)
SELECT user_id, events, rank, share FROM r WHERE rank <= 20"""


def approx_distinct_users_by_category(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct-user estimate and exact row count per category."""
    ev = shop_events(spark, base_dir).where(F.col("user_id").isNotNull() & F.col("category").isNotNull())
    return ev.groupBy("category").agg(F.approx_count_distinct("user_id", rsd).alias("users_approx"),
                                      F.count(F.lit(1)).alias("events"))
