"""Small stored summaries that answer questions about any span of days without reading events again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.functions.time import utc_date
from sessionkit.operators.sessions import gap_session_table
from sessionkit.plans.common import run_folder
from sessionkit.plans.curation import curated_events_job
from sessionkit.sources.sinks import write_parquet

#: Accuracy of a day's duration summary: ranks are off by about 0.15%, in some 50 KB at most.
DURATION_K = 2000
#: Visitor summaries keep up to 2 ** 14 hashes (128 KB); counts beyond that are off by about 0.8%.
VISITOR_LG = 14


def daily_durations(sessions: DataFrame) -> DataFrame:
    """One quantile sketch of session durations per category and start date, with the exact number of sessions."""
    return sessions.groupBy("category", utc_date("session_start").alias("start_date")).agg(
        F.count(F.lit(1)).alias("n_sessions"), F.kll_sketch_agg_bigint("duration_s", DURATION_K).alias("durations"))


def rolling_medians(daily: DataFrame, days: int = 7) -> DataFrame:
    """Median duration of every ``days`` days that hold a session, merged from daily summaries."""
    ends = F.explode(F.sequence("start_date", F.date_add("start_date", days - 1))).alias("week_end")
    weeks = daily.select("category", ends, "n_sessions", "durations").groupBy("category", "week_end").agg(
        F.sum("n_sessions").alias("n_sessions"), F.kll_merge_agg_bigint("durations", DURATION_K).alias("durations"))
    return weeks.select("category", "week_end", "n_sessions", F.kll_sketch_get_quantile_bigint("durations", F.lit(0.5)).alias("median_s"))


def rolling_week_medians_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Median session duration per category over any seven days, from a stored summary per day."""
    out = run_folder(spark, "rolling_week_medians", out_dir)
    events = curated_events_job(spark, base_dir, out).where("category is not null")
    write_parquet(daily_durations(gap_session_table(events)), f"{out}/daily_durations")
    return rolling_medians(spark.read.parquet(f"{out}/daily_durations"))


def weekly_visitors(events: DataFrame) -> DataFrame:
    """One sketch of distinct visitors per category and ISO week (its Monday)."""
    day = utc_date("event_time")
    monday = F.date_sub(day, F.weekday(day)).alias("week")
    return events.groupBy("category", monday).agg(F.theta_sketch_agg("user_id", VISITOR_LG).alias("visitors"))


def audience_overlap(weekly: DataFrame) -> DataFrame:
    """Visitors of every two categories over all weeks in ``weekly``: of each, of both and of either.

    There is one row per category when pairs are formed, and every pair is a
    row of the result.
    """
    whole = weekly.groupBy("category").agg(F.theta_union_agg("visitors", VISITOR_LG).alias("visitors"))
    a, b = (whole.select(F.col("category").alias(f"category_{x}"), F.col("visitors").alias(f"_{x}")) for x in "ab")
    count = F.theta_sketch_estimate
    return a.join(b, F.col("category_a") < F.col("category_b")).select(
        "category_a", "category_b", count("_a").alias("users_a"), count("_b").alias("users_b"),
        count(F.theta_intersection("_a", "_b")).alias("shared"), count(F.theta_union("_a", "_b", VISITOR_LG)).alias("either"))


def audience_overlap_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many visitors any two categories share, from a stored summary per category and week."""
    out = run_folder(spark, "audience_overlap", out_dir)
    write_parquet(weekly_visitors(curated_events_job(spark, base_dir, out).where("category is not null")), f"{out}/weekly_visitors")
    return audience_overlap(spark.read.parquet(f"{out}/weekly_visitors"))
