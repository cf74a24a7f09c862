"""Erasing visitors from every stored feed, with a record of what was erased."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.operators.lookup import join_spread
from sessionkit.plans.common import run_folder
from sessionkit.plans.ingest import LANDING_CTE
from sessionkit.sources.landing import tokenized, unquote
from sessionkit.sources.sinks import write_parquet
from sessionkit.sources.tables import read_table

#: The feeds that hold visitors' rows, each with columns that tell most of a visitor's rows apart.
FEEDS = {"shop_events": ["event_id", "received_time"], "landing_lines": ["file_name", "line_no"], "session_fragments": ["fragment_id"]}


def with_visitor(feed: DataFrame) -> DataFrame:
    """``feed`` with column ``visitor``: whose row it is, exactly as written, or null.

    Export lines name their visitor in the third field, in lines that an import
    would reject too.  Headers and empty lines belong to nobody.
    """
    if "line" not in feed.columns:
        return feed.withColumn("visitor", F.col("user_id"))
    return tokenized(feed).select(*feed.columns, F.when(~F.col("_skip"), unquote(F.get("_raw", F.lit(2)))).alias("visitor"))


def erase_visitors(feed: DataFrame, visitors: DataFrame, path: str, spread: list[str]) -> DataFrame:
    """Write ``feed`` to ``path`` without the rows of ``visitors`` (visitor, distinct), and count what went.

    All other rows stay unchanged and as often as before.  The written rows are
    read again: the job stops if a visitor is still there or if rows erased and
    rows left do not add up.  Returns visitor and rows_erased, for visitors that
    had rows.  A visitor may hold most of a feed; ``spread`` names columns by
    which such rows are dealt out.
    """
    rows = with_visitor(feed)
    marked = join_spread(rows, visitors.withColumn("_erase", F.lit(True)), ["visitor"], F.xxhash64(*spread), "left")
    write_parquet(marked.where("_erase is null").select(*feed.columns), path)
    left = feed.sparkSession.read.schema(feed.schema).parquet(path)
    if not with_visitor(left).select("visitor").distinct().join(visitors, "visitor", "left_semi").isEmpty():
        raise RuntimeError(f"{path} still holds rows of erased visitors")
    erased = rows.groupBy("visitor").agg(F.count(F.lit(1)).alias("rows_erased")).join(visitors, "visitor", "left_semi")
    gone = erased.agg(F.coalesce(F.sum("rows_erased"), F.lit(0))).first()[0]
    if gone + left.count() != feed.count():
        raise RuntimeError(f"{path} does not hold exactly the rows that were to stay")
    return erased


def visitor_erasure_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows erased per visitor and feed; the visitors under review stand for those who ask to be erased.

    The feeds written anew lie beside the report, under their own names.
    """
    out = run_folder(spark, "visitor_erasure", out_dir)
    write_parquet(read_table(spark, base_dir, "bot_reviews").where("user_id is not null").select(F.col("user_id").alias("visitor"))
                  .distinct(), f"{out}/requests")
    visitors = spark.read.parquet(f"{out}/requests")
    erased = reduce(DataFrame.unionByName, [
        erase_visitors(read_table(spark, base_dir, name), visitors, f"{out}/{name}", spread).withColumn("source", F.lit(name))
        for name, spread in FEEDS.items()])
    asked = visitors.withColumn("source", F.explode(F.array(*map(F.lit, FEEDS))))
    write_parquet(asked.join(erased, ["visitor", "source"], "left").select(
        F.col("visitor").alias("user_id"), "source", F.coalesce("rows_erased", F.lit(0)).alias("rows_erased")), f"{out}/report")
    return spark.read.parquet(f"{out}/report")


VISITOR_ERASURE_JOB_SQL = f"""WITH {LANDING_CTE}, owned AS (
  SELECT 'shop_events' AS source, user_id FROM shop_events UNION ALL SELECT 'landing_lines', fld[3] FROM c
  UNION ALL SELECT 'session_fragments', user_id FROM session_fragments
), asked AS (
  SELECT DISTINCT user_id, unnest(['shop_events', 'landing_lines', 'session_fragments']) AS source FROM bot_reviews WHERE user_id IS NOT NULL
)
SELECT a.user_id, a.source, count(o.user_id) AS rows_erased
FROM asked a LEFT JOIN owned o ON o.user_id = a.user_id AND o.source = a.source GROUP BY a.user_id, a.source"""
