"""One session table from collected events, exported files and edge fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.functions.text import spelling_key
from sessionkit.operators.intervals import merge_intervals
from sessionkit.plans.common import run_folder
from sessionkit.plans.curation import CURATED_CTE, curated_events_job, in_catalog_spelling
from sessionkit.plans.ingest import LANDING_CTE
from sessionkit.plans.loading import load_files, loaded_events
from sessionkit.plans.quality import fragment_fault
from sessionkit.sources.sinks import write_parquet
from sessionkit.sources.tables import read_table

SOURCES = ["collected", "exported", "edge"]


def intervals(rows: DataFrame, source: str, start: str, end: str, events) -> DataFrame:
    """``rows`` as intervals of one feed, each worth ``events`` events there and none elsewhere."""
    return rows.select("user_id", "category", F.col(start).alias("start"), F.col(end).alias("end"),
                       *((events if s == source else F.lit(0)).cast("long").alias(s) for s in SOURCES))


def sessions_of_feeds(collected: DataFrame, exported: DataFrame, fragments: DataFrame, gap: int = 300) -> DataFrame:
    """Sessions over all feeds together, with the events that each feed gave.

    Events are intervals without length, so one merge joins them with the
    fragments whatever feed or order they come from.  Rows without category are
    left out.
    """
    one = F.lit(1)
    rows = (intervals(collected, "collected", "event_time", "event_time", one)
            .unionByName(intervals(exported, "exported", "event_time", "event_time", one))
            .unionByName(intervals(fragments, "edge", "fragment_start", "fragment_end", F.col("n_events"))))
    sums = [F.sum(s).alias(s) for s in SOURCES]
    return merge_intervals(rows.where("category is not null"), ["user_id", "category"], "start", "end", gap, sums, sums).select(
        "user_id", "category", "session_start", "session_end", *SOURCES)


def all_feeds_sessions_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The shop's whole session table: curated events, newly loaded export files and valid fragments."""
    out = run_folder(spark, "all_feeds_sessions", out_dir)
    load_files(read_table(spark, base_dir, "landing_lines"), f"{out}/exports")
    exported = in_catalog_spelling(loaded_events(spark, f"{out}/exports"), read_table(spark, base_dir, "product_catalog"))
    fragments = (read_table(spark, base_dir, "session_fragments").where(fragment_fault().isNull())
                 .withColumn("category", spelling_key("category")))
    write_parquet(sessions_of_feeds(curated_events_job(spark, base_dir, out), exported, fragments), f"{out}/sessions")
    return spark.read.parquet(f"{out}/sessions")


ALL_FEEDS_SESSIONS_JOB_SQL = rf"""WITH {LANDING_CTE}, {CURATED_CTE}, uploads AS (
  SELECT file_name, min(file_name) OVER (PARTITION BY string_agg(line_no || ':' || line, chr(10) ORDER BY line_no)) AS original
  FROM landing_lines GROUP BY file_name
), exports AS (
  SELECT fld[3] AS user_id, nullif(fld[1], '') AS category, nullif(fld[2], '') AS product,
         CAST(strptime(fld[4], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC' AS t
  FROM c JOIN uploads USING (file_name) WHERE reason IS NULL AND original = file_name
), rows AS (
  SELECT user_id, category, event_time AS a, event_time AS b, 1 AS collected, 0 AS exported, 0 AS edge FROM curated
  UNION ALL
  SELECT e.user_id, coalesce(p.category, lower(regexp_replace(e.category, '^\s+|\s+$', '', 'g'))), t, t, 0, 1, 0
  FROM exports e LEFT JOIN product_catalog x ON x.product = e.product
  LEFT JOIN keyed n ON n.k = lower(regexp_replace(e.product, '^\s+|\s+$', '', 'g'))
  LEFT JOIN product_catalog p ON p.product = coalesce(x.product, n.product)
  UNION ALL
  SELECT user_id, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), fragment_start, fragment_end, 0, 0, n_events
  FROM session_fragments WHERE fragment_end >= fragment_start AND category IS NOT NULL AND NOT coalesce(n_events < 1, false)
), timed AS (
  SELECT *, CAST(floor(epoch_us(a) / 1000000) AS BIGINT) AS s, CAST(floor(epoch_us(b) / 1000000) AS BIGINT) AS e
  FROM rows WHERE category IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN s <= 300 + max(e) OVER (PARTITION BY user_id, category ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            THEN 0 ELSE 1 END AS opens, row_number() OVER (PARTITION BY user_id, category ORDER BY a, b) AS place FROM timed
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id, category ORDER BY place) AS n FROM flagged
)
SELECT user_id, category, min(a) AS session_start, max(b) AS session_end, CAST(sum(collected) AS BIGINT) AS collected,
       CAST(sum(exported) AS BIGINT) AS exported, CAST(sum(edge) AS BIGINT) AS edge
FROM numbered GROUP BY user_id, category, n"""
