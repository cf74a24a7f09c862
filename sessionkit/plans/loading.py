"""Loading delivered export files once, with a record of what each of them held."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.config import checkpoint_dir
from sessionkit.plans.common import run_folder
from sessionkit.plans.ingest import LANDING_CTE
from sessionkit.sources.landing import INGEST_COLUMNS, classify, tokenized
from sessionkit.sources.sinks import write_parquet
from sessionkit.sources.tables import read_table

FILE = ("file_name string, duplicate_of string, lines long, valid_rows long, rejected_rows long, "
        "first_event timestamp, last_event timestamp")
MANIFEST = f"{FILE}, digest_a long, digest_b long, load int"
EVENTS = ("file_name string, line_no long, category string, product string, user_id string, event_time timestamp, "
          "event_type string")
FILE_COLUMNS = [c.split()[0] for c in FILE.split(", ")]
CONTENT = ["lines", "digest_a", "digest_b"]


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """The manifest below ``root``: one row per file seen so far."""
    return _stored(spark, f"{root}/manifest", MANIFEST)


def loaded_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid events of all loads that the manifest below ``root`` counts."""
    loads = loaded_files(spark, root).select("load").distinct()
    return _stored(spark, f"{root}/events", f"{EVENTS}, load int").join(F.broadcast(loads), "load", "left_semi").drop("load")


def load_files(lines: DataFrame, root: str) -> DataFrame:
    """Load the files in ``lines`` (file_name, line_no, line) that are new, and return the manifest.

    Files hold the same upload if line numbers and texts are equal.  A file's
    digest is a sum (exclusive or) over hashes of its numbered lines, so it is
    built by aggregation and a large file is no single task.  Of equal files the
    one loaded earlier counts, otherwise the one with the smallest name; the
    others are recorded as its duplicates.

    Valid events go to ``events/load=N``; then one manifest file is added,
    which makes the load count.  A load that was cut short is done again under
    the same number and replaces what it left.
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)
    known = loaded_files(spark, root)
    number = (known.agg(F.max("load")).first()[0] or 0) + 1
    checked = classify(tokenized(lines.join(known.select("file_name"), "file_name", "left_anti")))
    valid, text = ~F.col("_skip") & F.col("reason").isNull(), F.md5(F.col("line").cast("binary"))
    files = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(valid).alias("valid_rows"), F.count_if(~F.col("_skip") & F.col("reason").isNotNull()).alias("rejected_rows"),
        F.min(F.when(valid, F.col("event_time"))).alias("first_event"), F.max(F.when(valid, F.col("event_time"))).alias("last_event"),
        *(F.bit_xor(F.xxhash64(F.lit(name), "line_no", text)).alias(name) for name in CONTENT[1:])).checkpoint()
    if files.isEmpty():
        return known
    before = known.where("duplicate_of is null").select(*CONTENT, F.col("file_name").alias("_loaded"))
    first = files.groupBy(*CONTENT).agg(F.min("file_name").alias("_first")).join(before, CONTENT, "left")
    original = F.coalesce("_loaded", "_first")
    rows = files.join(first, CONTENT).select("*", F.when(original != F.col("file_name"), original).alias("duplicate_of"), F.lit(number).alias("load"))
    rows = rows.select(*(c.split()[0] for c in MANIFEST.split(", "))).checkpoint()
    events = checked.where(valid).join(rows.where("duplicate_of is null").select("file_name"), "file_name", "left_semi")
    write_parquet(events.select(*INGEST_COLUMNS), f"{root}/events/load={number}")
    rows.coalesce(1).write.mode("append").parquet(f"{root}/manifest")  # a row per file; one file appears whole or not at all
    return loaded_files(spark, root)


def landing_load_manifest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every export file with what was loaded and rejected, and which earlier upload it repeats."""
    return load_files(read_table(spark, base_dir, "landing_lines"), run_folder(spark, "landing_load", out_dir)).select(*FILE_COLUMNS)


LANDING_LOAD_MANIFEST_JOB_SQL = f"""WITH {LANDING_CTE}, good AS (
  SELECT file_name, reason, CASE WHEN reason IS NULL THEN CAST(strptime(fld[4], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS t FROM c
), counted AS (
  SELECT file_name, count(*) FILTER (WHERE reason IS NULL) AS valid_rows, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows,
         min(t) AS first_event, max(t) AS last_event FROM good GROUP BY file_name
), files AS (
  SELECT file_name, count(*) AS lines, string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS content FROM landing_lines GROUP BY file_name
)
SELECT file_name, nullif(min(file_name) OVER (PARTITION BY content), file_name) AS duplicate_of, lines,
       coalesce(valid_rows, 0) AS valid_rows, coalesce(rejected_rows, 0) AS rejected_rows, first_event, last_event
FROM files LEFT JOIN counted USING (file_name)"""
