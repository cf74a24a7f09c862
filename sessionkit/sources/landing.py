"""CSV export lines: tokenizing, typing, validation and quarantine.

Export files hold one event per line under the header
``category,product,userId,eventTime,eventType``.  Lines are tokenized with
Spark's regular-expression functions, so parsing runs inside the JVM on every
executor: a comma is put in front of the line, and each field is a comma
followed by either a double-quoted text (doubled quotes stand for one quote)
or an unquoted text that does not start with a quote.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionkit.functions.time import parse_utc

HEADER = "category,product,userId,eventTime,eventType"
HEADER_FIELDS = ["category", "product", "userId", "eventTime", "eventType"]
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Possessive repeats (*+, ++) never step back, so a field or line may have any length.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+(?:"|\z)|[^",][^,]*+|)'
WELL_FORMED = r'\A(?:,(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|))++\z'
TIME_SHAPE = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def raw_fields(line: Column) -> Column:
    """Array of the line's fields as written (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Text of one field: outer quotes removed and doubled quotes made single."""
    inner = field.substr(F.lit(2), F.length(field) - 1)
    inner = F.regexp_replace(inner, r'"\z', "")
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def is_quoted(field: Column) -> Column:
    return field.startswith('"')


def utc_time(text: Column, fmt: str = TIME_FORMAT) -> Column:
    """Parse wall-clock text as a UTC instant; null when it is not a real time."""
    return parse_utc(text, fmt)


def tokenized(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_text`` (line without trailing CR), ``_raw`` fields and a skip flag.

    Empty lines and header lines (repeated headers of concatenated exports
    included) are flagged ``_skip``.
    """
    text = strip_cr(F.col(line))
    return (lines.withColumn("_text", text)
            .withColumn("_skip", (F.col("_text") == "") | (F.col("_text") == HEADER))
            .withColumn("_raw", raw_fields(F.col("_text"))))


def permissive_fields(tok: DataFrame) -> DataFrame:
    """First five fields as text under the header names: missing fields null,
    extra fields ignored, an empty unquoted field null."""
    cols = []
    for i, name in enumerate(HEADER_FIELDS):
        f = F.get(F.col("_raw"), i)
        cols.append(F.when(f.isNull() | (f == ""), F.lit(None).cast("string"))
                    .otherwise(unquote(f)).alias(name))
    return tok.select(*[c for c in tok.columns if not c.startswith("_")], *cols)


def _nullable_text(f: Column) -> Column:
    t = unquote(f)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def classify(tok: DataFrame) -> DataFrame:
    """Add ``reason`` (null when valid) and the typed event fields.

    Checks, first failing wins: ``field_count`` (not exactly five
    well-formed fields; an unclosed quote counts), ``missing_user`` (empty
    userId), ``bad_time`` (eventTime not a real ``yyyy-MM-dd HH:mm:ss``).
    """
    raw = F.col("_raw")
    user = unquote(F.get(raw, 2))
    time_text = unquote(F.get(raw, 3))
    well_formed = F.concat(F.lit(","), F.col("_text")).rlike(WELL_FORMED)
    parsed = utc_time(time_text)
    good_time = time_text.rlike(TIME_SHAPE) & parsed.isNotNull()
    reason = (F.when(~well_formed | (F.size(raw) != 5), "field_count")
              .when(user == "", "missing_user")
              .when(~good_time, "bad_time"))
    return (tok.withColumn("reason", reason)
            .withColumn("category", _nullable_text(F.get(raw, 0)))
            .withColumn("product", _nullable_text(F.get(raw, 1)))
            .withColumn("user_id", user)
            .withColumn("event_time", parsed)
            .withColumn("event_type", _nullable_text(F.get(raw, 4))))


INGEST_COLUMNS = ["file_name", "line_no", "category", "product", "user_id", "event_time", "event_type"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def ingest_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export lines into (typed valid events, rejected lines with reason).

    Together they cover every non-empty, non-header line exactly once.
    """
    checked = classify(tokenized(lines)).where(~F.col("_skip"))
    valid = checked.where(F.col("reason").isNull()).select(*INGEST_COLUMNS)
    rejected = (checked.where(F.col("reason").isNotNull())
                .select("file_name", "line_no", F.col("_text").alias("line"), "reason"))
    return valid, rejected


def path_below(root: str) -> Column:
    """A scanned file's path relative to ``root``, as its name is written in the folder."""
    plain = lambda path: F.url_decode(F.replace(F.regexp_replace(path, r"^file:(//)?", ""), F.lit("+"), F.lit("%2B")))
    path, prefix = plain(F.col("_metadata.file_path")), re.sub(r"^file:(//)?", "", root).rstrip("/") + "/"
    return F.when(path.startswith(prefix), path.substr(F.lit(len(prefix) + 1), F.length(path))).otherwise(path)


def numbered_lines(files: DataFrame, name: Column) -> DataFrame:
    """Lines of scanned text ``files`` with file_name and 1-based line_no.

    Spark cuts large files into splits that tasks read on their own.  A line's
    number is its place in its split plus the lines of the file's earlier
    splits, of which there is one row each.  Files of the same name follow each
    other in the order of their paths.
    """
    lines = files.select(name.alias("file_name"), F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"),
                         F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_at"))
    splits = lines.groupBy("file_name", "_path", "_split").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_path", "_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_split", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return lines.join(offsets, ["_path", "_split"]).select("file_name", (F.col("_at") + F.col("_offset")).alias("line_no"), "line")


def read_event_csv(spark: SparkSession, root: str, name_column: str | None = None) -> DataFrame:
    """Read headered CSV event files below ``root`` permissively, one row per data line.

    Columns keep the export's header names, all text, with ``file_name`` and
    ``line_no``.  Empty lines and header lines are skipped wherever they occur;
    lines end with a line feed.  Large files are split between tasks.

    A file is named by its path below ``root``.  With ``name_column``, ``root`` is
    partitioned by that column, whose values are the names; they may hold any
    character, and a name's lines may lie in several files.  Spark leaves out
    files whose own name begins with ``_`` or a dot, so exports with such names
    need the partitioned form.
    """
    reader = spark.read.option("lineSep", "\n")
    if name_column:
        lines = numbered_lines(reader.schema(f"value string, `{name_column}` string").text(root), F.col(name_column))
    else:
        lines = numbered_lines(reader.option("recursiveFileLookup", True).text(root), path_below(root))
    return permissive_fields(tokenized(lines).where(~F.col("_skip")).drop("line"))


EXPORT_SCHEMA = "category string, product string, userId string, eventTime string, eventType string"


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV exports with Spark's CSV source, split across tasks.

    Unlike :func:`read_event_csv` this does not number lines, which saves a scan.
    Fields bind by position to the export header; values stay text (see
    :func:`bind_csv_events` for typing).
    """
    rows = (spark.read.schema(EXPORT_SCHEMA)
            .options(header="true", quote='"', escape='"', mode="PERMISSIVE", multiLine="false",
                     ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
            .csv(path))
    header = F.lit(True)
    for name in HEADER_FIELDS:
        header = header & (F.col(name) == name)
    return rows.where(~F.coalesce(header, F.lit(False)))


def bind_csv_events(rows: DataFrame) -> DataFrame:
    """Type export rows into the session schema; rows without user, category or a
    real ``yyyy-MM-dd HH:mm:ss`` time are dropped."""
    t = F.col("eventTime")
    parsed = F.when(t.rlike(TIME_SHAPE), utc_time(t))
    typed = rows.select(
        F.col("category"), F.col("product"), F.col("userId").alias("user_id"),
        parsed.alias("event_time"), F.col("eventType").alias("event_type"))
    return typed.where(F.col("user_id").isNotNull() & (F.col("user_id") != "")
                       & F.col("category").isNotNull() & F.col("event_time").isNotNull())
